"""Weakly supervised text quality classification (Ratner et al., "Data Programming", 2016).

1. Overlapping heuristics vote on every document, and the vote patterns are counted.
2. Expectation-maximisation estimates each heuristic's accuracy from those counts.
3. The resulting posterior labels train a logistic scorer on hashed features, which also classifies
   the texts on which the heuristics abstain or disagree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import StructType

from visitloom.functions.draws import uniform_draw
from visitloom.llm.common.arrays import from_binary, to_binary
from visitloom.llm.common.frames import select_id_and_text, unique_column_names
from visitloom.llm.common.words import slice_by_text_bytes
from visitloom.llm.quality.abuse import (
    EMPTY_WORD_HASHES,
    is_abusive,
    learn_abusive_words,
)
from visitloom.llm.quality.label_model import LabelModel, logistic
from visitloom.llm.quality.scorer import SparseRows, fit_logistic
from visitloom.llm.quality.signals import (
    FEATURE_BITS,
    LABELLERS,
    MIN_WORDS_FOR_JUNK_VOTE,
    Signals,
)
from visitloom.runtime import run_concurrently
from visitloom.sources.folders import read_json, write_json

TRAINING_ROWS = 10_000
MIN_SCORE = 0.5

_EXAMPLES_PER_BATCH = 256
_PREDICTION_SCHEMA = "quality_score double, good boolean, abusive boolean, keep boolean"
_EXAMPLE_SCHEMA = "draw double, features binary, values binary, posterior double"


@dataclass(frozen=True)
class QualityModel:
    """A fitted label model, the linear scorer trained on its labels, and the abuse lexicon."""

    label_model: LabelModel
    weights: np.ndarray
    intercept: float
    abusive_words: np.ndarray

    def judge(self, texts: pa.Array, min_score: float) -> pa.StructArray:
        """Predict the quality score and flags for each text in a batch of a few megabytes."""
        signals = Signals(texts)
        margins = signals.features().times(self.weights) + self.intercept
        # Short texts carry little evidence, so shrink their scores toward the class prior.
        confidence = np.minimum(signals.evidence / MIN_WORDS_FOR_JUNK_VOTE, 1)
        scores = (
            confidence * logistic(margins)
            + (1 - confidence) * self.label_model.good_share
        )
        # Cap the score, as the scorer counts an overlong word once even if it fills most of the text.
        scores = np.minimum(scores, 1 - signals.overlong_share)
        scores *= signals.n_words > 0
        good = scores >= min_score
        abusive = is_abusive(texts, self.abusive_words)
        field_names = ["quality_score", "good", "abusive", "keep"]
        return pa.StructArray.from_arrays(
            [scores, good, abusive, good & ~abusive], field_names
        )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame | None = None, training_rows: int = TRAINING_ROWS
) -> QualityModel:
    """Fit the label model to all documents, and the scorer to at most ``training_rows`` of them.

    Rows are sampled by a hash of id and text. The optional ``labels`` (``doc_id, toxic``) are used
    only to learn abusive words, also from at most ``training_rows`` rows. If all labellers abstain
    on every text (e.g. the table is empty), every text with words scores 0.5.
    """
    texts = select_id_and_text(docs)

    def fit_classifier() -> tuple[LabelModel, np.ndarray, float]:
        patterns, counts = _count_votes(texts)
        label_model = LabelModel.fit(patterns, counts)
        with_draw = texts.withColumn(
            "draw", uniform_draw("quality", ["doc_id", "text"])
        )
        sample = with_draw.filter(col("draw") * float(counts.sum()) < training_rows)
        return label_model, *_fit_scorer(sample, label_model, training_rows)

    def learn_lexicon() -> np.ndarray:
        return (
            EMPTY_WORD_HASHES
            if labels is None
            else learn_abusive_words(texts, labels, training_rows)
        )

    classifier_params, abusive_words = run_concurrently(
        docs.sparkSession, fit_classifier, learn_lexicon
    )
    return QualityModel(*classifier_params, abusive_words)


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add or replace the ``quality_score``, ``good``, ``abusive`` and ``keep`` columns.

    A text is good if it scores at least ``min_score``, and is kept if it is good and not abusive.
    Texts are never truncated; a null text or one with no words scores 0. Predictions depend only on
    the text, so ids may be null or duplicated. Empty input returns no rows.
    """
    (prediction_col,) = unique_column_names(docs, "verdict")
    scored = docs.withColumn(prediction_col, _verdict(model, min_score))
    field_names = StructType.fromDDL(_PREDICTION_SCHEMA).names
    return scored.withColumns(
        {name: col(prediction_col)[name] for name in field_names}
    ).drop(prediction_col)


def drop_rejected(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter to the rows that ``score_quality`` marks as ``keep``, leaving the columns unchanged."""
    return docs.filter(_verdict(model, min_score)["keep"])


def save_quality_model(spark: SparkSession, model: QualityModel, path: str) -> None:
    """Save the model as a single JSON file with human-readable labeller accuracies."""
    labeller_names = [labeller.measure for labeller in LABELLERS]
    payload = {
        "good_share": model.label_model.good_share,
        "accuracies": dict(zip(labeller_names, model.label_model.accuracies.tolist())),
        "intercept": model.intercept,
        "abusive_words": model.abusive_words.tolist(),
        "weights": model.weights.tolist(),
    }
    write_json(spark, path, payload)


def load_quality_model(spark: SparkSession, path: str) -> QualityModel:
    payload = read_json(spark, path)
    label_model = LabelModel(
        payload["good_share"], np.array(list(payload["accuracies"].values()))
    )
    abusive_words = np.array(payload["abusive_words"], np.uint64)
    return QualityModel(
        label_model, np.array(payload["weights"]), payload["intercept"], abusive_words
    )


def _verdict(model: QualityModel, min_score: float) -> Column:
    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        chunks = slice_by_text_bytes(pa.record_batch({"text": texts}))
        return pa.concat_arrays(
            [model.judge(chunk["text"], min_score) for chunk in chunks]
        )

    return predict(col("text").cast("string"))


def _count_votes(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct vote patterns (at most ``3 ** len(LABELLERS)``) and their counts."""

    def compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_text_bytes(batch):
                yield pa.record_batch(
                    {"votes": list(map(bytes, Signals(chunk["text"]).votes()))}
                )

    pattern_counts = sorted(
        texts.mapInArrow(compute_votes, "votes binary")
        .groupBy("votes")
        .count()
        .collect()
    )
    patterns = np.frombuffer(b"".join(votes for votes, _ in pattern_counts), np.int8)
    return patterns.reshape(-1, len(LABELLERS)), np.array(
        [count for _, count in pattern_counts], float
    )


def _fit_scorer(
    sample: DataFrame, label_model: LabelModel, max_rows: int
) -> tuple[np.ndarray, float]:
    """Extract labelled features on the executors (about 2 KB per text) and fit on the driver."""
    examples = sample.mapInArrow(
        partial(_build_training_examples, label_model=label_model), _EXAMPLE_SCHEMA
    )
    collected = examples.orderBy("draw").limit(max_rows).collect()
    batches = []
    for batch in batched(collected, _EXAMPLES_PER_BATCH):
        _, features, values, posteriors = map(pa.array, zip(*batch))
        features, offsets = from_binary(features, np.uint16)
        rows = SparseRows(offsets, features, from_binary(values, np.float32)[0])
        batches.append((rows, posteriors.to_numpy()))
    return fit_logistic(batches, 2**FEATURE_BITS)


def _build_training_examples(
    batches: Iterator[pa.RecordBatch], label_model: LabelModel
) -> Iterator[pa.RecordBatch]:
    """Yield the serialised features and posterior label of each text with at least one vote."""
    for batch in batches:
        for chunk in slice_by_text_bytes(batch):
            signals = Signals(chunk["text"])
            (offsets, features, values), votes = signals.features(), signals.votes()
            examples = {
                "draw": chunk["draw"],
                "features": to_binary(features, offsets),
                "values": to_binary(values, offsets),
                "posterior": label_model.posterior(votes),
            }
            yield pa.record_batch(examples).filter(votes.any(axis=1))

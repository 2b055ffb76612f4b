"""Benchmark decontamination by latent semantic retrieval.

1. Split every document and benchmark item into overlapping passages.
2. Fit a latent space with a distributed randomised SVD of the passages' TF-IDF vectors.
3. Compare every corpus passage with the benchmark passages by cosine similarity in that space.
4. Add exact n-gram matches long enough for a verbatim leak as candidates, regardless of cosine.
5. Verify each candidate against the full item by longest common subsequence (LCS) and answer match.

The benchmark is the query set. It is processed in bounded batches, each with its own latent
space, so the data sent to tasks does not grow with the corpus or the benchmark. No text is
shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    min_by,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from visitloom.llm.common.arrays import lookup_positions
from visitloom.llm.common.frames import (
    select_id_and_text,
    checkpoint_and_free_shuffles,
    unique_column_names,
)
from visitloom.llm.common.words import split_normalised_words
from visitloom.llm.decontamination.latent import (
    LatentSpace,
    fit_latent_space,
    compute_idf,
)
from visitloom.llm.decontamination.overlap import (
    LeakRules,
    contains_phrase,
    measure_overlap,
    passage_lcs,
)
from visitloom.llm.decontamination.passages import (
    PASSAGE_WORDS,
    Passages,
    EncodedTexts,
    from_bundles,
    to_bundles,
)
from visitloom.llm.decontamination.runs import NgramIndex, build_ngram_indexes
from visitloom.operators.joins import LookupTable
from visitloom.runtime import create_local_dataframe

# If an item has no answer, the rarest of this many trailing words is used instead.
CLOSING_WORDS = 5

_NO_COSINE = -math.inf

_LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_key": pa.int64(),
        "item_id": pa.int64(),
        "verdict": pa.string(),
        "cosine": pa.float64(),
        "item_words": pa.int64(),
        "lcs_words": pa.int64(),
        "lcs_weight": pa.float64(),
        "longest_run": pa.int64(),
        "answer_found": pa.bool_(),
    }
)


@dataclass(frozen=True)
class SearchSettings:
    """Search options, including the SVD rank, minimum candidate cosine and benchmark batch size."""

    rank: int = 128
    min_cosine: float = 0.3
    rules: LeakRules = LeakRules()
    batch_bytes: int = 2**19
    seed: int = 42


@dataclass(frozen=True)
class _BenchmarkBatch:
    """A batch of benchmark items, encoded with the batch's own vocabulary."""

    ids: list[int | None]
    vocabulary: np.ndarray
    texts: EncodedTexts
    answers: EncodedTexts

    @classmethod
    def of(cls, table: pa.Table, min_words: int) -> _BenchmarkBatch:
        table = table.sort_by([(name, "ascending") for name in table.column_names])
        table = table.filter(
            np.diff(split_normalised_words(table["text"]).bounds) >= max(min_words, 1)
        )
        tokenised = split_normalised_words(table["text"]), split_normalised_words(
            table["answer"]
        )
        vocabulary = np.unique(np.concatenate([words.hashes for words in tokenised]))
        encoded = (
            EncodedTexts(lookup_positions(words.hashes, vocabulary), words.bounds)
            for words in tokenised
        )
        return cls(table["item_id"].to_pylist(), vocabulary, *encoded)

    def answer(self, item_idx: int, idf: np.ndarray) -> np.ndarray:
        provided = self.answers.text(item_idx)
        trailing = self.texts.text(item_idx)[-CLOSING_WORDS:]
        return provided if len(provided) else trailing[[idf[trailing].argmax()]]


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return one row per document and benchmark item it contains, with the match metrics.

    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer``. Matching ignores case and
    punctuation, and texts are never truncated. Documents are keyed by ``doc_id`` and a hash of
    the text, ``text_key``, so ids may be null or non-unique; duplicate rows and items count once.
    Null and empty texts match nothing, other columns are ignored, and the result is empty if either
    input is. See ``LeakRules`` for the ``verdict`` values. Every verbatim leak is detected;
    ``cosine`` is null for leaks found only by the exact n-gram search.
    """
    texts = select_id_and_text(docs).withColumn("text_key", _text_key())
    leak_dfs = [
        create_local_dataframe(docs.sparkSession, [], from_arrow_schema(_LEAK_SCHEMA))
    ]
    for items in _iter_benchmark_batches(benchmark, settings):
        bundles = checkpoint_and_free_shuffles(to_bundles(texts, items.vocabulary))
        queries = items.texts.passages().term_sets()
        idf, mass = compute_idf(bundles, queries, len(items.vocabulary) + 1)
        space = fit_latent_space(
            bundles, queries, idf, mass, settings.rank, settings.seed
        )
        ngram_indexes = list(build_ngram_indexes(items.texts, settings.rules.run_words))
        search = partial(
            _search_partition,
            items=items,
            idf=idf,
            space=space,
            runs=ngram_indexes,
            settings=settings,
        )
        leak_dfs.append(
            checkpoint_and_free_shuffles(
                bundles.mapInArrow(search, from_arrow_schema(_LEAK_SCHEMA))
            )
        )
    return reduce(DataFrame.union, leak_dfs).dropDuplicates(
        ["doc_id", "text_key", "item_id"]
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Add ``contaminated``, ``n_items``, and the best match's ``item_id, verdict, lcs_share``.

    All rows are kept, and columns with those names are replaced. See ``find_leaks`` for edge cases.
    """
    lcs_share = (col("lcs_words") / col("item_words")).alias("lcs_share")
    best_match = min_by(
        struct("item_id", "verdict", lcs_share), struct(-lcs_share, "item_id")
    )
    summary = best_match.withField("n_items", count("*"))
    joined, leak_col = _join_leak_summary(
        docs, find_leaks(docs, benchmark, settings), summary
    )
    flags = {
        "contaminated": col(leak_col).isNotNull(),
        "n_items": coalesce(col(leak_col)["n_items"], lit(0)),
        **{name: col(leak_col)[name] for name in ("item_id", "verdict", "lcs_share")},
    }
    return joined.withColumns(flags).drop(leak_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return the rows with no match in ``find_leaks``, preserving the input columns."""
    joined, leak_col = _join_leak_summary(
        docs, find_leaks(docs, benchmark, settings), count("*")
    )
    return joined.where(col(leak_col).isNull()).drop(leak_col)


def _text_key() -> Column:
    return xxhash64(coalesce(col("text").cast("string"), lit("")))


def _join_leak_summary(
    docs: DataFrame, leaks: DataFrame, summary: Column
) -> tuple[DataFrame, str]:
    id_col, key_col, leak_col = unique_column_names(docs, "doc_id", "text_key", "leak")
    per_document = (
        leaks.groupBy("doc_id", "text_key").agg(summary).toDF(id_col, key_col, leak_col)
    )
    keyed_docs = docs.withColumns(
        {id_col: col("doc_id").cast("long"), key_col: _text_key()}
    )
    return (
        LookupTable.of(per_document, [id_col, key_col])
        .attach_to(keyed_docs)
        .drop(id_col, key_col),
        leak_col,
    )


def _iter_benchmark_batches(
    benchmark: DataFrame, settings: SearchSettings
) -> Iterator[_BenchmarkBatch]:
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items = benchmark.select(
        col("item_id").cast("long"), col("text").cast("string"), answer.cast("string")
    ).toDF("item_id", "text", "answer")
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "text", "answer")))).first()[0] or 0
    )
    n_batches = math.ceil(total_bytes / settings.batch_bytes)
    for batch_idx in range(n_batches):
        batch_df = items.where(
            pmod(xxhash64("item_id", "text"), lit(n_batches)) == batch_idx
        )
        batch = _BenchmarkBatch.of(
            batch_df.distinct().toArrow(), settings.rules.min_item_words
        )
        if batch.ids:
            yield batch


def _search_partition(
    batches: Iterator[pa.RecordBatch],
    items: _BenchmarkBatch,
    idf: np.ndarray,
    space: LatentSpace,
    runs: Sequence[NgramIndex],
    settings: SearchSettings,
) -> Iterator[pa.RecordBatch]:
    queries = items.texts.passages()
    for doc_keys, texts in from_bundles(batches):
        leaks = {}
        candidates = _find_candidates(texts, queries, space, runs, settings)
        for text_idx, item_idx, min_start, max_start, cosine in candidates:
            item_terms = items.texts.text(item_idx)
            margin = PASSAGE_WORDS + len(item_terms) // 4
            window = texts.text(text_idx)[
                max(min_start - margin, 0) : max_start + len(item_terms) + margin
            ]
            overlap = measure_overlap(item_terms, window, idf)
            answer_found = contains_phrase(window, items.answer(item_idx, idf))
            verdict = settings.rules.verdict(len(item_terms), overlap, answer_found)
            if verdict and overlap.lcs_words > leaks.get((text_idx, item_idx), {}).get(
                "lcs_words", 0
            ):
                leaks[text_idx, item_idx] = doc_keys.slice(text_idx, 1).to_pylist()[
                    0
                ] | {
                    "item_id": items.ids[item_idx],
                    "verdict": verdict,
                    "cosine": None if cosine == _NO_COSINE else cosine,
                    "item_words": len(item_terms),
                    "answer_found": answer_found,
                    **overlap._asdict(),
                }
        yield pa.RecordBatch.from_pylist(list(leaks.values()), _LEAK_SCHEMA)


def _find_candidates(
    texts: EncodedTexts,
    queries: Passages,
    space: LatentSpace,
    runs: Sequence[NgramIndex],
    settings: SearchSettings,
) -> Iterator[tuple[int, int, int, int, float]]:
    """Yield candidates to verify as (text index, item index, min start, max start, best cosine).

    The two offsets bound the item's likely start in the text. A latent-space match must also reach
    a minimum LCS with its benchmark passage. Exact n-gram hits from ``runs`` skip that filter.
    """
    min_lcs = np.minimum(
        settings.rules.min_lcs_words, (queries.terms > 0).sum(axis=1) // 2 + 1
    )
    passages = texts.passages()
    hits = [(*hit, _NO_COSINE) for index in runs for hit in index.hits(texts).tolist()]
    for passage_idx, query_idx, cosines in space.candidates(
        passages.term_sets(), settings.min_cosine
    ):
        lcs_mask = (
            passage_lcs(passages.terms[passage_idx], queries.terms[query_idx])
            >= min_lcs[query_idx]
        )
        starts = passages.starts[passage_idx] - queries.starts[query_idx]
        columns = passages.texts[passage_idx], queries.texts[query_idx], starts, cosines
        hits += zip(*(column[lcs_mask].tolist() for column in columns))

    candidate = None
    for text_idx, item_idx, start, cosine in sorted(hits):
        if (
            candidate
            and candidate[:2] == (text_idx, item_idx)
            and start - candidate[2] <= 2 * PASSAGE_WORDS
        ):
            candidate = (
                text_idx,
                item_idx,
                candidate[2],
                start,
                max(cosine, candidate[4]),
            )
            continue
        if candidate:
            yield candidate
        candidate = text_idx, item_idx, start, start, cosine
    if candidate:
        yield candidate

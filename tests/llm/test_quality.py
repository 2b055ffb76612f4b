"""Tests for the label model (against known accuracies) and the classifier (on held-out texts).

The low-quality texts and the placeholder abusive words are synthetic.
"""

import base64
import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, words
from visitloom.llm.common.words import split_normalised_words
from visitloom.llm.quality.abuse import is_abusive, learn_abusive_words
from visitloom.llm.quality.classifier import (
    drop_rejected,
    fit_quality_model,
    load_quality_model,
    save_quality_model,
    score_quality,
)
from visitloom.llm.quality.label_model import LabelModel
from visitloom.llm.quality.scorer import REG_PARAM, SparseRows, fit_logistic
from visitloom.llm.quality.signals import Signals
from visitloom.runtime import create_local_dataframe

TEXT_GENERATORS = {
    "prose": prose,
    "menu": lambda rng, count: " | ".join(words(rng, count)),
    "shouting": lambda rng, count: "!! ".join(words(rng, count)).upper(),
    "symbols": lambda rng, count: "$$$ ".join(words(rng, count)),
    "loop": lambda rng, count: " ".join(words(rng, rng.randint(1, 6)) * count),
    "numbers": lambda rng, count: " ".join(map(str, rng.sample(range(9999), count))),
    "abuse": lambda rng, count: f"{prose(rng, count)} Blockhead, {prose(rng, 9)}",
}


def generate_labelled_texts(seed, count):
    rng = random.Random(seed)
    kinds = rng.choices(list(TEXT_GENERATORS), [12, 1, 1, 1, 1, 1, 2], k=count)
    return kinds, list(
        enumerate(TEXT_GENERATORS[kind](rng, rng.randint(20, 150)) for kind in kinds)
    )


@pytest.fixture(scope="module")
def model(spark):
    kinds, rows = generate_labelled_texts(8, 900)
    label_rows = [
        *((n, int(kind == "abuse")) for n, kind in enumerate(kinds)),
        (None, 1),
        (0, None),
    ]
    labels = create_local_dataframe(spark, label_rows, "doc_id long, toxic int")
    docs = documents(
        spark, [*rows, *((None, text) for text in EDGE_CASE_TEXTS)], "votes", "toxic"
    )
    return fit_quality_model(docs, labels, training_rows=700)


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.55])
    true_labels = rng.choice([1, -1], (50_000, 1), p=[0.7, 0.3])
    votes = np.where(rng.random((50_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.8
    fitted = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert fitted.accuracies == pytest.approx(accuracies, abs=0.02)
    assert fitted.good_share == pytest.approx(0.7, abs=0.02)
    is_good = true_labels[:, 0] > 0
    assert np.mean((fitted.posterior(votes) > 0.5) == is_good) > np.mean(
        (votes.sum(1) >= 0) == is_good
    )


def test_fit_logistic_minimises_regularised_loss():
    rng = np.random.default_rng(1)
    features = rng.random((300, 8))
    labels = rng.random(300)
    rows = SparseRows(np.arange(301) * 8, np.tile(np.arange(8), 300), features.ravel())
    weights, intercept = fit_logistic([(rows, labels)] * 2, 8)
    residuals = 1 / (1 + np.exp(-features @ weights - intercept)) - labels
    assert residuals.mean() == pytest.approx(0, abs=1e-5)
    assert features.T @ residuals / 300 == pytest.approx(-REG_PARAM * weights, abs=1e-5)


def test_saved_model_classifies_held_out_texts(spark, model, tmp_path):
    save_quality_model(spark, model, str(tmp_path / "model.json"))
    loaded_model = load_quality_model(spark, str(tmp_path / "model.json"))
    kinds, rows = generate_labelled_texts(9, 400)
    scored = (
        score_quality(documents(spark, rows), loaded_model)
        .toPandas()
        .sort_values("doc_id")
    )
    rates = (
        scored.assign(kind=kinds).groupby("kind")[["good", "abusive", "keep"]].mean()
    )
    assert rates.keep["prose"] > 0.99
    assert rates.keep.drop("prose").max() < 0.1
    assert rates.good["abuse"] == rates.abusive["abuse"] == 1


def learn_words_from_texts(spark, toxic, clean):
    label_rows = enumerate([1] * len(toxic) + [0] * len(clean))
    labels = create_local_dataframe(spark, label_rows, "doc_id long, toxic int")
    return learn_abusive_words(
        documents(spark, enumerate([*toxic, *clean])), labels, 10_000
    )


def test_learns_rare_abusive_word_and_ignores_mislabelled_duplicates(spark):
    rng = random.Random(12)

    def make_texts(count, word=""):
        return [f"{prose(rng, 30)} {word} {prose(rng, 30)}" for _ in range(count)]

    (mislabelled,) = make_texts(1, "harmless")
    toxic = [
        *make_texts(80, "blockhead"),
        *make_texts(5, "nincompoop"),
        *[mislabelled] * 40,
        *EDGE_CASE_TEXTS,
    ]
    lexicon = learn_words_from_texts(spark, toxic, make_texts(600))
    assert is_abusive(
        pa.array(make_texts(50, "blockhead") + make_texts(50, "Nincompoop!")), lexicon
    ).all()
    assert not is_abusive(
        pa.array(["harmless", mislabelled, *EDGE_CASE_TEXTS]), lexicon
    ).any()
    assert is_abusive(pa.array(make_texts(500)), lexicon).mean() < 0.01


def test_detects_abusive_passage_at_any_position_in_long_text():
    clean_words = words(random.Random(13), 20_000)
    abusive_hashes = split_normalised_words(pa.array(["blockhead"])).hashes

    def inject_abuse(*positions):
        return " ".join(
            "blockhead" if i in positions else word
            for i, word in enumerate(clean_words)
        )

    abusive_texts = [
        inject_abuse(start, start + gap)
        for start in (0, 499, 7_777, 19_500)
        for gap in (1, 499)
    ]
    assert is_abusive(pa.array(abusive_texts), abusive_hashes).all()
    below_threshold = [
        inject_abuse(),
        inject_abuse(19_999),
        None,
        inject_abuse(0),
        inject_abuse(100, 600),
    ]
    assert not is_abusive(pa.array(below_threshold), abusive_hashes).any()


@pytest.mark.parametrize(
    ("toxic", "clean"), [([], ["fine words"]), (["a lone text", None], [])]
)
def test_learns_no_words_from_small_single_class_sample(spark, toxic, clean):
    assert not len(learn_words_from_texts(spark, toxic, clean))


def test_scores_full_text_and_handles_edge_case_rows(spark, model):
    rng = random.Random(10)
    good_text = prose(rng, 300)
    junk_after_prose = good_text + " " + TEXT_GENERATORS["menu"](rng, 30_000)
    rows = [
        (None, good_text),
        (1, good_text),
        (1, good_text),
        (2, junk_after_prose),
        (3, None),
        (4, ""),
        (5, " "),
    ]
    docs = documents(spark, rows, "keep", "_verdict")
    assert drop_rejected(docs, model).collect() == [
        (*row, "mine", "mine") for row in rows[:3]
    ]
    scored = score_quality(
        documents(spark, enumerate(EDGE_CASE_TEXTS), "good"), model
    ).collect()
    assert [row.quality_score for row in scored[:3]] == [0, 0, 0]
    assert all(
        0 <= row.quality_score <= 1 and row.good in (True, False) for row in scored
    )


def test_classifies_low_word_count_texts_by_bytes_and_symbols(model):
    rng = random.Random(11)
    # The encoded data, junk and sentences are all synthetic.
    blob = base64.b64encode(rng.randbytes(750_000)).decode()
    long_junk = [
        blob,
        "#$%" * 300_000,
        "█" * 1_000,
        f"See {blob}",
        f"{prose(rng, 300)} {blob}",
    ]
    text_with_url = f"{prose(rng, 100)} https://example.org/{'kalo' * 30}"
    good_texts = [
        "Kalo.",
        "The mine of suta.",
        text_with_url,
        "今天天气很好，我们去公园散步。" * 20,
    ]
    high_prior_model = replace(
        model, label_model=replace(model.label_model, good_share=0.86)
    )

    def predict_good(texts):
        return high_prior_model.judge(pa.array(texts), 0.5).field("good").to_pylist()

    assert predict_good([*long_junk, "kalo$$$ mine$$$ suta$$$"]) == [False] * 6
    assert all(predict_good(good_texts))
    assert (Signals(pa.array(long_junk)).votes() < 0).any(axis=1).all()

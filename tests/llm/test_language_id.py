"""Tests for GRU gradients (against finite differences) and language identification on held-out text."""

import zlib

import numpy as np
import pytest

from pairwell.llm import jobs
from pairwell.llm.gru import PADDING, Network
from pairwell.llm.language_id import (
    TrainingConfig,
    find_language_spans,
    fit_language_model,
    identify_language,
)
from tests.llm.support import DOC_SCHEMA, collect_by_id, enumerate_texts, generate_prose
from tests.support import get_physical_plan

# Two synthetic languages that use the same letters in a different order.
SYLLABLES = {"xa": "ka lo mi", "xb": "ak ol im"}


@pytest.fixture
def network() -> Network:
    return Network(
        *(
            weights.astype(float)
            for weights in Network.random(3, 2, np.random.default_rng(1))
        )
    )


@pytest.fixture(scope="module")
def model(frame):
    rows = [
        (generate_prose(seed, 40, SYLLABLES[lang]), lang)
        for lang, n in (("xa", 300), ("xb", 5))
        for seed in range(n)
    ]
    rows += [(None, "xc"), ("123", "xc"), ("text", None)]
    return fit_language_model(
        frame(rows, "text string, lang string"),
        TrainingConfig(max_documents=20, n_steps=60),
    )


def test_backpropagation_matches_finite_differences(network):
    windows = np.array([[1, 2, 3], [2, 2, 1], [3, PADDING, 0], [1, PADDING, PADDING]])
    labels = np.array([0, 1, 1])

    def compute_loss() -> float:
        return -np.log(
            network.probabilities(windows)[:, labels, np.arange(3)][windows != PADDING]
        ).mean()

    for weights, gradient in zip(network, network.gradient(windows, labels)):
        assert gradient.any()
        for index in zip(*np.nonzero(gradient)):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert gradient[index] == pytest.approx(
                (compute_loss() - base_loss) / 1e-7, abs=1e-5
            )


def test_network_is_bidirectional_and_ignores_padding(network):
    def predict_proba(*symbols: int) -> np.ndarray:
        return network.probabilities(np.array(symbols)[:, None])

    assert np.allclose(
        predict_proba(1, 2, 3), predict_proba(1, 2, 3, PADDING, PADDING)[:3], rtol=1e-12
    )
    assert not np.allclose(predict_proba(1, 2, 3)[1], predict_proba(9, 2, 3)[1])
    assert not np.allclose(predict_proba(1, 2, 3)[1], predict_proba(1, 2, 9)[1])


def test_pools_scores_over_full_text_and_learns_rare_language(frame, model):
    mixed_text = (
        generate_prose(900, 5000, SYLLABLES["xa"])
        + " "
        + generate_prose(901, 15_000, SYLLABLES["xb"])
    )
    row = identify_language(frame([(0, mixed_text.upper())], DOC_SCHEMA), model).first()
    assert model.languages == ["xa", "xb"]
    assert row.lang_pred == "xb" and row.lang_scores == pytest.approx(
        {"xa": 0.25, "xb": 0.75}, abs=0.05
    )


def test_training_ignores_duplicates_and_rows_without_letters(frame):
    rows = [
        (generate_prose(seed, 40, SYLLABLES[lang]), lang)
        for lang, n in (("xa", 300), ("xb", 5))
        for seed in range(n)
    ]
    extras = [
        [],
        [rows[-1]] * 20_000,
        [(str(number), "xb") for number in range(20_000)],
    ]
    config = TrainingConfig(max_documents=20, n_steps=3)
    baseline, *variants = (
        fit_language_model(frame(rows + extra, "text string, lang string"), config)
        for extra in extras
    )
    for variant in variants:
        assert variant.languages == ["xa", "xb"]
        assert all(map(np.array_equal, variant.network, baseline.network))


def test_splits_mixed_text_at_language_boundary(frame, model):
    first = generate_prose(902, 80, SYLLABLES["xa"]).replace(".", " –")
    second = generate_prose(903, 50, SYLLABLES["xb"])
    docs = frame(
        enumerate_texts([None, f"{first} {second}", "123", second]), DOC_SCHEMA
    )
    spans = collect_by_id(find_language_spans(docs, model), "lang_spans")
    boundary = pytest.approx(len(first), abs=6)
    assert list(map(tuple, spans.pop(1))) == [
        ("xa", 0, boundary),
        ("xb", boundary, len(first) + 1 + len(second)),
    ]
    assert spans == {0: [], 2: [], 3: [("xb", 0, len(second))]}


def test_handles_edge_case_rows(frame, model):
    rows = [
        (None, text, "old")
        for text in (None, "", "12 😀 !", "kalo mika lo", "kalo mika lo")
    ]
    actual = (
        identify_language(frame(rows, f"{DOC_SCHEMA}, score string"), model)
        .select("lang_pred", "score")
        .collect()
    )
    assert (
        actual[:3] == [("und", 0.0)] * 3
        and actual[3] == actual[4]
        and actual[3].lang_pred == "xa"
    )
    assert identify_language(frame([], DOC_SCHEMA), model).collect() == []
    untrained = fit_language_model(frame([], "text string, lang string"))
    assert collect_by_id(
        identify_language(frame(enumerate_texts(["text"]), DOC_SCHEMA), untrained),
        "lang_pred",
    ) == {0: "und"}
    assert collect_by_id(
        find_language_spans(frame(enumerate_texts(["text"]), DOC_SCHEMA), untrained),
        "lang_spans",
    ) == {0: []}


def test_job_is_accurate_on_held_out_documents(spark, data_dir):
    true_labels = collect_by_id(
        jobs.read_corpus_table(spark, data_dir, "documents"), "lang"
    )
    result = jobs.detect_languages(spark, data_dir)
    rows = result.collect()
    assert "Exchange" not in get_physical_plan(result) and len(rows) == len(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )

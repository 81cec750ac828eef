"""Tests for quality scoring with positive-unlabelled learning. The low-quality texts are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from pairwell.llm import jobs
from pairwell.llm.quality import (
    estimate_prior,
    fit_quality_model,
    non_negative_risk,
    score_quality,
)
from pairwell.llm.text_features import FEATURES, text_features
from tests.llm.support import (
    DOC_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    enumerate_texts,
    generate_prose,
)

LABEL_SCHEMA = "doc_id long, quality int"


def generate_corpus(first_seed: int) -> list[str]:
    """Return 140 clean texts followed by 60 texts, each corrupted in one of three ways."""
    clean_texts = [generate_prose(first_seed + i, 40 + i) for i in range(200)]
    corruptions = [
        lambda text: text.replace(" ", " 4711 "),
        lambda text: text[:40] * 30,
        str.upper,
    ]
    return clean_texts[:140] + [
        corruptions[i % 3](text) for i, text in enumerate(clean_texts[140:])
    ]


def test_computes_features_per_text():
    first, empty, _ = text_features(
        pa.array(["Go go go 12!\nGo go go 12!", "", "12! Go"])
    )
    features = dict(zip(FEATURES, first[1:]))
    assert first[0] == 8 and not empty.any()
    assert [
        features[name] for name in ("capitals", "digits", "symbols")
    ] == pytest.approx([2 / 25, 4 / 25, 2 / 25])
    assert [features[name] for name in ("words_without_letters", "stutters")] == [
        2 / 8,
        2 / 8,
    ]
    assert [features[name] for name in ("repeated_phrases_2", "repeated_lines")] == [
        3 / 8,
        1 / 2,
    ]


def test_risk_is_unbiased_and_non_negative():
    rng = np.random.default_rng(0)
    positives = rng.normal(1, 1, (30, 2))
    negatives = rng.normal(-1, 1, (10, 2))
    weights = np.array([1.0, 2.0])
    positive_loss = (1 / (1 + np.exp(positives @ weights))).mean()
    negative_loss = (1 / (1 + np.exp(-negatives @ weights))).mean()
    risk, gradient = non_negative_risk(
        positives, np.vstack([positives, negatives]), 0.75, weights
    )
    assert risk == pytest.approx(0.75 * positive_loss + 0.25 * negative_loss)
    perturbed_risk, _ = non_negative_risk(
        positives, np.vstack([positives, negatives]), 0.75, weights + [1e-6, 0]
    )
    assert gradient[0] == pytest.approx((perturbed_risk - risk) / 1e-6, abs=1e-5)
    assert non_negative_risk(positives, negatives, 0.75, weights)[0] == pytest.approx(
        0.75 * positive_loss
    )


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.9])
def test_estimates_class_prior_from_scores(prior):
    rng = np.random.default_rng(1)
    mixture = rng.normal(np.where(rng.random(20_000) < prior, 3, -3))
    assert estimate_prior(rng.normal(3, 1, 5000), mixture) == pytest.approx(
        prior, abs=0.02
    )


@pytest.mark.parametrize("max_examples", [80, 1000])
def test_rejects_low_quality_texts_without_negative_labels(frame, max_examples):
    positive_ids = frame([(i,) for i in range(0, 140, 2)], "doc_id long")
    model = fit_quality_model(
        frame(enumerate_texts(generate_corpus(0)), DOC_SCHEMA),
        positive_ids,
        max_examples,
    )
    scores = collect_by_id(
        score_quality(frame(enumerate_texts(generate_corpus(1000)), DOC_SCHEMA), model),
        "score",
    )
    assert model.prior == pytest.approx(0.7, abs=0.15)
    assert [scores[i] >= jobs.MIN_QUALITY for i in range(200)] == [True] * 140 + [
        False
    ] * 60


def test_low_quality_texts_outside_collected_sample_affect_prior_and_fit(spark, frame):
    ids = [row.id for row in spark.range(400).orderBy(xxhash64("id")).collect()]
    texts = [generate_prose(i, 60 + i % 90) for i in range(400)]
    docs = frame(
        list(zip(ids, texts[:320] + [text.upper() for text in texts[320:]])), DOC_SCHEMA
    )
    positive_ids = frame([(doc_id,) for doc_id in ids[:320:4]], "doc_id long")
    distributed_model, local_model = (
        fit_quality_model(docs, positive_ids, max_examples)
        for max_examples in (80, 400)
    )
    scores, exact_scores = (
        collect_by_id(score_quality(docs, model), "score")
        for model in (distributed_model, local_model)
    )
    assert [scores[doc_id] >= jobs.MIN_QUALITY for doc_id in ids] == [True] * 320 + [
        False
    ] * 80
    assert distributed_model.prior == pytest.approx(local_model.prior, abs=0.01)
    assert scores == pytest.approx(exact_scores, abs=0.05)


def test_model_is_independent_of_held_out_labels_and_partitioning(frame):
    docs = frame(enumerate_texts(generate_corpus(0)), DOC_SCHEMA)
    labels = [(i, int(i < 140)) for i in range(200)]
    flipped = [(i, quality ^ (zlib.crc32(b"%d" % i) % 5 == 0)) for i, quality in labels]
    first = jobs.train_quality_model(docs, frame(labels, LABEL_SCHEMA))
    second = jobs.train_quality_model(
        docs.repartition(3),
        frame([*flipped, (None, 1), (150, None), (1, 1)], LABEL_SCHEMA),
    )
    assert np.array_equal(first.weights, second.weights)


def test_handles_edge_case_rows(frame):
    docs = frame(
        [(doc_id, text, "old") for text in EDGE_CASE_TEXTS for doc_id in (None, 1, 1)],
        f"{DOC_SCHEMA}, score string",
    )
    for positive_ids in ([], [(1,), (1,), (None,)]):
        rows = score_quality(
            docs, fit_quality_model(docs, frame(positive_ids, "doc_id long"))
        ).collect()
        assert len(rows) == 3 * len(EDGE_CASE_TEXTS) and all(
            0 <= row.score <= 1 for row in rows
        )
        assert all(row.score == 0 for row in rows if not (row.text or "").strip())
        assert positive_ids or all(
            row.score > 0.5 for row in rows if (row.text or "").strip()
        )
    empty_df = frame([], DOC_SCHEMA)
    assert (
        score_quality(empty_df, fit_quality_model(empty_df, empty_df)).collect() == []
    )


def test_job_is_accurate_on_held_out_documents(spark, data_dir):
    true_labels = collect_by_id(
        jobs.read_corpus_table(spark, data_dir, "labels"), "quality"
    )
    rows = jobs.rate_quality(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    for label in (0, 1):
        held_out = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) >= 0.95

from __future__ import annotations

import zlib
from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_table_rows,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.quality import (
    ClassMoments,
    QualityModel,
    drop_low_quality_documents,
    fit_quality_model,
    score_quality,
)

LABELS = "doc_id long, quality int"


def generate_texts(seed: int, count: int) -> dict[int, str]:
    """Generate synthetic prose, corrupting every fourth text in one of three ways."""
    rng, texts = Random(seed), {}
    for n in range(count):
        words = prose(rng, rng.randint(80, 400)).split()
        corrupted = [
            " | ".join(words),
            "!! ".join(words).upper(),
            " ".join(sorted(words[:5] * 30)),
        ]
        texts[n] = " ".join(words) if n % 4 else rng.choice(corrupted)
    return texts


def fit_test_model(spark) -> QualityModel:
    labels = [(n, int(n % 4 > 0)) for n in range(400)]
    docs_df = with_conflicting_columns(documents(spark, generate_texts(1, 400).items()))
    return fit_quality_model(docs_df, spark.createDataFrame(labels, LABELS))


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    return fit_test_model(spark)


def test_scores_match_two_class_gaussian_posterior():
    rng = np.random.default_rng(1)
    poor, good = (
        ClassMoments(
            row_count, 100 * rng.normal(size=3), np.cov(100 * rng.normal(size=(3, 9)))
        )
        for row_count in (9, 29)
    )
    points = 100 * rng.normal(size=(20, 3))

    def weighted_density(moments: ClassMoments) -> np.ndarray:
        centred = points - moments.mean
        distances = np.einsum(
            "ni,ij,nj->n", centred, np.linalg.inv(moments.covariance), centred
        )
        sqrt_det = np.linalg.det(moments.covariance) ** 0.5
        return (moments.rows + 1) * np.exp(-distances / 2) / sqrt_det

    expected = weighted_density(good) / (
        weighted_density(good) + weighted_density(poor)
    )
    model = QualityModel.of(poor, good, pooling=0, shrinkage=0)
    assert model.probability(points) == pytest.approx(expected, abs=1e-6)


def test_keeps_unseen_prose_and_drops_corrupted_text(spark, model):
    docs_df = with_conflicting_columns(documents(spark, generate_texts(2, 200).items()))
    filtered_df = drop_low_quality_documents(docs_df, model)
    assert sorted(filtered_df.collect()) == sorted(
        docs_df.where("doc_id % 4 > 0").collect()
    )


def test_allows_one_repeated_passage_but_drops_highly_repetitive_text(spark, model):
    rng = Random(4)
    parts = [(prose(rng, 150), prose(rng, 150)) for _ in range(20)]
    single_repeat_texts = [f"{passage} {rest} {passage}" for passage, rest in parts]
    repetitive_texts = [" ".join(passage.split()[:5] * 40) for passage, _ in parts]
    filtered_df = drop_low_quality_documents(
        documents(spark, enumerate(single_repeat_texts + repetitive_texts)), model
    )
    assert sorted(row.text for row in filtered_df.collect()) == sorted(
        single_repeat_texts
    )


def test_fits_same_model_without_broadcasting_labels(scattered, model):
    no_broadcast_model = fit_test_model(scattered)
    assert no_broadcast_model.good.mean == pytest.approx(model.good.mean)
    assert no_broadcast_model.poor.whitening == pytest.approx(
        model.poor.whitening, abs=1e-6
    )


def test_scores_edge_case_and_very_long_texts(spark, model):
    texts = [*EDGE_CASE_TEXTS, prose(Random(3), 200_000)]
    scores = dict(score_quality(documents(spark, enumerate(texts)), model).collect())
    assert len(scores) == len(texts) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[texts.index(None)] == scores[texts.index("")]


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 0.5),
        ([(0, 1), (0, 1), (1, 1), (2, 1), (2, 0), (3, None), (4, 7), (None, 0)], 0.75),
    ],
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs_df = documents(spark, enumerate(EDGE_CASE_TEXTS))
    model = fit_quality_model(docs_df, spark.createDataFrame(labels, LABELS))
    assert {round(row.score, 9) for row in score_quality(docs_df, model).collect()} == {
        score
    }


def test_query_is_accurate_on_held_out_labels(spark, large_data):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(large_data, "labels")
    }
    rows = queries.quality_scores(spark, large_data).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) > 0.95

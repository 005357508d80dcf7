"""Test text statistics against SQL and robust covariance estimation against a NumPy reference."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    create_duckdb_with_tables,
    edge_case_documents,
    edge_case_rows,
    edge_case_texts,
    generate_text,
)
from tests.support import assert_matches_sql, create_df, collect_tuples, written_plans
from tillroll.llm.quality_rules import judge_quality
from tillroll.llm.queries import equivalent_sql, quality_outliers
from tillroll.llm.robust_covariance import (
    chi_square_cdf,
    chi_square_quantile,
    fit_robust_models,
)


def test_sample_matches_sql_and_labels_without_python_workers(spark, data_dir, sample):
    with written_plans() as plans:
        verdicts = quality_outliers(spark, data_dir)
    assert plans and not any(
        node in plan
        for plan in plans
        for node in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
    connection = create_duckdb_with_tables(documents=sample("documents"))
    assert_matches_sql(
        verdicts.drop("kept", "distance"), connection, equivalent_sql("text_statistics")
    )

    confusion_matrix = Counter(
        collect_tuples(
            verdicts.where("NOT base_failed").join(sample("labels"), "doc_id"),
            "quality",
            "kept",
        )
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    )
    assert verdicts.where("base_failed AND kept").isEmpty()


def test_edge_case_text_statistics_match_sql(spark):
    unique_words = " ".join(map(str, range(25)))
    texts = edge_case_texts() | {
        1: "a b c a b c d",
        2: "a a a a",
        3: f"{unique_words} {'z ' * 25}",
        4: f"{unique_words} {'z ' * 26}",
    }
    docs = documents(spark, texts)
    verdicts = judge_quality(docs)
    connection = create_duckdb_with_tables(documents=docs)
    assert_matches_sql(
        verdicts.drop("kept", "distance"), connection, equivalent_sql("text_statistics")
    )
    verdicts_by_id = {row.doc_id: row for row in verdicts.collect()}
    assert [
        (verdicts_by_id[doc_id].n_repeat_words, verdicts_by_id[doc_id].kept)
        for doc_id in (1, 2, 3, 4)
    ] == [
        (6, False),
        (4, False),
        (25, True),
        (26, False),
    ]


def test_all_edge_case_rows_are_classified_and_tiny_corpus_uses_only_base_rules(spark):
    verdicts = judge_quality(edge_case_documents(spark)).collect()
    assert Counter(row.doc_id for row in verdicts) == Counter(
        doc_id for doc_id, _ in edge_case_rows()
    )
    assert all(row.distance is None and row.kept != row.base_failed for row in verdicts)
    assert judge_quality(documents(spark, {})).isEmpty()


def test_outliers_are_detected_per_cohort_with_fallback_for_small_cohorts(spark):
    rng = random.Random(1)
    duplicate_text = generate_text(rng, 80)
    rows = [(doc_id, generate_text(rng, 80), "en", "news") for doc_id in range(150)]
    rows += [
        (doc_id, generate_text(rng, 80).upper(), "en", None)
        for doc_id in range(200, 225)
    ]
    rows += [(doc_id, duplicate_text, "fr", "copies") for doc_id in range(300, 325)]
    uppercase_text = generate_text(rng, 80).upper()
    normal_text = generate_text(rng, 80)
    rows += [
        (901, uppercase_text, "en", "news"),
        (902, normal_text, "en", None),
        (903, uppercase_text, "en", "tiny"),
    ]
    rows += [
        (904, normal_text, "en", "tiny"),
        (905, uppercase_text, None, None),
        (906, normal_text, None, None),
    ]
    verdicts = judge_quality(
        create_df(spark, DOCUMENTS_SCHEMA, [(*row, None) for row in rows]),
        min_cohort=20,
    )
    assert sorted(collect_tuples(verdicts.where("NOT kept"), "doc_id")) == [
        (901,),
        (902,),
        (903,),
        (905,),
    ]


def fit_reference_mcd(points, min_std, support_fraction=0.75):
    """Fit a reference minimum covariance determinant (MCD) model with exact C-steps from random starts, then the production reweighting."""
    rng = np.random.default_rng(0)
    n_features = points.shape[1]

    def fit(subset, fraction):
        consistency_factor = fraction / chi_square_cdf(
            chi_square_quantile(fraction, n_features), n_features + 2
        )
        return subset.mean(axis=0), consistency_factor * np.cov(
            subset.T, bias=True
        ) + min_std**2 * np.eye(n_features)

    def squared_mahalanobis(centre, covariance):
        return ((points - centre) @ np.linalg.inv(covariance) * (points - centre)).sum(
            axis=1
        )

    models = [
        fit(rng.choice(points, n_features + 2), support_fraction) for _ in range(10)
    ]
    for _ in range(15):
        models = [
            fit(
                points[
                    np.argsort(squared_mahalanobis(*model))[
                        : int(support_fraction * len(points))
                    ]
                ],
                support_fraction,
            )
            for model in models
        ]
    best_model = min(models, key=lambda model: np.linalg.det(model[1]))
    return fit(
        points[
            squared_mahalanobis(*best_model) <= chi_square_quantile(0.975, n_features)
        ],
        0.975,
    )


def test_fit_is_robust_to_20_percent_clustered_outliers(spread):
    rng = np.random.default_rng(2)
    true_covariance = np.array([[1, 0.9, 0], [0.9, 1, 0.2], [0, 0.2, 2]])
    cohorts = {
        name: centre
        + np.vstack(
            [
                rng.multivariate_normal([0] * 3, true_covariance, 800),
                rng.normal([3, -3, 0], 0.3, (200, 3)),
            ]
        )
        for name, centre in (("near", [0, 0, 0]), ("far", [50, 20, -7]))
    }
    rows = [
        (name, point.tolist()) for name, points in cohorts.items() for point in points
    ]
    models = fit_robust_models(
        create_df(spread, "cohort string, point array<double>", rows), [0.01] * 3
    ).collect()
    assert len(models) == 2
    for name, centre, precision in models:
        expected_centre, expected_covariance = fit_reference_mcd(cohorts[name], 0.01)
        covariance = np.linalg.inv(np.reshape(precision, (3, 3)))
        assert centre == pytest.approx(expected_centre, abs=0.02)
        assert covariance == pytest.approx(expected_covariance, abs=0.04)
        assert covariance == pytest.approx(true_covariance, abs=0.3)


def test_chi_square_quantiles_match_the_published_table():
    actual = [
        chi_square_quantile(*case)
        for case in ((0.95, 1), (0.5, 2), (0.975, 5), (0.999, 10))
    ]
    assert actual == pytest.approx([3.841, 1.386, 12.833, 29.588], abs=0.001)

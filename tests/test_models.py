"""Each model must beat a naive baseline on the holdout period, with no data leakage from that period."""

import random
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, when

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_duckdb_from_dir,
    create_fact_df,
    make_sale,
    collect_tuples,
    written_plans,
)
from tillroll.models import categories, clusters, customers, forecast, recommendations
from tillroll.queries import predictions
from tillroll.queries.catalog import render_equivalent_sql
from tillroll.sources.tables import read_fact, read_products

SALES_SQL = f"({render_equivalent_sql('category_sales')})"


def area_under_curve(scores, labels):
    n_positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - n_positives * (n_positives + 1) / 2)
        / n_positives
        / (~labels).sum()
    )


def test_clusters_have_lower_inertia_than_octant_baseline(spark, data_dir):
    result_pdf = predictions.cluster_customers(spark, data_dir).toPandas()
    features = np.c_[
        result_pdf.recency_days,
        np.log1p(result_pdf.frequency),
        np.log1p(result_pdf.monetary.astype(float).fillna(0).clip(0)),
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_squared_distances(labels):
        cluster_ids, cluster_indices = np.unique(labels, return_inverse=True)
        squared_distances = np.stack(
            [
                ((features - features[labels == cluster_id].mean(axis=0)) ** 2).sum(
                    axis=1
                )
                for cluster_id in cluster_ids
            ],
            axis=1,
        )
        return squared_distances[
            np.arange(len(features)), cluster_indices
        ], squared_distances.min(axis=1)

    assigned_distances, nearest_distances = compute_squared_distances(
        result_pdf.cluster.to_numpy()
    )
    assert set(result_pdf.cluster) == set(range(8))
    assert (assigned_distances == nearest_distances).mean() >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.8 * compute_squared_distances((features > 0) @ [1, 2, 4])[0].sum()
    )


def test_churn_model_beats_recency_and_base_rate_baselines(spark, data_dir, duck):
    result_df = predictions.predict_churn(spark, data_dir)
    expected_sql = f"""
        SELECT customer_id, DATE '2025-03-20' - max(date_id) FILTER (date_id < '2025-03-20') AS recency_days,
               NOT bool_or(date_id BETWEEN '2025-03-20' AND '2025-06-17') AS churned
        FROM {SALES_SQL} WHERE customer_id IS NOT NULL GROUP BY 1 HAVING recency_days IS NOT NULL
    """
    assert_matches_sql(result_df.drop("churn_probability"), duck, expected_sql)
    result_pdf = result_df.toPandas()
    assert result_pdf.churn_probability.between(0, 1).all()
    assert area_under_curve(
        result_pdf.churn_probability, result_pdf.churned
    ) > area_under_curve(result_pdf.recency_days, result_pdf.churned)
    assert (
        (result_pdf.churn_probability - result_pdf.churned) ** 2
    ).mean() < 0.7 * result_pdf.churned.var(ddof=0)


def test_customer_value_model_beats_past_revenue_baseline(spark, data_dir, duck):
    result_df = predictions.predict_customer_value(spark, data_dir)
    expected_sql = f"""
        SELECT customer_id,
               coalesce(sum(amount) FILTER (DATE '2024-12-20' - date_id BETWEEN 1 AND 180), 0) AS past_revenue,
               coalesce(sum(amount) FILTER (date_id BETWEEN '2024-12-20' AND '2025-06-17'), 0) AS actual_revenue
        FROM {SALES_SQL} WHERE customer_id IS NOT NULL GROUP BY 1 HAVING min(date_id) < '2024-12-20'
    """
    assert_matches_sql(result_df.drop("predicted_revenue"), duck, expected_sql)
    past, actual, predicted = (
        result_df.drop("customer_id").toPandas().astype(float).to_numpy().T
    )
    assert (predicted >= 0).all() and 0.7 < predicted.sum() / actual.sum() < 1.4
    assert abs(predicted - actual).mean() < 0.8 * abs(past - actual).mean()


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir, duck):
    result_df = predictions.forecast_daily_revenue(spark, data_dir)
    expected_sql = f"""
        SELECT category, DATE '2025-05-21' + day::INT AS date_id,
               coalesce(sum(amount) FILTER (sales.date_id - DATE '2025-05-21' = day), 0) AS actual_revenue,
               coalesce(sum(amount) FILTER (sales.date_id - DATE '2025-05-14' = day % 7), 0) AS naive_revenue
        FROM {SALES_SQL} sales, range(28) days(day) GROUP BY category, day HAVING min(sales.date_id) < '2025-05-21'
    """
    assert_matches_sql(result_df.drop("forecast_revenue"), duck, expected_sql)
    actual, naive, predicted = (
        result_df.drop("category", "date_id").toPandas().astype(float).to_numpy().T
    )
    assert (predicted >= 0).all() and abs(predicted - actual).sum() < 0.85 * abs(
        naive - actual
    ).sum()


def get_purchased_products(data_dir, condition):
    purchases = create_duckdb_from_dir(data_dir).sql(
        f"SELECT customer_id, product_id FROM {SALES_SQL} WHERE quantity > 0 AND {condition}"
    )
    products_by_customer = defaultdict(set)
    for customer, product in purchases.filter("customer_id IS NOT NULL").fetchall():
        products_by_customer[customer].add(product)
    return products_by_customer


def get_validated_recommendations(spark, data_dir):
    purchases = get_purchased_products(data_dir, "date_id < '2025-01-01'")
    recommended = defaultdict(list)
    for customer, position, product in sorted(
        collect_tuples(predictions.recommend_products(spark, data_dir))
    ):
        recommended[customer].append(product)
        assert position == len(recommended[customer])
    known_products = set().union(*purchases.values())
    assert recommended.keys() <= purchases.keys()
    for customer, purchased in purchases.items():
        assert (
            len(recommended[customer])
            == len(set(recommended[customer]) & (known_products - purchased))
            == min(10, len(known_products - purchased))
        )
    return purchases, recommended


def test_recommendations_beat_popularity_baseline(spark, data_dir):
    purchases, recommended = get_validated_recommendations(spark, data_dir)
    holdout_purchases = get_purchased_products(data_dir, "date_id >= '2025-01-01'")
    buyer_counts = Counter(
        product for purchased in purchases.values() for product in purchased
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        len(
            holdout_purchases[customer]
            & set([p for p in popular_products if p not in purchased][:10])
        )
        for customer, purchased in purchases.items()
    )
    assert (
        sum(
            len(holdout_purchases[customer] & set(recommended[customer]))
            for customer in purchases
        )
        > 1.2 * baseline_hits
    )


def test_recommends_fewer_products_only_when_candidates_run_out(spread, awkward_dir):
    get_validated_recommendations(spread, awkward_dir)


def test_recommends_remaining_products_when_popular_ones_are_already_purchased(
    spread, monkeypatch
):
    monkeypatch.setattr(recommendations, "_PRODUCTS_PER_BLOCK", 4)
    partial_catalog_sales = [
        make_sale("2024-01-01", customer="7001", product=product)
        for product in range(25)
    ]
    full_catalog_sales = [
        make_sale("2024-01-01", customer="12", product=product) for product in range(40)
    ]
    result_df = recommendations.recommend(
        create_fact_df(spread, partial_catalog_sales + full_catalog_sales),
        date(2025, 1, 1),
    )
    assert sorted(collect_tuples(result_df)) == [
        ("7001", position, 24 + position) for position in range(1, 11)
    ]


@pytest.mark.parametrize("products_per_block", [9, 1000])
def test_scores_are_summed_exactly_without_shuffling_by_candidate(
    spread, monkeypatch, products_per_block
):
    monkeypatch.setattr(recommendations, "_PRODUCTS_PER_BLOCK", products_per_block)
    rng = random.Random(2)
    purchases = defaultdict(set)
    baskets = [
        (str(rng.randrange(25)), rng.sample(range(-5, 35), rng.randint(1, 7)))
        for _ in range(70)
    ]
    for customer, products in baskets:
        purchases[customer].update(products)
    cooccurrences = Counter(
        (a, b) for _, products in baskets for a in products for b in products
    )
    buyer_counts = Counter(
        product for purchased in purchases.values() for product in purchased
    )

    def get_top_products(purchased):
        def sort_key(product):
            confidences = (
                cooccurrences[a, product] * 10**6 // (cooccurrences[a, a] + 10)
                for a in purchased
                if cooccurrences[a, product] >= 2
            )
            score = sum(
                confidence for confidence in confidences if confidence >= 125_000
            )
            return -score, 0 if score else -buyer_counts[product], product

        return sorted(buyer_counts.keys() - purchased, key=sort_key)[:6]

    lines = [
        make_sale("2024-01-01", customer, product=product, invoice=str(invoice_no))
        for invoice_no, (customer, products) in enumerate(baskets)
        for product in products
    ]
    with written_plans() as plans:
        result_df = recommendations.recommend(
            create_fact_df(spread, lines), date(2025, 1, 1), 6, min_confidence=0.125
        )
    assert_same_rows(
        result_df,
        [
            (customer_id, *recommendation)
            for customer_id, purchased in purchases.items()
            for recommendation in enumerate(get_top_products(purchased), 1)
        ],
    )
    assert not re.search(
        r"hashpartitioning\(customer_id#\d+, threshold#\d+, product_id#", "".join(plans)
    )


def test_confidence_threshold_is_tuned_on_purchases_before_cutoff(spark):
    """The rule 1 -> 2 has a smoothed confidence of 1/15, and buyers of product 1 later buy product 2."""
    lines = [
        make_sale("2024-01-01", customer=str(n), product=1, invoice=str(n))
        for n in range(50)
    ]
    lines += [
        make_sale("2024-01-01", customer=str(n), product=2, invoice=str(n))
        for n in range(4)
    ]
    lines += [
        make_sale("2024-01-01", customer=f"other {n}", product=3) for n in range(9)
    ]
    lines += [
        make_sale("2024-12-01", customer=str(n), product=2) for n in range(10, 20)
    ]
    lines += [make_sale("2025-01-01", customer=str(n), product=3) for n in range(50)]
    assert (
        recommendations.tune_confidence_threshold(
            create_fact_df(spark, lines), date(2025, 1, 1), n_products=1
        )
        == 0.05
    )


def test_seasonality_is_learned_from_all_prior_years(spark, small_dir):
    """Revenue triples around June of every year except the most recent one."""
    days = [date(2020, 1, 1) + timedelta(offset) for offset in range(1978)]
    peak_days = {
        day
        for day in days
        if day.year < 2024 and (5, 20) < (day.month, day.day) < (7, 10)
    }
    fact_df = create_fact_df(
        spark, [make_sale(day, quantity=3 if day in peak_days else 1) for day in days]
    )
    forecast_df = forecast.forecast_revenue(
        fact_df, read_products(spark, small_dir), date(2025, 6, 1)
    )
    assert [
        revenue for revenue, in collect_tuples(forecast_df, "forecast_revenue")
    ] == pytest.approx([30] * 28)


def test_classifier_handles_large_vocabulary_case_insensitively(spark):
    word_id = col("id") % 100_000
    is_train = col("id") < 100_000
    products_df = spark.range(200_000).select(
        col("id").alias("product_id"),
        concat(when(is_train, "gift word").otherwise("GIFT Word"), word_id).alias(
            "description"
        ),
        (word_id % 7).cast("string").alias("category"),
        when(is_train, "2023-12-31 23:59:59")
        .otherwise("2024-01-01")
        .cast("timestamp_ntz")
        .alias("created_at"),
    )
    result_df = categories.classify_products(products_df, datetime(2024, 1, 1))
    correct_counts_df = (
        result_df.where("predicted_category = category").groupBy("split").count()
    )
    assert_same_rows(correct_counts_df, [("test", 100_000), ("train", 100_000)])


def test_categories_are_learned_from_descriptions(spark, data_dir, duck):
    result_df = predictions.classify_product_category(spark, data_dir)
    train_sql = "SELECT product_id FROM dim_product WHERE category IS NOT NULL AND created_at < '2024-01-01'"
    assert_matches_sql(
        result_df.where("split = 'train'").select("product_id"), duck, train_sql
    )
    result_pdf = result_df.toPandas()
    train = result_pdf[result_pdf.split == "train"]
    test = result_pdf[result_pdf.split == "test"]
    assert set(result_pdf.predicted_category) <= set(train.category)
    assert ((result_pdf.split == "unlabelled") == result_pdf.category.isna()).all()
    assert (test.predicted_category == test.category).mean() > (
        test.category == train.category.mode()[0]
    ).mean() + 0.4


@pytest.mark.parametrize(
    "query",
    [
        predictions.cluster_customers,
        predictions.predict_churn,
        predictions.predict_customer_value,
        predictions.forecast_daily_revenue,
        predictions.classify_product_category,
    ],
)
def test_edge_case_rows_get_valid_predictions(spread, awkward_dir, query):
    predicted = [row[-1] for row in query(spread, awkward_dir).collect()]
    assert predicted and all(
        isinstance(value, str) or 0 <= value < float("inf") for value in predicted
    )


def test_models_handle_minimal_input(spark):
    fact_df = create_fact_df(spark, [make_sale("2025-01-01")])
    today = date(2025, 2, 1)
    assert collect_tuples(clusters.cluster_customers(fact_df, today), "cluster") == [
        (0,)
    ]
    two_cluster_df = create_fact_df(
        spark,
        [
            make_sale("2025-01-01"),
            make_sale("2025-01-09", customer="12"),
            make_sale("2025-01-09", customer="13"),
        ],
    )
    assert (
        len(
            set(
                collect_tuples(
                    clusters.cluster_customers(two_cluster_df, today), "cluster"
                )
            )
        )
        == 2
    )
    assert collect_tuples(
        customers.predict_churn(fact_df, today), "churn_probability"
    ) == [(0.5,)]
    assert (
        collect_tuples(customers.predict_value(fact_df, today), "predicted_revenue")[0][
            0
        ]
        > 0
    )
    assert collect_tuples(recommendations.recommend(fact_df, today)) == []


@pytest.mark.parametrize(
    "predict",
    [
        lambda fact_df, _, cutoff: customers.predict_churn(fact_df, cutoff).drop(
            "churned"
        ),
        lambda fact_df, _, cutoff: customers.predict_value(fact_df, cutoff).drop(
            "actual_revenue"
        ),
        lambda fact_df, products_df, cutoff: forecast.forecast_revenue(
            fact_df, products_df, cutoff
        ).drop("actual_revenue"),
        lambda fact_df, _, cutoff: recommendations.recommend(fact_df, cutoff),
    ],
    ids=["churn", "value", "forecast", "recommendations"],
)
def test_holdout_sales_do_not_leak_into_predictions(spark, small_dir, predict):
    fact_df = read_fact(spark, small_dir)
    products_df = read_products(spark, small_dir)
    cutoff = date(2025, 1, 1)
    assert_same_rows(
        predict(
            fact_df.where(col("date_id") < cutoff).repartition(3), products_df, cutoff
        ),
        predict(fact_df, products_df, cutoff),
    )

"""K-means customer clustering, as an alternative to the rule-based segments."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, greatest, lit, log1p, stddev_pop, struct

from tillroll.reports import rfm
from tillroll.sources.scratch import materialize

# K-means has converged once no centroid moves by more than this many standard deviations.
_CENTRE_TOLERANCE = 0.02
_MAX_ITERATIONS = 100


def cluster_customers(
    fact: DataFrame, as_of: date, k: int = 8, seed: int = 42
) -> DataFrame:
    """Return each customer's RFM measures and assigned `cluster`, from 0 to k - 1.

    Frequency and monetary value are log-transformed so that a few resellers do not dominate the clusters, and all
    three features are standardized.
    """
    rfm_metrics = rfm.metrics(rfm.exclude_guests(fact), as_of)
    customers = materialize(
        rfm_metrics.select(col("customer_id").alias("customer_code"), *rfm.MEASURES)
    )
    features = [
        col("recency_days"),
        log1p("frequency"),
        log1p(greatest("monetary", lit(0))),
    ]
    stat_exprs = (struct(avg(feature), stddev_pop(feature)) for feature in features)
    feature_stats = customers.agg(*stat_exprs).first()
    if not any(stddev for _, stddev in feature_stats):
        return customers.withColumn("cluster", lit(0))

    standardized = {
        f"coordinate_{i}": (feature - mean) / stddev if stddev else lit(0.0)
        for i, (feature, (mean, stddev)) in enumerate(zip(features, feature_stats))
    }
    assembler = VectorAssembler(inputCols=list(standardized), outputCol="features")
    vectors = assembler.transform(customers.withColumns(standardized))
    model = KMeans(
        k=k,
        seed=seed,
        tol=_CENTRE_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
        predictionCol="cluster",
    ).fit(vectors)
    return model.transform(vectors).select(*customers.columns, "cluster")

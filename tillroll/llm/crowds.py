"""Prune comparisons in oversized buckets when they cannot change the connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from tillroll.sources.scratch import materialize


def with_largest_component_flag(
    members_df: DataFrame, components_df: DataFrame, bucket_col: str, node_col: str
) -> DataFrame:
    """Add each member's current `component` and a `settled` flag marking the largest component in its bucket.

    Any two flagged members of a bucket are already connected. In a bucket dominated by near-duplicates, only the few
    unflagged members need to be compared with the rest.
    """
    lookup_df = components_df.select(col("node").alias(node_col), "component")
    members_df = materialize(
        members_df.join(lookup_df, node_col, "left").withColumn(
            "component", coalesce("component", node_col)
        )
    )
    sizes_df = members_df.groupBy(bucket_col, "component").count()
    largest_df = sizes_df.groupBy(bucket_col).agg(
        F.max(struct("count", "component"))["component"].alias("largest")
    )
    in_largest = col("component") == col("largest")
    return (
        members_df.join(materialize(largest_df), bucket_col)
        .withColumn("settled", in_largest)
        .drop("largest")
    )

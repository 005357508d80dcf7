"""Data quality reports. Violations are counted and never raise an error."""

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
    trim,
    when,
    zeroifnull,
)

from tillroll.functions.money import line_amount
from tillroll.functions.segments import SCORE_COLUMNS, MAX_SCORE
from tillroll.operators.cleaning import flag_cancelled, parse_lines, rejection_reason
from tillroll.operators.tasks import repartition_by_keys
from tillroll.schemas import AMOUNT
from tillroll.star import Star

# Star schema constraints, each declared on a (table, column) pair.
UNIQUE = (
    ("fact_sales", "sale_id"),
    ("dim_product", "product_id"),
    ("dim_product", "stock_code"),
    ("dim_customer", "customer_key"),
    ("dim_customer", "customer_code"),
)
NOT_NULL = (
    ("fact_sales", "invoice_no"),
    ("fact_sales", "quantity"),
    ("fact_sales", "unit_price"),
    ("dim_product", "stock_code"),
    ("dim_customer", "customer_code"),
)
FOREIGN_KEYS = {
    ("fact_sales", "product_id"): ("dim_product", "product_id"),
    ("fact_sales", "customer_id"): ("dim_customer", "customer_code"),
    ("fact_sales", "date_id"): ("dim_date", "date_id"),
}
MAX_LENGTHS = {
    ("fact_sales", "invoice_no"): 20,
    ("dim_product", "stock_code"): 20,
    ("dim_product", "description"): 500,
}


def count_constraint_violations(
    star: Star, calendar: DataFrame, scores: DataFrame | None = None
) -> DataFrame:
    """Count the `violations` of each declared constraint, including those on `scores` if provided.

    Row-level checks share one scan per table. Uniqueness and foreign key checks each read only their own columns.
    """
    tables = star.tables() | {"dim_date": calendar, "rfm_scores": scores}
    row_rules = [
        (table, column, "not_null", isnull(column)) for table, column in NOT_NULL
    ]
    row_rules += [
        (table, column, "max_length", length(column) > n)
        for (table, column), n in MAX_LENGTHS.items()
    ]
    checks = [
        _count_duplicate_keys(table, tables[table].dropna(subset=column), column)
        for table, column in UNIQUE
    ]
    for (table, column), (parent, key) in FOREIGN_KEYS.items():
        checks.append(
            _count_orphan_rows(table, tables[table], column, tables[parent].select(key))
        )
    if scores is not None:
        row_rules += [
            ("rfm_scores", score, "range", ~col(score).between(1, MAX_SCORE))
            for score in SCORE_COLUMNS
        ]
        checks.append(
            _count_duplicate_keys(
                "rfm_scores", scores, "customer_code", "analysis_date"
            )
        )

    results_by_table = defaultdict(list)
    for table, column, rule, is_violated in row_rules:
        results_by_table[table].append(
            _build_check_result(table, column, rule, count_if(is_violated))
        )
    checks += [
        _aggregate_check_results(tables[table], *results)
        for table, results in results_by_table.items()
    ]
    return reduce(DataFrame.union, checks)


def _build_check_result(
    table: str, column: str, rule: str, violations: Column
) -> Column:
    labels = (
        lit(table).alias("table_name"),
        lit(column).alias("column_name"),
        lit(rule).alias("rule"),
    )
    return struct(*labels, violations.alias("violations"))


def _aggregate_check_results(df: DataFrame, *results: Column) -> DataFrame:
    return df.agg(array(*results).alias("findings")).select(inline("findings"))


def _count_duplicate_keys(table: str, df: DataFrame, *keys: str) -> DataFrame:
    """Count duplicate rows, excluding the first occurrence of each key."""
    key_counts = repartition_by_keys(df.select(*keys), *keys).groupBy(*keys).count()
    return _aggregate_check_results(
        key_counts,
        _build_check_result(
            table, ",".join(keys), "unique", zeroifnull(F.sum(col("count") - 1))
        ),
    )


def _count_orphan_rows(
    table: str, df: DataFrame, column: str, parent_keys: DataFrame
) -> DataFrame:
    """Count rows whose non-null foreign key has no parent. Rows are aggregated by key before the anti join."""
    key_counts = df.dropna(subset=column).groupBy(column).count()
    unmatched = key_counts.join(parent_keys.toDF(column), column, "left_anti")
    return _aggregate_check_results(
        unmatched,
        _build_check_result(table, column, "foreign_key", zeroifnull(F.sum("count"))),
    )


def find_duplicate_lines(fact: DataFrame) -> DataFrame:
    """Find groups of lines that differ only in ID and load time, with the excess amount the duplicates add."""
    content_columns = [
        name for name in fact.columns if name not in ("sale_id", "created_at")
    ]
    groups = fact.groupBy(*content_columns).agg(
        F.min("sale_id").alias("first_sale_id"), count("*").alias("n_copies")
    )
    excess = ((col("n_copies") - 1) * line_amount()).cast(AMOUNT).alias("excess_amount")
    duplicates = groups.filter(col("n_copies") > 1)
    return duplicates.select(
        "first_sale_id",
        "invoice_no",
        "date_id",
        "product_id",
        "is_cancelled",
        "n_copies",
        excess,
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Profile each string column: null, blank, padded and distinct counts, maximum length and most frequent value."""
    string_columns = [name for name, dtype in raw.dtypes if dtype == "string"]
    unpivoted = raw.unpivot([], string_columns, "column_name", "value").withColumn(
        "rows", lit(1)
    )
    # Add a zero-count null row per column so that every column is profiled even if the export is empty.
    placeholders = raw.sparkSession.tvf.explode(lit(string_columns)).select(
        "*", lit(None), lit(0)
    )
    frequencies = (
        unpivoted.union(placeholders)
        .groupBy("column_name", "value")
        .agg(F.sum("rows").alias("rows"))
    )

    value, row_count = col("value"), col("rows")
    is_blank = trim(value) == ""

    def row_count_if(condition: Column) -> Column:
        return when(condition, row_count).otherwise(0)

    return frequencies.groupBy("column_name").agg(
        F.sum(row_count_if(value.isNull())).alias("n_null"),
        F.sum(row_count_if(is_blank)).alias("n_blank"),
        F.sum(row_count_if(~is_blank & (trim(value) != value))).alias("n_padded"),
        count(value).alias("n_distinct"),
        F.max(length(value)).alias("max_length"),
        F.min(when(value.isNotNull(), struct(-row_count, value)))["value"].alias(
            "top_value"
        ),
        F.max(row_count_if(value.isNotNull())).alias("top_count"),
    )


def audit_files(
    records: DataFrame, files: DataFrame, key: str = "file_id"
) -> DataFrame:
    """Add total, malformed, rejected, clean and cancelled record counts to each row of `files`."""
    validated = flag_cancelled(parse_lines(records)).withColumn(
        "valid", rejection_reason().isNull()
    )
    is_malformed = col("is_malformed")
    is_valid = col("valid")
    count_conditions = {
        "n_records": lit(True),
        "n_malformed": is_malformed,
        "n_rejected": ~is_malformed & ~is_valid,
        "n_clean": ~is_malformed & is_valid,
        "n_cancelled": ~is_malformed & is_valid & col("is_cancelled"),
    }
    per_file = validated.groupBy(key).agg(
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        )
    )
    return files.join(per_file, key, "left").fillna(0, list(count_conditions))

"""Generate synthetic recent sales to populate a dashboard when the historical data is too old."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    date_sub,
    floor,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from tillroll.functions.draws import uniform, uniform_integer
from tillroll.operators.ordering import with_position
from tillroll.operators.sampling import DEFAULT_SEED, sample_exact
from tillroll.schemas import INT, PRICE, TIMESTAMP

# Invoice numbering and price and quantity jitter ranges for synthetic lines.
INVOICE_PREFIX = "SYN"
INVOICE_NUMBER_RANGE = (100_000, 999_999)
PRICE_FACTOR_RANGE = (0.85, 1.15)
QUANTITY_FACTOR_RANGE = (0.8, 1.2)
DAYS_PER_MONTH = 30

_MAX_PRICE = Decimal("99999999999999.9999")
_MAX_QUANTITY = 2**31 - 1
_MAX_ROW_ID = 2**63 - 1


@dataclass(frozen=True)
class AugmentationConfig:
    """Settings for copying a `fraction` of the non-cancelled lines into the last `months` months."""

    months: int = 18
    fraction: float = 0.1
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if self.months < 0 or not 0 <= self.fraction <= 1:
            raise ValueError(
                "months cannot be negative, and fraction must lie from 0 to 1"
            )


def redate(
    lines: DataFrame,
    as_of: date,
    months: int = AugmentationConfig.months,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Set each line's `invoice_date` to midnight on a random day in the `months` up to and including `as_of`."""
    days_back = uniform_integer("row_id", seed, "day", 0, DAYS_PER_MONTH * months)
    return lines.withColumn(
        "invoice_date", date_sub(lit(as_of), days_back).cast(TIMESTAMP)
    )


def renumber_invoices(lines: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Assign each line a random synthetic invoice number. Numbers may collide."""
    invoice_number = uniform_integer("row_id", seed, "invoice", *INVOICE_NUMBER_RANGE)
    return lines.withColumn(
        "invoice_no", concat(lit(INVOICE_PREFIX), invoice_number.cast("string"))
    )


def jitter(lines: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Apply random jitter to each line's price and quantity. The quantity is rounded down, with a minimum of 1."""
    price = col("unit_price") * uniform(
        "row_id", seed, "price", *PRICE_FACTOR_RANGE
    ).cast("decimal(10,9)")
    quantity = floor(
        col("quantity") * uniform("row_id", seed, "quantity", *QUANTITY_FACTOR_RANGE)
    )
    return lines.withColumns(
        {
            "unit_price": when(price > _MAX_PRICE, _MAX_PRICE)
            .otherwise(price)
            .cast(PRICE),
            "quantity": least(greatest(quantity, lit(1)), lit(_MAX_QUANTITY)).cast(INT),
        }
    )


def ensure_row_id_capacity(lines: DataFrame) -> DataFrame:
    """Renumber `lines` from 1, preserving order, if appending synthetic lines could overflow `row_id`."""
    max_row_id, n_rows = lines.agg(zeroifnull(F.max("row_id")), count("*")).first()
    return (
        lines
        if max_row_id + n_rows <= _MAX_ROW_ID
        else _assign_row_ids_after(lit(0), lines)
    )


def generate_synthetic_lines(
    lines: DataFrame, as_of: date, settings: AugmentationConfig = AugmentationConfig()
) -> DataFrame:
    """Return perturbed copies of a sample of the clean lines, numbered in source order after the maximum `row_id`.

    `lines` is scanned several times, so pass a materialized DataFrame. See also `ensure_row_id_capacity`.
    """
    synthetic_lines = (
        sample_exact(
            lines.filter(~col("is_cancelled")),
            "row_id",
            settings.fraction,
            settings.seed,
        )
        .transform(redate, as_of, settings.months, settings.seed)
        .transform(renumber_invoices, settings.seed)
        .transform(jitter, settings.seed)
    )
    return _assign_row_ids_after(lines.agg(F.max("row_id")).scalar(), synthetic_lines)


def augment(
    lines: DataFrame, as_of: date, settings: AugmentationConfig = AugmentationConfig()
) -> DataFrame:
    """Append the output of `generate_synthetic_lines` to the clean lines, adding `source_row_id` and `is_synthetic`."""
    with_lineage = lines.withColumns(
        {"source_row_id": col("row_id"), "is_synthetic": lit(False)}
    )
    originals = ensure_row_id_capacity(with_lineage)
    return originals.unionByName(
        generate_synthetic_lines(originals, as_of, settings).withColumn(
            "is_synthetic", lit(True)
        )
    )


def _assign_row_ids_after(last_id: Column, lines: DataFrame) -> DataFrame:
    return (
        with_position(lines, ["row_id"])
        .withColumn("row_id", last_id + col("position"))
        .select(*lines.columns)
    )

"""Dashboard measures for arbitrary user filter selections.

Each selection is assigned one bit. Sales lines, dates and distinct-count values carry a bitmask of the selections
they match, so a batch of selections is evaluated at the cost of a single one.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_compact,
    array_size,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    exists,
    explode,
    expr,
    getbit,
    inline,
    isnull,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
    trunc,
    when,
    zeroifnull,
)

from tillroll.functions.dates import truncate_to_month
from tillroll.functions.money import line_total, ratio, total
from tillroll.functions.segments import CHAMPIONS
from tillroll.operators.joins import join_customers
from tillroll.operators.ordering import with_position
from tillroll.operators.sales import valid_sales
from tillroll.reports.measures import (
    DASHBOARD_MEASURES,
    get_distinct_count_columns,
    is_recent,
    with_derived_measures,
)
from tillroll.session import run_concurrently
from tillroll.sources.scratch import materialize, stored_result
from tillroll.star import Star

SELECTION_MEASURES = (
    *DASHBOARD_MEASURES,
    "revenue_mtd",
    "active_customers",
    "champion_count",
    "champion_share",
)
SELECTIONS_PER_PASS = 63

# Maps each revenue measure to the date span it sums over.
_REVENUE_SPANS = {
    "revenue": "selected",
    "revenue_mtd": "month_to_date",
    "revenue_ytd": "year_to_date",
    "revenue_prev_month": "previous_month",
    "revenue_prev_year": "previous_year",
}
_PRODUCT_FILTER_COLUMNS = {"stock_codes": "stock_code", "categories": "category"}


@dataclass(frozen=True)
class Selection:
    """A user's dashboard filters, as SQL predicates. An omitted filter matches all rows.

    `days` applies to the calendar, `products` and `customers` to their dimensions, and `countries` to the
    sale's own `country`. A dimension filter excludes sales with no matching dimension row, such as guest sales.
    """

    name: str
    days: str | None = None
    products: str | None = None
    customers: str | None = None
    countries: str | None = None


@dataclass(frozen=True)
class _Filter:
    """A lookup from `key` to its selection bitmask `met`, with default masks for null and unmatched keys."""

    masks: DataFrame
    if_null: int
    otherwise: int

    def also(self, other: "_Filter") -> "_Filter":
        joined = self.masks.join(other.masks.toDF("key", "other"), "key", "full")
        combined_mask = coalesce("met", lit(self.otherwise)).bitwiseAND(
            coalesce("other", lit(other.otherwise))
        )
        masks = joined.select("key", combined_mask.alias("met"))
        return _Filter(
            masks, self.if_null & other.if_null, self.otherwise & other.otherwise
        )

    def through(self, dimension: DataFrame, key: str, attribute: str) -> "_Filter":
        """Convert this attribute filter to a filter on the dimension key. Unmatched keys have a null attribute."""
        masks = (
            self.narrow(_with_full_mask(dimension), attribute)
            .select(key, "mask")
            .toDF("key", "met")
        )
        return _Filter(masks, self.if_null, self.if_null)

    def narrow(self, df: DataFrame, join_key: str) -> DataFrame:
        """Clear the `mask` bits of the selections that do not match the row's `join_key` value."""
        if join_key == "customer_id":
            joined = join_customers(
                df, materialize(self.masks).withColumnRenamed("key", "customer_code")
            )
        else:
            joined = df.join(
                materialize(self.masks).withColumnRenamed("key", join_key),
                join_key,
                "left",
            )
        filter_mask = coalesce(
            "met", when(isnull(join_key), self.if_null).otherwise(self.otherwise)
        )
        return joined.withColumn("mask", col("mask").bitwiseAND(filter_mask)).drop(
            "met"
        )


def compute_selection_measures(
    star: Star,
    calendar: DataFrame,
    scores: DataFrame,
    selections: Sequence[Selection],
    as_of: date,
) -> DataFrame:
    """Compute one row of `SELECTION_MEASURES` per selection.

    Period comparisons replace the date filter and keep the other filters. To-date periods end on the last selected
    date, the previous month precedes the month of the first selected date, and the previous year shifts each selected
    date back one year. Dates come from `calendar`, whether or not they have sales. Champions are counted from `scores`
    using only the customer filter.
    """

    def build_dimension_filter(
        dimension: DataFrame, key: str, conditions: Sequence[str | None]
    ) -> _Filter:
        unfiltered_mask = sum(
            1 << bit for bit, condition in enumerate(conditions) if not condition
        )
        return _Filter(
            dimension.select(key, _build_bitmask(conditions)).toDF("key", "met"),
            unfiltered_mask,
            unfiltered_mask,
        )

    def compute_batch(batch: Sequence[Selection]) -> DataFrame:
        names, days, products, customers, countries = zip(*map(astuple, batch))
        return _compute_masked_measures(
            calendar.sparkSession.tvf.posexplode(lit(list(names))).toDF(
                "bit", "selection"
            ),
            valid_sales(star.fact).withColumn("mask", _build_bitmask(countries)),
            scores,
            calendar.select("date_id", _build_bitmask(days).alias("mask")),
            build_dimension_filter(star.products, "product_id", products),
            build_dimension_filter(star.customers, "customer_code", customers),
            as_of,
        )

    offsets = range(0, len(selections), SELECTIONS_PER_PASS)
    return reduce(
        DataFrame.union,
        (compute_batch(selections[i : i + SELECTIONS_PER_PASS]) for i in offsets),
    )


@stored_result
def saved_selection_measures(
    saved: DataFrame, star: Star, calendar: DataFrame, scores: DataFrame, as_of: date
) -> DataFrame:
    """Compute `SELECTION_MEASURES` per `selection_id` in a table of saved filters (see `schemas.SAVED_SELECTIONS`).

    A selection's filters are combined with AND, and a null filter or empty list matches all rows. A null list entry
    matches sales where the value is missing, such as guest sales. Lists are applied as joins, so they can be long.
    """
    saved = materialize(with_position(saved, ["selection_id"]))
    calendar, scores, bit = materialize(calendar), materialize(scores), col("bit")

    def compute_batch(offset: int) -> DataFrame:
        batch = saved.withColumn("bit", (col("position") - 1 - offset).cast("int"))
        batch = batch.filter(bit.between(0, SELECTIONS_PER_PASS - 1))
        filters = _build_list_filters(batch)
        product_filters = (
            filters[name].through(star.products, "product_id", column)
            for name, column in _PRODUCT_FILTER_COLUMNS.items()
        )
        return _compute_masked_measures(
            batch.select(bit, "selection_id"),
            filters["countries"].narrow(
                _with_full_mask(valid_sales(star.fact)), "country"
            ),
            scores,
            filters["days"].narrow(_build_date_range_masks(calendar, batch), "date_id"),
            reduce(_Filter.also, product_filters),
            filters["customer_ids"].also(
                filters["segments"].through(star.customers, "customer_code", "segment")
            ),
            as_of,
        )

    tasks = [
        partial(compute_batch, offset)
        for offset in range(0, max(saved.count(), 1), SELECTIONS_PER_PASS)
    ]
    return reduce(DataFrame.union, run_concurrently(saved.sparkSession, tasks))


def _build_list_filters(batch: DataFrame) -> dict[str, _Filter]:
    """Build a filter from the elements of each array column."""

    def mask_where(condition: Column) -> Column:
        return zeroifnull(bit_or(when(condition, _selection_bitmask())))

    array_columns = [name for name, dtype in batch.dtypes if dtype.startswith("array")]
    defaults = (
        struct(
            mask_where(zeroifnull(array_size(name)) == 0),
            mask_where(exists(name, isnull)),
        )
        for name in array_columns
    )
    filters = {}
    for name, (unfiltered_mask, null_mask) in zip(
        array_columns, batch.agg(*defaults).first()
    ):
        entries = batch.select(
            "bit", explode(array_compact(name)).alias("key")
        ).groupBy("key")
        masks = entries.agg(
            bit_or(_selection_bitmask()).bitwiseOR(unfiltered_mask).alias("met")
        )
        filters[name] = _Filter(masks, unfiltered_mask | null_mask, unfiltered_mask)
    return filters


def _build_date_range_masks(calendar: DataFrame, batch: DataFrame) -> DataFrame:
    """Return each date with a bitmask of the selections whose date range and holiday filters it matches."""

    def set_bit_if_match(mask: Column, date_filter: Column) -> Column:
        day = col("date_id")
        out_of_range = (day < date_filter["date_from"]) | (day > date_filter["date_to"])
        holiday_mismatch = date_filter["is_holiday"].isNotNull() & ~date_filter[
            "is_holiday"
        ].eqNullSafe(col("is_holiday"))
        return when(out_of_range | holiday_mismatch, mask).otherwise(
            mask + date_filter["own"]
        )

    date_filters = batch.agg(
        collect_list(
            struct(
                _selection_bitmask().alias("own"), "date_from", "date_to", "is_holiday"
            )
        )
    ).scalar()
    days = calendar.withColumn("wishes", date_filters)
    return days.select(
        "date_id",
        aggregate("wishes", lit(0).cast("long"), set_bit_if_match).alias("mask"),
    )


def _compute_masked_measures(
    selections: DataFrame,
    sales: DataFrame,
    scores: DataFrame,
    days: DataFrame,
    product_filter: _Filter,
    customer_filter: _Filter,
    as_of: date,
) -> DataFrame:
    """Compute the measures for each `bit` in `selections`. Both `sales` and `days` must have a `mask` column."""
    # One row per day, so the broadcast size is bounded by the calendar.
    spans = broadcast(materialize(_build_span_masks(days, selections.count())))
    sales = customer_filter.narrow(
        product_filter.narrow(sales, "product_id"), "customer_id"
    ).join(spans, "date_id")
    sales = sales.withColumns(
        {span: col(span).bitwiseAND(col("mask")) for span in _REVENUE_SPANS.values()}
    )
    scores = customer_filter.narrow(_with_full_mask(scores), "customer_code")

    distinct_inputs = _build_distinct_count_inputs(as_of)
    subtotals = [
        _sum_revenue_by_mask(sales),
        _count_distinct_by_mask(sales, distinct_inputs),
        _count_champions_by_mask(scores),
    ]
    subtotals = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), subtotals
    )

    def measure_value(measure: str, column: str) -> Column:
        return when(col("measure") == measure, col(column))

    count_measures = [*distinct_inputs, "champion_count", "scored_customers"]
    per_selection = (
        subtotals.withColumn(
            "bit", explode(sequence(lit(0), lit(SELECTIONS_PER_PASS - 1)))
        )
        .filter(getbit("mask", "bit") == 1)
        .groupBy("bit")
        .agg(
            *(
                total(measure_value(measure, "amount")).alias(measure)
                for measure in _REVENUE_SPANS
            ),
            *(
                F.sum(measure_value(measure, "count")).alias(measure)
                for measure in count_measures
            ),
        )
    )
    measures = selections.join(per_selection, "bit", "left").fillna(0, count_measures)
    measures = measures.withColumn(
        "champion_share", ratio("champion_count", "scored_customers")
    )
    return with_derived_measures(measures, SELECTION_MEASURES).select(
        *selections.drop("bit").columns, *SELECTION_MEASURES
    )


def _selection_bitmask() -> Column:
    return call_function("shiftleft", lit(1).cast("long"), col("bit"))


def _with_full_mask(df: DataFrame) -> DataFrame:
    return df.withColumn("mask", lit(2**SELECTIONS_PER_PASS - 1).cast("long"))


def _build_bitmask(conditions: Sequence[str | None]) -> Column:
    """Build a bitmask with a bit set for each condition that is true or omitted."""
    bits = (
        when(expr(condition or "true"), 1 << bit).otherwise(0)
        for bit, condition in enumerate(conditions)
    )
    return sum(bits, lit(0).cast("long"))


def _build_span_masks(calendar: DataFrame, n_selections: int) -> DataFrame:
    """For each date and span type, build a bitmask of the selections whose span contains that date."""
    day = col("date_id")
    selected = col("selected")
    selection_flags = transform(
        sequence(lit(0), lit(max(n_selections - 1, 0))),
        lambda bit: getbit("mask", bit) == 1,
    )
    first_day, last_day = (
        agg_fn(when(selected, day)).over(Window.partitionBy("bit"))
        for agg_fn in (F.min, F.max)
    )
    selected_in_month = count_if(selected).over(
        Window.partitionBy("bit", truncate_to_month(day))
    )
    days = calendar.select(
        day, posexplode(selection_flags).alias("bit", "selected")
    ).withColumns(
        {
            "month_to_date": day.between(truncate_to_month(last_day), last_day),
            "year_to_date": day.between(trunc(last_day, "year"), last_day),
            "previous_month": truncate_to_month(day)
            == add_months(truncate_to_month(first_day), -1),
            "whole_month": selected_in_month == F.day(F.last_day(day)),
        }
    )
    # A fully selected February is compared with all of the previous February, including any leap day.
    prev_year_date = add_months(day, -12)
    month_end = when(col("whole_month"), F.last_day(prev_year_date))
    comparison_dates = explode(array_compact(array(prev_year_date, month_end)))
    shifted = days.filter(selected).select(
        "bit", comparison_dates.alias("date_id"), selected.alias("previous_year")
    )
    masks = (
        bit_or(when(col(span), _selection_bitmask()).otherwise(0)).alias(span)
        for span in _REVENUE_SPANS.values()
    )
    return (
        days.unionByName(shifted, allowMissingColumns=True)
        .groupBy("date_id")
        .agg(*masks)
    )


def _build_distinct_count_inputs(as_of: date) -> dict[str, tuple[Column, Column]]:
    """Map each distinct-count measure to the column it counts and the bitmask of selections that include the line."""
    selected = col("selected")
    # The prefix maps all guests to a single value that cannot collide with a customer ID.
    customer_or_guest = concat_ws(":", lit("id"), "customer_id")
    return {
        name: (column, selected)
        for name, column in get_distinct_count_columns(SELECTION_MEASURES).items()
    } | {
        "order_count_prev_month": (col("invoice_no"), col("previous_month")),
        "active_customers": (customer_or_guest, when(is_recent(as_of), selected)),
    }


def _build_measure_entry(measure: str, mask: Column, *extra_fields: Column) -> Column:
    return struct(lit(measure).alias("measure"), mask.alias("mask"), *extra_fields)


def _sum_revenue_by_mask(sales: DataFrame) -> DataFrame:
    entries = (
        _build_measure_entry(measure, col(span))
        for measure, span in _REVENUE_SPANS.items()
    )
    totals = sales.groupBy(*_REVENUE_SPANS.values()).agg(line_total().alias("amount"))
    return totals.select(inline(array(*entries)), "amount")


def _count_distinct_by_mask(
    sales: DataFrame, distinct_inputs: dict[str, tuple[Column, Column]]
) -> DataFrame:
    entries = (
        _build_measure_entry(name, mask, column.cast("string").alias("member"))
        for name, (column, mask) in distinct_inputs.items()
    )
    return (
        sales.select(inline(array(*entries)))
        .filter((col("mask") != 0) & col("member").isNotNull())
        .groupBy("measure", "member")
        .agg(bit_or("mask").alias("mask"))
        .groupBy("measure", "mask")
        .count()
    )


def _count_champions_by_mask(scores: DataFrame) -> DataFrame:
    champion_mask = when(col("rfm_segment") == CHAMPIONS, col("mask"))
    entries = _build_measure_entry(
        "scored_customers", col("mask")
    ), _build_measure_entry("champion_count", champion_mask)
    return scores.select(inline(array(*entries))).groupBy("measure", "mask").count()

from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.support import assert_same_rows, create_df, collect_tuples
from tillroll.functions.money import rounded_ratio
from tillroll.functions.parsing import (
    parse_customer_id,
    parse_decimal,
    parse_integer,
    parse_timestamp,
)
from tillroll.operators.cleaning import (
    categorize_products,
    clean_lines,
    filter_stock_code,
    normalize_columns,
    rejected_lines,
)
from tillroll.operators.rules import categorize_by_rules
from tillroll.schemas import INT, PRICE
from tillroll.sources.tables import read_raw_lines, read_table

# The malformed field values in this module are synthetic test data.


def check_parser(spark, parser, expected, invalid_inputs):
    expected = expected | dict.fromkeys([None, "", " ", *invalid_inputs])
    input_df = create_df(spark, "text string", [(text,) for text in expected])
    assert dict(collect_tuples(input_df, "text", parser(col("text")))) == expected


def test_quantities_are_truncated_toward_zero(spark):
    expected = {
        "6": 6,
        " +6.0 ": 6,
        "-2.9": -2,
        "5.": 5,
        "-.5": 0,
        "1.5e2": 150,
        "25E-1": 2,
        "0e99": 0,
        "1e-999999999": 0,
    }
    expected |= {
        "2147483647.9": 2**31 - 1,
        "-2147483648": -(2**31),
        "0." + "9" * 50: 0,
        "0" * 50 + "7": 7,
    }
    invalid_inputs = [
        "two",
        "1,200",
        "6 pcs",
        "2147483648",
        "1e10",
        "1e2147483647",
        "NaN",
        "٣",
        "6\n",
        "\t6",
        ".",
        "-",
        "1d",
    ]
    check_parser(spark, lambda text: parse_integer(text, INT), expected, invalid_inputs)


def test_prices_are_rounded_half_away_from_zero(spark):
    expected = {
        ".85": ".85",
        "1.23455": "1.2346",
        "-1.23455": "-1.2346",
        "1e-03": ".001",
        "0.00004" + "9" * 50: "0",
    }
    invalid_inputs = [
        "2,55",
        "£3.10",
        "NaN",
        "Infinity",
        "99999999999999.99995",
        "1e14",
        "1e",
    ]
    check_parser(
        spark,
        lambda text: parse_decimal(text, PRICE),
        {k: Decimal(v) for k, v in expected.items()},
        invalid_inputs,
    )


def test_customer_ids_are_normalized(spark):
    expected = {
        "0013": "13",
        "13.0": "13",
        "-4": "-4",
        "1.3e1": "13",
        "9223372036854775807.5": "9223372036854775807",
    }
    check_parser(
        spark,
        parse_customer_id,
        expected,
        ["0", "0.0", "-0.9", "walk-in", "9223372036854775808"],
    )


def test_parses_month_first_and_year_first_timestamps(spread):
    expected = {
        "3/4/2024 8:26": datetime(2024, 3, 4, 8, 26),
        " 02/29/2024 ": datetime(2024, 2, 29),
        "2024-3-31 02:30:59": datetime(2024, 3, 31, 2, 30, 59),
    }
    invalid_inputs = [
        "2/29/2023",
        "13/1/2024",
        "3/4/24",
        "2024",
        "2024-03-04T08:26",
        "2024-03-04 24:00",
        "0000-01-01",
        "today",
    ]
    check_parser(
        spread,
        parse_timestamp,
        expected,
        [*invalid_inputs, "2024-03-04 08:26:60", "2024-03-04 08:26:00Z"],
    )


def test_headers_are_normalized_and_unknown_columns_kept(spark):
    raw_df = spark.range(1).select(
        *(
            lit("x").alias(name)
            for name in (" Invoice No ", "CUSTOMERID", "Sales Channel")
        )
    )
    assert normalize_columns(raw_df).columns == [
        "invoice_no",
        "customer_id",
        "sales_channel",
    ]


def test_stock_code_filter_matches_prefix_only(spark):
    codes_df = create_df(
        spark,
        "stock_code string",
        [
            (code,)
            for code in ("POST", "10003a", "M", "AB", "gift_01", " 100", "x\n100")
        ],
    )
    assert_same_rows(filter_stock_code(codes_df), [("POST",), ("10003a",)])
    assert_same_rows(filter_stock_code(codes_df, "^gift"), [("gift_01",)])


def test_rule_order_determines_category(spark):
    expected = {
        "candle box": "Storage",
        "rosette": "Sets & Bundles",
        "heart of Glass": "Home & Decoration",
        "": "Other",
        None: "Uncategorized",
    }
    lines_df = create_df(spark, "description string", [(text,) for text in expected])
    assert dict(collect_tuples(categorize_products(lines_df))) == expected
    assert (
        dict(collect_tuples(categorize_products(lines_df, [("Candle", "Light")])))[
            "candle box"
        ]
        == "Light"
    )


def test_every_line_is_either_clean_or_rejected(spark, awkward_dir):
    raw_df = read_raw_lines(spark, awkward_dir)
    assert_same_rows(
        collect_tuples(clean_lines(raw_df), "row_id")
        + collect_tuples(rejected_lines(raw_df), "row_id"),
        raw_df.select("row_id"),
    )


def test_joined_rules_match_inlined_rules(spread, awkward_dir):
    lines_df = read_raw_lines(spread, awkward_dir)
    rules_df = read_table(spread, awkward_dir, "category_rules")
    assert_same_rows(
        categorize_by_rules(lines_df, rules_df, max_inline_rules=2),
        categorize_by_rules(lines_df, rules_df),
    )


AMOUNTS = st.decimals(-(10**15), 10**15, places=4)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.tuples(AMOUNTS, AMOUNTS), min_size=50, max_size=50))
def test_rounded_ratio_avoids_double_rounding(spark, pairs):
    pairs = pairs + [
        (Decimal(a), Decimal(b))
        for a, b in (("49.9999", "10000"), ("-0.01", "2"), ("0.01", "-2"), ("1", "0"))
    ]
    with localcontext(prec=80):
        expected = [
            ((a / b).quantize(Decimal("0.01"), ROUND_HALF_UP) if b else None,)
            for a, b in pairs
        ]
    assert (
        collect_tuples(
            create_df(spark, "a decimal(38,4), b decimal(38,4)", pairs),
            rounded_ratio("a", "b"),
        )
        == expected
    )

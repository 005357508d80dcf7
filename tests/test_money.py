"""Test line amount totals against Python's exact decimal arithmetic."""

import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.support import create_df, collect_tuples
from tillroll.functions.money import line_total
from tillroll.schemas import AMOUNT

LINES_SCHEMA = "kind string, quantity int, unit_price decimal(18,4)"

_rng = random.Random(11)
GROUPS = {
    "mixed signs": [
        (_rng.randint(-99, 99), Decimal(_rng.randint(-(10**7), 10**7)) / 10_000)
        for _ in range(300)
    ],
    "only fractions": [(1, Decimal("0.9999"))] * 50 + [(3, Decimal("-0.0001"))],
    "largest price": [
        (90_000, Decimal("99999999999999.9999")),
        (-1, Decimal("0.0001")),
    ],
    "largest quantities": [(2**31 - 1, Decimal("999999.9999"))] * 40
    + [(-(2**31), Decimal("0.0003"))],
    "cancelling out": [(3, Decimal("0.3333")), (-1, Decimal("0.9999"))],
    "partly unknown": [(None, Decimal("2.5")), (2, None), (2, Decimal("1.0001"))],
    "all unknown": [(None, Decimal("2.5"))],
}


@pytest.fixture(scope="module")
def by_kind(spread):
    rows = [(kind, *line) for kind, lines in GROUPS.items() for line in lines]
    return create_df(spread, LINES_SCHEMA, rows).repartition(5).groupBy("kind")


def exact_total(lines):
    amounts = [
        quantity * price
        for quantity, price in lines
        if quantity is not None and price is not None
    ]
    return sum(amounts) if amounts else None


def test_line_total_is_exact_at_price_and_quantity_limits(by_kind):
    totals_df = by_kind.agg(line_total().alias("revenue"))
    assert totals_df.schema["revenue"].dataType == AMOUNT
    assert dict(collect_tuples(totals_df)) == {
        kind: exact_total(lines) for kind, lines in GROUPS.items()
    }


def test_line_total_sums_only_lines_matching_condition(by_kind):
    returns = {
        kind: [line for line in lines if (line[0] or 0) < 0]
        for kind, lines in GROUPS.items()
    }
    totals_df = by_kind.agg(line_total(where=col("quantity") < 0))
    assert dict(collect_tuples(totals_df)) == {
        kind: exact_total(lines) for kind, lines in returns.items()
    }

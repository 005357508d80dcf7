"""Rebuild the star schema from a full export in resumable steps."""

from collections.abc import Callable
from datetime import datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame

from tillroll.operators.conform import conform, load_time
from tillroll.operators.dimensions import build_customers, build_fact, build_products
from tillroll.plans.lasting import star_change
from tillroll.plans.setup import DAILY_REVENUE, add_calendar_days, store_fact
from tillroll.session import run_concurrently
from tillroll.sources.scratch import scratch_scope
from tillroll.sources.warehouse import Transaction, Warehouse
from tillroll.star import STAR_TABLES


class StarReload:
    """A full reload that writes staging tables hidden from readers and then publishes them atomically.

    Every step skips tables that are already staged. To resume after an interruption, rerun with the same `load_id`.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        load_id: str | None = None,
        loaded_at: datetime | None = None,
    ):
        self.warehouse = warehouse
        self.load_id = load_id or uuid4().hex
        self.loaded_at = loaded_at or load_time()

    def run(self, lines: DataFrame) -> None:
        """Run all remaining reload steps on the given clean lines."""
        with scratch_scope(self.warehouse.spark):
            lines = self.stage_input("lines", lines)
            self.stage_dimensions(lines)
            self.stage_fact(lines)
            with star_change(self.warehouse) as txn:
                self.publish(txn)

    def stage_input(self, name: str, df: DataFrame) -> DataFrame:
        """Stage `df` for the duration of the reload, so that a restart reads identical input."""
        staging_table = self._staged(name)
        with self.warehouse.change() as txn:
            if staging_table not in txn:
                txn.replace(staging_table, df)
        return txn.read(staging_table)

    def stage_dimensions(self, lines: DataFrame) -> None:
        def stage_table(table, build_fn):
            with self.warehouse.change() as txn:
                if self._staged(table) not in txn:
                    txn.replace(
                        self._staged(table),
                        conform(build_fn(lines), table, self.loaded_at),
                    )

        steps = [
            partial(stage_table, "dim_product", build_products),
            partial(stage_table, "dim_customer", build_customers),
        ]
        run_concurrently(self.warehouse.spark, steps)

    def stage_fact(self, lines: DataFrame) -> None:
        product_table, customer_table, fact_table = map(self._staged, STAR_TABLES)
        with self.warehouse.change() as txn:
            if fact_table not in txn:
                sales = build_fact(
                    lines, txn.read(product_table), txn.read(customer_table)
                )
                store_fact(
                    txn, conform(sales, "fact_sales", self.loaded_at), fact_table
                )

    def publish(self, txn: Transaction, *extra_steps: Callable) -> list:
        """Replace the current star schema with the staged tables, and add any missing dates to the calendar.

        Drops the stale daily revenue table and any staging tables left by unfinished reloads. Runs `extra_steps` on the
        new star schema concurrently with the calendar update, and returns their results.
        """
        for table in STAR_TABLES:
            txn.rename(self._staged(table), table)
        for stale_table in (DAILY_REVENUE, *txn.staged_tables()):
            txn.drop(stale_table)
        extend_calendar = partial(add_calendar_days, txn, txn.read("fact_sales"))
        return run_concurrently(self.warehouse.spark, [extend_calendar, *extra_steps])[
            1:
        ]

    def _staged(self, table: str) -> str:
        return f"reload-{self.load_id}/{table}"

"""The star schema: the sales fact table and its product and customer dimensions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

# Order matters: dimensions must be published before the fact table.
STAR_TABLES = ("dim_product", "dim_customer", "fact_sales")

# Streamed sales are stored in a separate table with the fact table's columns plus `stock_code`.
LIVE_SALES = "live_sales"


@dataclass(frozen=True)
class Star:
    """The star schema tables used by reports. Calendar attributes are derived from `date_id` and need no join."""

    products: DataFrame
    customers: DataFrame
    fact: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Return the three DataFrames keyed by warehouse table name."""
        return dict(zip(STAR_TABLES, (self.products, self.customers, self.fact)))

    def with_streamed(self, live_sales_df: DataFrame) -> "Star":
        """Return a copy with each streamed line appended to the fact table as a sale.

        A full load regenerates product surrogate keys, so `product_id` is looked up again by `stock_code`.
        """
        product_keys_df = self.products.select("stock_code", "product_id")
        streamed_df = live_sales_df.drop("product_id").join(
            product_keys_df, "stock_code", "left"
        )
        return Star(
            self.products,
            self.customers,
            self.fact.unionByName(streamed_df.select(*self.fact.columns)),
        )

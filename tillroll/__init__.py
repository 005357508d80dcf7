"""Retail sales analytics on Spark: build a star schema and reports from invoice lines."""

from tillroll.session import create_session
from tillroll.sources.warehouse import Warehouse
from tillroll.star import Star

__all__ = ["Star", "Warehouse", "create_session"]

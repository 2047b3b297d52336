"""Retail analytics on PySpark: turn raw shop tables and feeds into clean datasets and business reports."""

from tillworks.session import build_session
from tillworks.sources.shop import Shop
from tillworks.sources.tables import Table

__all__ = ["Shop", "Table", "build_session"]

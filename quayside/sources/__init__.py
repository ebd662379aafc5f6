"""Readers for landing feeds and the partitioned warehouse store."""

from quayside.sources.feeds import SchemaMismatch, read_feed
from quayside.sources.warehouse import LoadRecord, Warehouse

__all__ = ["LoadRecord", "SchemaMismatch", "Warehouse", "read_feed"]

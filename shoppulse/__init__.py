"""Batch and streaming Spark jobs for e-commerce event analytics."""

from shoppulse.sinks.tables import read_table
from shoppulse.streaming.job import StreamOptions

__all__ = ["StreamOptions", "read_table"]
__version__ = "0.1.0"

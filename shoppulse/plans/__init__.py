"""Utilities for query plan inspection, lineage truncation and scan pruning."""

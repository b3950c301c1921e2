"""Data quality reports for the source logs."""

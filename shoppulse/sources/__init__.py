"""Explicit schemas and readers for logs, delimited text, Kafka topics and catalog tables."""

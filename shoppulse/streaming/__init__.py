"""Run jobs as restartable Structured Streaming queries."""

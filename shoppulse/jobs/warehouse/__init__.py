"""SQL access to the logs through catalog tables, and output folder maintenance."""

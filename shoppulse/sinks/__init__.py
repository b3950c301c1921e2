"""Output sinks: versioned tables, job outputs, message topics and databases."""

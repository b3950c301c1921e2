"""Landing jobs: validation and ingestion of incoming files."""

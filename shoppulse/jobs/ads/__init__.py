"""Ad jobs: daily click limits, clicks per province, conversion attribution and click fraud detection."""

"""Page views and visitors."""

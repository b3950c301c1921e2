"""Jobs that process temperature sensor readings."""

"""Jobs that consume the sensor message topic."""

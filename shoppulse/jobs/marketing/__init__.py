"""App marketing events by channel."""

"""Orders and their payment deadlines."""

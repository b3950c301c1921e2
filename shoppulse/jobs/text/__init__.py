"""Word counts and other jobs over lines of text."""

"""Request metrics and top pages from the web server log."""

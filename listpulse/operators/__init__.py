"""Operators: measurements and reports over the server tables and the scrape history."""

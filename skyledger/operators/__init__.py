"""Reusable DataFrame operators: keys, star building, cleaning, records, graphs."""

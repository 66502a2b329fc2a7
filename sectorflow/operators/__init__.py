"""Reusable DataFrame-to-DataFrame steps the query plans are built from."""

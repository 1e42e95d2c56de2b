"""Reusable relational building blocks: top-1 per key, unique lookups, star enrichment."""

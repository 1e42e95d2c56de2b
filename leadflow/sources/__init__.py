"""Reading raw exports and lookups, and publishing results."""

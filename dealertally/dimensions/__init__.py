"""Partners, periods and lookups, resolved from their versioned source tables."""

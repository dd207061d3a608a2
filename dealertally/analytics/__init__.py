"""Rankings, rollups, cohort analysis and approximate aggregates over the commission history."""

"""Reports for a commission period."""

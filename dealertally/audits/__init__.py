"""Audits and reconciliations that explain reported amounts and flag discrepancies."""

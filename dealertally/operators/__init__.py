"""Generic DataFrame operators with no commission-specific logic."""

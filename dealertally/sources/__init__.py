"""Readers for the exports and the inbox, and writers for tables, ledgers and outbound files."""

"""Accounts-payable lines, numbered payment runs and the feeds to finance."""

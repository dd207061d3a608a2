"""Tables for BI tools, each fully refreshed from a stored report."""

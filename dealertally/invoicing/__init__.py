"""Self-billed invoices: lines, totals, formatted text and document manifests."""

"""Run scheduling and file sequence numbering."""

"""End-to-end pipelines that chain the jobs and can be restarted after an interruption."""

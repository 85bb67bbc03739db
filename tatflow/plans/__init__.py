"""End-to-end pipelines of both profiles."""

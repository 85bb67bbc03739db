"""DataFrame-to-DataFrame transforms of both profiles, checks and reports."""

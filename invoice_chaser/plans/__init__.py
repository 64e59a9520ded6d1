"""Jobs that chain the operators and persist their results. Every job is idempotent."""

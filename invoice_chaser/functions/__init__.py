"""Column expressions for the cleaning rules and business predicates shared by all jobs."""

"""Business jobs, one module per domain."""

"""Column-level feature functions, all native Spark expressions."""

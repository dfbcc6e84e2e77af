"""Writers: files, partitioned layers, append-only registries, keyed and versioned tables, JDBC."""

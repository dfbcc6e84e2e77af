"""DataFrame operators: reshaping, cleaning, latest-per-key, registry and gold checks."""

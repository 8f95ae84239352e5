"""DataFrame -> DataFrame steps, grouped by domain."""

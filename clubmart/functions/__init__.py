"""Column expressions. They read no data, so they work in both batch and streaming queries."""

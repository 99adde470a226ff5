"""Jobs that read from a warehouse, compose operators and commit the results atomically."""

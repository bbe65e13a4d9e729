"""Jobs that read warehouse tables, apply operators, and commit their writes atomically."""

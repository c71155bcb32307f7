"""End-to-end batch jobs over the input tables, the report CLI, and DuckDB statements of
the results used to test them."""

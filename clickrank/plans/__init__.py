"""Pipeline jobs. Each reads tables, composes operators and writes output for the next job."""

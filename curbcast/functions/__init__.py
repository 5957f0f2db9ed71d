"""Column expressions for wall-clock time, CSV parsing, model names, statistics and error metrics."""

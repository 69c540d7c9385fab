"""Read-only data quality checks and reports for code lists, fetch runs and stored facts."""

"""Readers and writers for CSV code lists, responses, the statistics service, the warehouse and databases."""

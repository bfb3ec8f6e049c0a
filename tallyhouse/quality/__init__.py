"""Data quality rules for the warehouse, and reports that apply them without loading data."""

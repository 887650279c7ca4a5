"""Data quality checks for constraint violations, missing and late records, and errors in the cumulative feeds."""

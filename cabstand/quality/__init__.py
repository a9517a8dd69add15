"""Data quality checks on deliveries and stored trips: rows that cleaning drops or retains, and their impact on reports."""

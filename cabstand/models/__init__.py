"""Model fitting, prediction and scoring. Spark aggregates all trips; only small summaries are collected per pass."""

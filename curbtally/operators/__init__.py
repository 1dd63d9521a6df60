"""DataFrame operators: segments, violations, matching, trends and data quality."""

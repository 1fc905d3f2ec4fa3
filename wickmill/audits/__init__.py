"""Data quality checks for duplicates, missing data, implausible values, feed mismatches and collector health."""

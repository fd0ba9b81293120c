"""Data quality checks for the bronze tables. Invalid values are reported and never abort a check."""

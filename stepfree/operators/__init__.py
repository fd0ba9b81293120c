"""Generic DataFrame operators that Spark lacks, or whose built-in versions are vulnerable to key skew.

They take column names as arguments and contain no station-specific logic.
"""

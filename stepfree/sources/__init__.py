"""Readers for the input tables and the archives, text files, JSON pages and Parquet objects they contain."""

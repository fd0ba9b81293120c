"""The bronze, silver and gold layers, and the gold serving table."""

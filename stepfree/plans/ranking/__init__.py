"""Planning outputs derived from the ranking: alternative rankings, renovation lists, dashboard tables and maps."""

"""Default business parameters. Each can be overridden through an argument on the jobs that use it."""

# The year to rank, and the range of years covered by the history.
YEAR = 2024
FIRST_YEAR = 2015
LAST_YEAR = 2024

# Stop area types that belong to the rail network.
INCLUDED_STOP_TYPES = ("metroStation", "railStation", "liftStation")

# The accessibility level of the least accessible stations.
WORST_LEVEL = 1

# Maximum distance, in metres, that a passenger is expected to travel to an alternative station.
SEARCH_RADIUS_M = 1500

"""Jobs that ingest deliveries into the landing zone and the bronze layer."""

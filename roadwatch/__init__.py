"""Highway telemetry analytics on Spark: speed radars, accident detection and related analyses."""

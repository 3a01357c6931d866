"""DataFrame-to-DataFrame operators of the telemetry and inventory jobs."""

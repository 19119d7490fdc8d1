"""DataFrame -> DataFrame operators of the telemetry platform."""

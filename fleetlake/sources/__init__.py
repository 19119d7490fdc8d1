"""Readers and writers for the stored shapes of the telemetry platform."""

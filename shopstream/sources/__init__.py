"""Readers, ingest jobs, sinks and message-broker connectors."""

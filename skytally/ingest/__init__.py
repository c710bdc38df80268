"""Ingestion of weather service responses into the operational table."""

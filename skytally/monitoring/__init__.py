"""Poller monitoring: requests, metrics, city lists and traces."""

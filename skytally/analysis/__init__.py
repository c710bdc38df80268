"""Aggregations, time series analysis, spatial analysis and volume estimates over stored observations."""

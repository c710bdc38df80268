"""Skew-tolerant DataFrame operators that return exact results."""

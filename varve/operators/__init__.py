"""Skew-tolerant DataFrame operators for arbitrary key, version and attribute columns."""

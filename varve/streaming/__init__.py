"""Structured Streaming versions of the batch jobs, which resume after a restart."""

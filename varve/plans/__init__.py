"""Batch jobs for the lake, from raw change records to dimensions, facts, audits and maintenance."""

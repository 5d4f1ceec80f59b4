"""Data sources and sinks: declared inputs, zones, versioned tables, CSV and the catalog."""

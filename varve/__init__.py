"""Change-data-capture landing, staging and dimensional history on Apache Spark."""

__version__ = "0.1.0"

"""Card-fraud warehouse jobs and analyses on Apache Spark."""

__version__ = "0.1.0"

"""An airline booking warehouse on Spark: builds a star schema and reports from daily CSV exports."""

__version__ = "0.1.0"

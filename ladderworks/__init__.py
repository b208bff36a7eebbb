"""ETL jobs and reports for ranked team games, built on Spark DataFrames."""

__version__ = "0.1.0"

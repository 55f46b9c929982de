"""tablewright: relational, text, extraction and model-training jobs on Spark DataFrames."""

__version__ = "0.1.0"

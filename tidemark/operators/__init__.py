"""Keyed event-stream operators built on Spark DataFrames."""

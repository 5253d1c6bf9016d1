"""Runnable jobs: each reads its input tables from a data folder and returns
its result as a DataFrame."""

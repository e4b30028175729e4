"""Runnable jobs, one per catalog question; each takes ``(spark, data_dir)`` and returns a DataFrame."""

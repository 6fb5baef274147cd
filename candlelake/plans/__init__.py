"""Runnable jobs: each reads the stored tables from a folder and runs operators.

Every function here takes ``(spark, base_dir, **parameters)`` and returns a
DataFrame; parameters default to values derived from the tables themselves,
so a job's work always grows with its input.
"""

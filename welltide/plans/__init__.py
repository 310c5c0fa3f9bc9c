"""Warehouse jobs, one module per subject area.

Builders are functions of DataFrames. Functions ending in ``_job`` take
``(spark, base_dir)`` with ``base_dir`` the feed folder, and return the
job's result DataFrame without running it.
"""

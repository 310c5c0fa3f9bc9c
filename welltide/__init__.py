"""welltide: an oil-field operations warehouse built on Spark DataFrames.

The package turns raw well feeds (production tests, chemical target rates and
invoices, pump telemetry, failures and workovers) into a validated star
schema, reconciles chemical treatment against targets, scores equipment
deterioration, builds well-day features and labels, trains a 30-day failure
model with MLlib and publishes ranked reports.

Layout:
    sources    reading feeds, header cleanup, required columns, feeds as streams
    functions  column expressions shared by the jobs (text, numbers, dates)
    operators  reusable DataFrame operators (keep-last, as-of, streaks, ...)
    plans      the warehouse jobs, one module per subject area
    streaming  incremental and streaming variants of the daily facts
"""

__version__ = "0.1.0"

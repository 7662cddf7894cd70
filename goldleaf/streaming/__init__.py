"""Structured Streaming loads and running totals.

* ``core``      - extract streams, run-until-caught-up, idempotent batch sinks.
* ``pipelines`` - landing, cleansing, upserts, product history, incremental
  fact and running totals.
"""

"""goldleaf: a layered sales warehouse built from Spark DataFrame operators.

Raw CRM and ERP extracts land in a bronze layer, are cleaned and conformed
in a silver layer, and are modelled as a star schema with dense surrogate
keys in a gold layer.  Every step is a plain DataFrame transformation made
of Spark built-ins, so the same code runs on a laptop or a large cluster.

Subpackages:

* ``functions``  - Column-level cleansing rules (trimming, code decoding,
  date parsing, measure repair).
* ``operators``  - reusable DataFrame operators: relational helpers, window
  based versioning, dense surrogate keys, skew-aware joins, null-aware anti
  joins, data-quality checks and sketches.
* ``sources``    - reading extracts (Parquet, CSV) with declared schemas and
  writing warehouse tables.
* ``plans``      - the sales warehouse itself: table builders for silver and
  gold, quality suites, reports and the refresh jobs.
* ``streaming``  - Structured Streaming versions of the loads and running
  totals.
* ``jobs``       - one entry point per warehouse job, taking
  ``(spark, source_dir)``.
"""

__version__ = "0.1.0"

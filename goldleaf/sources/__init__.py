"""Reading extracts with declared schemas and storing warehouse tables.

* ``files``     - Parquet and CSV extract readers, CSV writer.
* ``warehouse`` - layered table storage with whole-table replacement.
"""

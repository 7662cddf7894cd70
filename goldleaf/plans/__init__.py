"""The sales warehouse built from the operators.

* ``schemas``  - declared schemas of every layer.
* ``silver``   - cleaning and conforming builders.
* ``gold``     - customer and product dimensions and the sales fact.
* ``reports``  - sales reports on the star schema.
* ``checks``   - the data-quality checks and layer reports.
* ``approx``   - sketch-based reports and the column profile.
* ``refresh``  - bronze landing and silver and gold rebuilds.
* ``extracts`` - landing delimited-text extracts.
* ``sql``      - reference SQL of the jobs, for DuckDB.
"""

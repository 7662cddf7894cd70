"""Reusable DataFrame operators.

* ``relational`` - projection, filters, grouped counts and sums, NULLs-last sorts.
* ``windows``    - newest row per key, version end dates, dense surrogate keys.
* ``joins``      - size-checked broadcasts, skew-salted lookups, NOT IN anti joins.
* ``quality``    - data-quality checks returning offending rows, and suite counts.
* ``sketches``   - approximate distinct counts, quantiles and column profiles.
"""

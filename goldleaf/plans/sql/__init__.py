"""Reference SQL of single checks, written for DuckDB over the source tables.

Each ``.sql`` file states in plain SQL what one job computes.  The test suite
runs these statements in DuckDB and compares them with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

from goldleaf.functions.cleansing import SPACES
from goldleaf.session import DEFAULT_AS_OF

SQL_DIR = Path(__file__).resolve().parent

_PLACEHOLDERS = {
    "customers": "crm_cust_info", "products": "crm_prd_info", "sales": "crm_sales_details",
    "demographics": "erp_cust_az12", "locations": "erp_loc_a101", "categories": "erp_px_cat_g1v2",
    "cat_id": "replace(substring(prd_key, 1, 5), '-', '_')",
    "lower_bound": "bdate < DATE '1924-01-01' OR",
    "spaces": "(" + " || ".join(f"chr({ord(ch)})" for ch in SPACES) + ")",
    "as_of": DEFAULT_AS_OF.isoformat(),
}


def statement(name: str, **params) -> str:
    """A complete DuckDB statement computing job ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text().format(**{**_PLACEHOLDERS, **params})


def product_end_date_statement(keys) -> str:
    quoted = ", ".join("'" + k.replace("'", "''") + "'" for k in keys) or "NULL"
    return statement("product_end_date_preview", keys=quoted)

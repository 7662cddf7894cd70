"""Bring the warehouse up to date from what changed between two extracts.

The last extract is what bronze holds.  Customers and products whose rows differ
in the new one are cleaned again; all other silver rows stay as they are.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.plans import silver
from goldleaf.plans.refresh import land_bronze, refresh_gold
from goldleaf.plans.schemas import CREATE_TIME_COLUMN, SILVER_SCHEMAS, SOURCE_SCHEMAS, column_names
from goldleaf.session import run_timestamp, stored
from goldleaf.sources.warehouse import Warehouse, typed_rows

#: Column that says which customer or product a row of an extract belongs to.
BUSINESS_KEYS = {"crm_cust_info": "cst_id", "crm_prd_info": "prd_key"}

#: Column of an extract's rows that is the same in silver.
_ROW_KEYS = {"crm_cust_info": "cst_id", "crm_prd_info": "prd_id"}

_BUILDERS = {"crm_cust_info": silver.silver_customers, "crm_prd_info": silver.silver_products}


def changed_keys(earlier: DataFrame, later: DataFrame, key: str) -> DataFrame:
    """Keys whose rows differ between two tables of equal columns.

    Returns ``key`` and ``change``: ``inserted``, ``deleted`` or ``updated``.
    Repeated rows count once, NULL equals NULL, and rows without a key are
    ignored.  Whole rows are compared, not digests of them.
    """
    sides = [table.where(F.col(key).isNotNull()).select(*earlier.columns, F.lit(old).alias("_old"), F.lit(not old).alias("_new"))
             for table, old in ((earlier, True), (later, False))]
    rows = sides[0].union(sides[1]).groupBy(*earlier.columns).agg(F.bool_or("_old").alias("_old"), F.bool_or("_new").alias("_new"))
    keys = rows.groupBy(key).agg(F.bool_or("_old").alias("_old"), F.bool_or("_new").alias("_new"),
                                 F.bool_or(F.col("_old") != F.col("_new")).alias("_differs"))
    change = F.when(~F.col("_old"), "inserted").when(~F.col("_new"), "deleted").otherwise("updated")
    return keys.where("_differs").select(key, change.alias("change"))


def _update_silver(wh: Warehouse, name: str, earlier: DataFrame, later: DataFrame, changes: DataFrame, at: _dt.datetime) -> None:
    """Clean the rows of changed keys again, drop those of deleted ones, and keep the rest with its creation time."""
    key, row_key = BUSINESS_KEYS[name], _ROW_KEYS[name]
    outdated = earlier.join(changes, key, "left_semi").select(row_key).distinct()
    kept = wh.read("silver", name).join(outdated, row_key, "left_anti")
    again = _BUILDERS[name](later.join(changes, key, "left_semi").select(*later.columns), created_at=False)
    columns = [*column_names(SILVER_SCHEMAS[name]), CREATE_TIME_COLUMN]
    cleaned = typed_rows(again, SILVER_SCHEMAS[name], CREATE_TIME_COLUMN, at)
    wh.replace_table(kept.select(*columns).union(cleaned.select(*columns)), "silver", name)


def apply_extracts(wh: Warehouse, extracts: Mapping[str, DataFrame], at: _dt.datetime | None = None) -> DataFrame:
    """Take new customer and product extracts into a loaded warehouse.

    Returns one row per customer or product that differs from the extract in
    bronze: ``source_table``, ``business_key`` and ``change``.  Afterwards all
    layers are as a full rebuild from the new extracts would leave them, but
    silver rows of unchanged customers and products keep their creation time.
    Gold is built anew from silver if anything changed, since one new customer
    moves the dense surrogate keys of many others.

    Silver is updated before bronze.  So a run that stops midway finds the same
    differences when it is repeated, and repeating an update changes nothing.
    """
    at = at or run_timestamp()
    found = None
    for name, later in extracts.items():
        earlier = wh.read("bronze", name).select(*column_names(SOURCE_SCHEMAS[name]))
        key = BUSINESS_KEYS[name]
        changes = stored(changed_keys(earlier, later.select(*earlier.columns), key), f"changes-{name}")
        if changes.take(1):
            _update_silver(wh, name, earlier, later, changes, at)
        listed = changes.select(F.lit(name).alias("source_table"), F.col(key).cast("string").alias("business_key"), "change")
        found = listed if found is None else found.union(listed)
    if found.take(1):
        refresh_gold(wh)
    land_bronze(wh, extracts, at)
    return found

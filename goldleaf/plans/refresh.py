"""Warehouse refresh jobs: bronze landing, silver and gold rebuilds.

Every layer is a full, idempotent rebuild: each table is replaced whole, so
rerunning after a stop (or after a success) produces the tables of one clean
run.  Layers run in order and a chosen layer reads the *stored* tables of
the layer before it; the first error stops the run, leaving later tables
unbuilt.  Row counts are observed while each table is written.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from goldleaf.plans import gold, silver
from goldleaf.plans.schemas import (
    CREATE_TIME_COLUMN,
    GOLD_SCHEMAS,
    LOAD_TIME_COLUMN,
    SILVER_SCHEMAS,
    SOURCE_SCHEMAS,
    SOURCE_TABLES,
    column_names,
)
from goldleaf.session import run_timestamp
from goldleaf.sources.warehouse import LAYERS, Warehouse, audit_stamp

#: Source tables whose stored versions streams add rows to.
STREAMED_TABLES = ("crm_sales_details",)

COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                             T.StructField("rows", T.LongType())])
LAYER_COUNT_SCHEMA = T.StructType([T.StructField("layer", T.StringType()),
                                   T.StructField("table_name", T.StringType()),
                                   T.StructField("rows", T.LongType())])


def land_bronze(wh: Warehouse, sources: Mapping[str, DataFrame],
                loaded_at: _dt.datetime | None = None) -> list[tuple[str, int]]:
    """Land each source unchanged as ``bronze.<name>`` with one load time.

    Sources are written in the order given; an error stops the load, so
    later sources are not landed.
    """
    loaded_at = loaded_at or run_timestamp()
    wh.create_namespaces(["bronze"])
    counts = []
    for name, df in sources.items():
        files = wh.extract_files(df) if name in STREAMED_TABLES else None
        counts.append((name, wh.replace_table(audit_stamp(df, LOAD_TIME_COLUMN, loaded_at), "bronze", name, files)))
    return counts


def read_layer(wh: Warehouse, layer: str, names: Iterable[str], schemas: Mapping[str, str]) -> dict[str, DataFrame]:
    """The stored tables of a layer, each reduced to its declared columns."""
    return {n: wh.read(layer, n).select(*column_names(schemas[n])) for n in names}


def refresh_silver(wh: Warehouse, as_of: _dt.date, created_at: _dt.datetime | None = None,
                   bronze: Mapping[str, DataFrame] | None = None) -> list[tuple[str, int]]:
    """Rebuild the six silver tables from the stored bronze tables."""
    created_at = created_at or run_timestamp()
    bronze = bronze or read_layer(wh, "bronze", SOURCE_TABLES, SOURCE_SCHEMAS)
    wh.create_namespaces(["silver"])
    tables = silver.build_silver(bronze, as_of, created_at=False)
    return [(name, wh.typed_reload(df, "silver", name, SILVER_SCHEMAS[name], CREATE_TIME_COLUMN, created_at,
                                   wh.extract_files(bronze[name]) if name in STREAMED_TABLES else None))
            for name, df in tables.items()]


def refresh_gold(wh: Warehouse, silver_tables: Mapping[str, DataFrame] | None = None) -> list[tuple[str, int]]:
    """Rebuild the gold star schema from the stored silver tables.

    Both dimensions are written first and read back, and the fact takes its
    surrogate keys from the stored dimensions.
    """
    silver_tables = silver_tables or read_layer(wh, "silver", SOURCE_TABLES, SILVER_SCHEMAS)
    wh.create_namespaces(["gold"])
    counts = []
    for name, df in gold.build_gold_dimensions(silver_tables).items():
        counts.append((name, wh.replace_table(df, "gold", name)))
    customers = wh.read("gold", "dim_customers", GOLD_SCHEMAS["dim_customers"])
    products = wh.read("gold", "dim_products", GOLD_SCHEMAS["dim_products"])
    fact = gold.fact_sales(silver_tables["crm_sales_details"], products, customers)
    files = wh.extract_files(silver_tables["crm_sales_details"])
    counts.append(("fact_sales", wh.replace_table(fact, "gold", "fact_sales", files)))
    return counts


def refresh_warehouse(wh: Warehouse, sources: Mapping[str, DataFrame] | None, layers: Iterable[str] = LAYERS,
                      as_of: _dt.date | None = None, loaded_at: _dt.datetime | None = None,
                      created_at: _dt.datetime | None = None) -> list[tuple[str, str, int]]:
    """Run the chosen layers in bronze, silver, gold order; stop at the first error."""
    chosen = [layer for layer in LAYERS if layer in set(layers)]
    unknown = set(layers) - set(LAYERS)
    if unknown:
        raise ValueError(f"unknown layers: {sorted(unknown)}")
    wh.create_namespaces(LAYERS)
    out: list[tuple[str, str, int]] = []
    for layer in chosen:
        if layer == "bronze":
            if sources is None:
                raise ValueError("the bronze layer needs the source tables")
            out += [("bronze", n, r) for n, r in land_bronze(wh, sources, loaded_at)]
        elif layer == "silver":
            out += [("silver", n, r) for n, r in refresh_silver(wh, as_of or _dt.date.today(), created_at)]
        else:
            out += [("gold", n, r) for n, r in refresh_gold(wh)]
    return out


def counts_frame(spark: SparkSession, counts: list[tuple], with_layer: bool = False) -> DataFrame:
    """The (layer,) table_name, rows summary of a refresh as a DataFrame."""
    return spark.createDataFrame(counts, LAYER_COUNT_SCHEMA if with_layer else COUNT_SCHEMA)

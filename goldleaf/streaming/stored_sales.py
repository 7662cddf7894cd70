"""Order lines that arrive as a stream and join the stored sales tables.

The bronze, silver and gold sales tables are shared with batch refreshes, which
replace them whole.  Three rules keep every delivered line in each of them
exactly once, whatever the order of stops, restarts and refreshes:

* each stored version or batch lists the extract files its rows come from, and
  a stream adds only lines of files that the table does not list yet;
* a batch joins its table by one rename, so a repeated batch finds itself done;
* a stream's progress belongs to the table versions it adds to.  Once a refresh
  has replaced one of them, the stream goes through all delivered files again
  and adds what the new version lacks, also if it was landed during the refresh.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.operators.joins import broadcast_if_small
from goldleaf.plans import gold, silver
from goldleaf.plans.schemas import CREATE_TIME_COLUMN, GOLD_SCHEMAS, LOAD_TIME_COLUMN, SILVER_SCHEMAS, SOURCE_SCHEMAS
from goldleaf.session import run_timestamp
from goldleaf.sources.warehouse import Warehouse, audit_stamp, typed_rows
from goldleaf.streaming.core import run_until_caught_up

#: The stored sales table of each layer.
SALES_TABLES = {"bronze": "crm_sales_details", "silver": "crm_sales_details", "gold": "fact_sales"}


def _empty(wh: Warehouse, layer: str) -> DataFrame:
    """A layer's sales table without rows."""
    schema = {"bronze": SOURCE_SCHEMAS["crm_sales_details"] + f", {LOAD_TIME_COLUMN} timestamp",
              "silver": SILVER_SCHEMAS["crm_sales_details"] + f", {CREATE_TIME_COLUMN} timestamp_ntz",
              "gold": GOLD_SCHEMAS["fact_sales"]}[layer]
    return wh.spark.createDataFrame([], schema)


def start_over_unless_from(wh: Warehouse, layer: str, extract: str) -> None:
    """Empty a layer's sales table if it is absent or holds lines of another extract than ``extract``."""
    name = SALES_TABLES[layer]
    if wh.versions(layer, name):
        other = ~F.col("file").contains(extract.removeprefix("file:").rstrip("/"))
        listed = wh.extract_files(wh.read(layer, name))
        if not listed.where(other).take(1):
            return
    wh.replace_table(_empty(wh, layer), layer, name, wh.spark.createDataFrame([], "file string"))


def _builders(wh: Warehouse) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """What each layer stores of new order lines."""
    now = run_timestamp()

    def facts(lines: DataFrame) -> DataFrame:
        return gold.fact_sales(silver.clean_sales(lines), wh.read("gold", "dim_products"), wh.read("gold", "dim_customers"))

    return {
        "bronze": lambda lines: audit_stamp(lines, LOAD_TIME_COLUMN, now),
        "silver": lambda lines: typed_rows(silver.clean_sales(lines), SILVER_SCHEMAS["crm_sales_details"], CREATE_TIME_COLUMN, now),
        "gold": lambda lines: typed_rows(facts(lines), GOLD_SCHEMAS["fact_sales"]),
    }


def append_sales(stream: DataFrame, wh: Warehouse, layers: Iterable[str] = tuple(SALES_TABLES)) -> None:
    """Add arriving order lines to the stored sales tables of ``layers`` until all files are in.

    ``stream`` reads files of raw order lines.  The tables must exist; the gold
    table takes its keys from the stored dimensions.  A line is never dropped
    for arriving late.
    """
    tables = {layer: SALES_TABLES[layer] for layer in layers}
    lines = stream.select("*", F.regexp_replace("_metadata.file_path", "^file:/+", "file:/").alias("file"))
    while True:
        versions = [wh.path(layer, name) for layer, name in tables.items()]
        progress = hashlib.sha1("\n".join(versions).encode()).hexdigest()[:16]

        def add(batch: DataFrame, number: int) -> None:
            builders = _builders(wh)
            for layer, name in tables.items():
                listed = broadcast_if_small(wh.extract_files(wh.read(layer, name)).distinct())
                new = batch.join(listed, "file", "left_anti")
                wh.append(builders[layer](new.drop("file")), layer, name, f"{progress}-{number}", new.select("file").distinct())

        run_until_caught_up(wh.spark, lines.writeStream.foreachBatch(add), f"{wh.root}/_streams/sales/{progress}")
        if versions == [wh.path(layer, name) for layer, name in tables.items()]:
            return


def lines_per_order(wh: Warehouse) -> DataFrame:
    """Rows and amounts of each order in the three stored sales tables, to compare them."""
    def counted(layer: str, order: str, amount: str | None) -> DataFrame:
        columns = [F.lit(int(layer == other)).alias(f"{other}_lines") for other in SALES_TABLES]
        amounts = [(F.col(amount) if layer == other else F.lit(None).cast("bigint")).alias(f"{other}_amount")
                   for other in ("silver", "gold")]
        return wh.read(layer, SALES_TABLES[layer]).select(F.col(order).alias("order_number"), *columns, *amounts)

    rows = (counted("bronze", "sls_ord_num", None).union(counted("silver", "sls_ord_num", "sls_sales"))
            .union(counted("gold", "order_number", "sales_amount")))
    return rows.groupBy("order_number").agg(*[F.sum(c).cast("bigint").alias(c) for c in rows.columns[1:]])

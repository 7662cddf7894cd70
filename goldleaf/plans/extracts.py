"""Landing delimited-text extracts into bronze.

The source systems deliver each extract as one or more CSV files with a
header row.  ``ingest_csv_extracts`` reads every extract with its declared
schema (no type inference, so there is no extra pass and no type drift),
keeps padding and tabs, reads empty fields as NULL, and lands each extract
as a bronze table stamped with the run's load time.

``ingest_undeclared_csv`` lands files without a declared schema: separator,
column names and types are found in the files.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from goldleaf.plans.schemas import LOAD_TIME_COLUMN, SOURCE_SCHEMAS
from goldleaf.session import run_timestamp
from goldleaf.sources.files import read_csv_extract
from goldleaf.sources.inference import column_types, detect_format, read_as_text, with_types
from goldleaf.sources.warehouse import Warehouse, audit_stamp

RESULT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                              T.StructField("rows", T.LongType()),
                              T.StructField("null_cells", T.LongType())])


def ingest_csv_extracts(spark: SparkSession, paths: Mapping[str, str], warehouse: Warehouse | None = None,
                        loaded_at=None) -> DataFrame:
    """Read each extract's CSV files and land them as bronze tables.

    ``paths`` maps a source table name to the folder (or glob) of its files.
    Returns (table_name, rows, null_cells): rows read and NULL cells after
    reading, both observed while the bronze table is written.
    """
    wh = warehouse or Warehouse(spark)
    loaded_at = loaded_at or run_timestamp()
    wh.create_namespaces(["bronze"])
    out = []
    for name, path in paths.items():
        df = read_csv_extract(spark, path, SOURCE_SCHEMAS[name])
        nulls = None
        for c in df.columns:
            term = F.sum(F.col(c).isNull().cast("long"))
            nulls = term if nulls is None else nulls + term
        from pyspark.sql import Observation
        obs = Observation(f"csv_{name}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"), F.coalesce(nulls, F.lit(0)).alias("nulls"))
        rows = wh.replace_table(audit_stamp(observed, LOAD_TIME_COLUMN, loaded_at), "bronze", name)
        out.append((name, rows, int(obs.get["nulls"])))
    return spark.createDataFrame(out, RESULT_SCHEMA)


PROFILE_SCHEMA = "table_name string, column_name string, column_type string, rows bigint, null_cells bigint"


def ingest_undeclared_csv(spark: SparkSession, paths: Mapping[str, str], warehouse: Warehouse | None = None,
                          loaded_at=None) -> DataFrame:
    """Land delimited files whose layout nobody declared as typed bronze tables.

    ``paths`` maps a table name to the folder (or glob) of its files.  Returns one
    row per table and column: the type found, the table's rows, and the column's
    NULL or empty cells.
    """
    wh = warehouse or Warehouse(spark)
    loaded_at = loaded_at or run_timestamp()
    wh.create_namespaces(["bronze"])
    out = []
    for name, path in paths.items():
        text = read_as_text(spark, path, detect_format(spark, path))
        rows, profiles = column_types(text)
        wh.replace_table(audit_stamp(with_types(text, profiles), LOAD_TIME_COLUMN, loaded_at), "bronze", name)
        out += [(name, p.name, p.type, rows, p.null_cells) for p in profiles]
    return spark.createDataFrame(out, PROFILE_SCHEMA)

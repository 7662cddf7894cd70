"""Reading and writing extract files with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_parquet_table(spark: SparkSession, directory: str, name: str, schema: str) -> DataFrame:
    """Read ``<directory>/<name>.parquet`` with a declared schema."""
    return spark.read.schema(schema).parquet(f"{directory.rstrip('/')}/{name}.parquet")


def read_sources(spark: SparkSession, directory: str, schemas: dict[str, str],
                 names=None) -> dict[str, DataFrame]:
    """Read each named extract of ``directory`` with its declared schema."""
    names = list(names) if names is not None else list(schemas)
    return {n: read_parquet_table(spark, directory, n, schemas[n]) for n in names}


def spread_narrow_input(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Repartition ``df`` when it arrives in fewer partitions than the cluster's parallelism.

    An extract stored as one large row group is read by a single task, and so
    would be every narrow step after it (parsing, repairs, writes).  Large
    inputs of many files already have enough partitions and are returned
    unchanged, so this adds a shuffle only where it buys parallelism.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


# Options of the delimited extracts: header row, comma separator, fields that
# hold a separator, quote or line break are double-quoted with inner quotes
# doubled, dates as yyyy-mm-dd, and an empty field means NULL.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def read_csv_extract(spark: SparkSession, path: str, schema: str, **options) -> DataFrame:
    """Read delimited extract files with a declared schema, no type inference.

    Leading and trailing spaces and tabs are kept; an empty unquoted field is
    read as NULL.  Malformed records stop the read (``FAILFAST``).
    """
    opts = dict(CSV_OPTIONS)
    opts.update({k: str(v) for k, v in options.items()})
    return spark.read.schema(schema).options(**opts).csv(path)


def write_csv_extract(df: DataFrame, path: str, **options) -> None:
    """Write ``df`` as delimited files in the extract format read above.

    NULL and the empty string are both written as an empty unquoted field, as
    the source systems deliver them.
    """
    opts = {"header": "true", "sep": ",", "quote": '"', "escape": '"',
            "dateFormat": "yyyy-MM-dd", "nullValue": "", "emptyValue": "",
            "quoteAll": "false", "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false"}
    opts.update({k: str(v) for k, v in options.items()})
    df.write.mode("overwrite").options(**opts).csv(path)


def null_cells(df: DataFrame) -> F.Column:
    """Aggregate expression counting NULL cells over every column of ``df``."""
    total = None
    for c in df.columns:
        term = F.count_if(F.col(c).isNull())
        total = term if total is None else total + term
    return total if total is not None else F.lit(0)

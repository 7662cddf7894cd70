"""Warehouse storage: one folder per layer, one Parquet table per folder.

Tables live at ``<root>/<layer>/<table>`` and are registered in the session
catalog as ``<layer>.<table>`` so they can be queried with SQL.  Every write
replaces the whole table, which makes every load idempotent: rerunning a job
after a stop rebuilds the same rows.

A replacement is all or nothing.  Each load writes a new version folder, and
Spark's commit marks it complete with a ``_SUCCESS`` file; readers take the
newest complete version, so a load that fails leaves the old table as it was.
Older versions stay until an operator removes them.

Streams add to a table without replacing it.  Each batch becomes a folder of its
own inside the newest version, and gets there by one rename once it is whole.
Beside the rows of a version or batch lies the list of extract files that they
come from, so a stream never adds rows that a replacement has already loaded.
"""

from __future__ import annotations

import datetime as _dt
import re
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from goldleaf.session import warehouse_root

LAYERS = ("bronze", "silver", "gold")

#: Folder beside a table's rows that lists the extract files they come from.
FILE_LIST = "_files"


class Warehouse:
    """Layered table storage under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None, register: bool = True):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")
        self.register = register

    def _files(self, path: str):
        """The file system of ``path``, and the path as it understands it."""
        place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()), place

    def _exists(self, path: str) -> bool:
        files, place = self._files(path)
        return files.exists(place)

    def versions(self, layer: str, name: str) -> list[str]:
        """Folders of the table's complete versions, oldest first."""
        files, done = self._files(f"{self.root}/{layer}/{name}/*/_SUCCESS")
        names = sorted(status.getPath().getParent().getName() for status in files.globStatus(done) or ())
        return [f"{self.root}/{layer}/{name}/{version}" for version in names]

    def path(self, layer: str, name: str) -> str:
        """Folder of the table's newest complete version."""
        found = self.versions(layer, name)
        if not found:
            raise FileNotFoundError(f"{layer}.{name} has not been loaded yet: {self.root}/{layer}/{name}")
        return found[-1]

    def create_namespaces(self, layers=LAYERS) -> None:
        """Create the layer namespaces in the catalog if they are absent."""
        if not self.register:
            return
        for layer in layers:
            self._namespace(layer)

    def _namespace(self, layer: str) -> None:
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {layer} LOCATION '{self.root}/{layer}'")

    def replace_table(self, df: DataFrame, layer: str, name: str, files: DataFrame | None = None) -> int:
        """Write ``df`` as the whole content of ``layer.name`` and return its row count.

        The row count is observed while writing (no second pass over the data).
        ``files`` lists the extract files that the rows come from (see
        ``extract_files``); a table that streams add to needs it.
        """
        obs = Observation(f"rows_{layer}_{name}_{id(df)}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        version = f"{self.root}/{layer}/{name}/{time.time_ns():020d}"
        if files is not None:
            files.write.parquet(f"{version}/{FILE_LIST}")
        observed.write.mode("append").parquet(version)
        self._register(layer, name)
        return int(obs.get["rows"])

    def append(self, df: DataFrame, layer: str, name: str, batch: str, files: DataFrame) -> None:
        """Add the rows of ``df`` to the newest version of ``layer.name`` as ``batch``.

        Readers find all of the batch or nothing of it.  A batch that is there
        already stays as it is, so repeating an append changes nothing.
        """
        version = self.path(layer, name)
        target, staged = f"{version}/batch-{batch}", f"{version}/_staged/{uuid.uuid4().hex}"
        if self._exists(target):
            return
        files.write.parquet(f"{staged}/{FILE_LIST}")
        df.write.mode("append").parquet(staged)
        system, place = self._files(staged)
        if not system.rename(place, self._files(target)[1]):
            raise OSError(f"could not move {staged} to {target}")
        self._register(layer, name)

    def extract_files(self, df: DataFrame) -> DataFrame:
        """The extract files (``file``) whose rows ``df`` reads.

        For a stored table these are the files listed beside its rows; any other
        table is taken for an extract itself.  Only files that ``df`` really
        reads count, whatever was added to its table since.
        """
        read = df.inputFiles()
        lists = [path for path in sorted({f"{f.rpartition('/')[0]}/{FILE_LIST}" for f in read}) if self._exists(path)]
        if lists:
            return self.spark.read.schema("file string").parquet(*lists)
        return self.spark.createDataFrame([(re.sub("^file:/+", "file:/", f),) for f in read], "file string")

    def _register(self, layer: str, name: str) -> None:
        """Point ``layer.name`` at the table's newest version.

        The catalog entry stays in place, so that its readers always find a
        table; only if the columns have changed is it made anew.
        """
        if not self.register:
            return
        location = self.path(layer, name)
        self._namespace(layer)
        table = f"{layer}.{name}"
        if self.spark.catalog.tableExists(table):
            if self.spark.table(table).schema == self.read(layer, name).schema:
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
                self.spark.catalog.refreshTable(table)
                return
            self.spark.sql(f"DROP TABLE {table}")
        self.spark.sql(f"CREATE TABLE {table} USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION '{location}'")

    def read(self, layer: str, name: str, schema: str | None = None, cols=None) -> DataFrame:
        """Read a stored table, optionally with a declared schema or only some columns.

        Selecting columns here lets the Parquet scan read just those columns.
        """
        reader = self.spark.read.format("parquet").option("recursiveFileLookup", "true")  # batches are subfolders
        if schema:
            reader = reader.schema(schema)
        df = reader.load(self.path(layer, name))
        return df.select(*cols) if cols else df

    def typed_reload(self, df: DataFrame, layer: str, name: str, schema: str,
                     audit_column: str | None = None, at=None, files: DataFrame | None = None) -> int:
        """Replace ``layer.name`` with ``df`` cast to a declared schema.

        Columns are taken by name in the schema's order and cast to its types;
        with ``audit_column`` every row also gets one creation time.  Returns
        the rows written.
        """
        return self.replace_table(typed_rows(df, schema, audit_column, at), layer, name, files)


def typed_rows(df: DataFrame, schema: str, audit_column: str | None = None, at: _dt.datetime | None = None) -> DataFrame:
    """The columns of ``schema`` in its order and types, and one creation time for all rows."""
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema).fields])
    return audit_stamp(typed, audit_column, at, ntz=True) if audit_column else typed


def audit_stamp(df: DataFrame, column: str, at: _dt.datetime | None, ntz: bool = False) -> DataFrame:
    """Append a load-time column holding one value for the whole run."""
    return df.withColumn(column, timestamp_literal(at, ntz))


def timestamp_literal(at: _dt.datetime | None, ntz: bool = False):
    """Literal timestamp column, without or with a time zone (session zone)."""
    at = at or _dt.datetime.now().replace(microsecond=0)
    text = at.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(text).cast("timestamp_ntz" if ntz else "timestamp")

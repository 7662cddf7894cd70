"""Session settings and shared storage locations.

The library never creates its own SparkSession inside a job; callers pass one
in.  ``build_session`` is a convenience for scripts and tests.  Shared folders
(checkpoints, warehouse root) are always taken from the session so that on a
cluster they point at storage every executor can reach.
"""

from __future__ import annotations

import datetime as _dt
import logging
import os
import re
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

#: Session key naming the class that keeps the state of streams.
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"

#: Keep the state of streams on disk, outside the executors' heap.  A join of
#: streams has several small stores per partition, so none reserves disk ahead.
STATE_CONF = {
    STATE_STORE_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

#: Session options every warehouse job benefits from.  Adaptive execution
#: re-plans joins from runtime sizes, coalesces small shuffle partitions and
#: splits skewed join partitions.  Streams that keep a row per customer hold
#: their state in RocksDB, outside the executors' heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    **STATE_CONF,
}

#: Session key naming the warehouse root folder.  When unset, the catalog's
#: warehouse folder (``spark.sql.warehouse.dir``) is used.
WAREHOUSE_ROOT_KEY = "goldleaf.warehouse.root"

#: Session key holding the business date (``yyyy-mm-dd``) used by the jobs
#: for rules that compare with "today", such as future birth dates.
AS_OF_KEY = "goldleaf.asOfDate"

#: Business date of the bundled jobs when ``goldleaf.asOfDate`` is unset.
#: Pinning it keeps reruns of a job reproducible.
DEFAULT_AS_OF = _dt.date(2026, 1, 1)


def build_session(master: str = "local[*]", app_name: str = "goldleaf",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    extra = dict(extra or {})
    conf.update({k: v for k, v in extra.items() if k.startswith("spark.")})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    for key, value in extra.items():
        if not key.startswith("spark."):
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting one only when none is set.

    The folder comes from the running context or ``spark.checkpoint.dir``.
    Only when neither is set does the library fall back to a ``_checkpoints``
    folder under the warehouse root, which is shared storage on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{warehouse_root(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    The table is computed once however often it is read, its lineage ends
    here, and it outlives any executor.  Each call writes a new folder.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Whether executors share a folder, by application and folder.
_SHARED: dict[tuple[str, str], bool] = {}


def executors_share(spark: SparkSession, folder: str) -> bool:
    """Whether this machine finds what executors write to ``folder``.

    Every core writes one small file, once per application and folder.  A folder
    that cannot be written to is not shared.
    """
    known = (spark.sparkContext.applicationId, folder)
    if known not in _SHARED:
        path, files = f"{folder}/_shared/{uuid.uuid4().hex}", spark.sparkContext.defaultParallelism
        try:
            spark.range(0, files, 1, files).write.parquet(path)
            _SHARED[known] = len(spark.read.schema("id long").parquet(path).inputFiles()) >= files
        except (PySparkException, Py4JJavaError) as error:
            log.warning("executors cannot write to %s: %s", folder, error)
            _SHARED[known] = False
    return _SHARED[known]


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the bronze, silver and gold layers.

    A session that names no folder gets Spark's default, which lies in the
    working folder of the machine that runs this code.  On a cluster whose
    executors do not share that folder, their rows would get lost, so the layers
    go to ``spark.checkpoint.dir`` instead; without that it is an error.
    """
    root = spark.conf.get(WAREHOUSE_ROOT_KEY, None)
    if root:
        return root.rstrip("/")
    folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    on_cluster = not re.match(r"local(\[|$)", spark.sparkContext.master)
    by_default = folder.removeprefix("file:") == os.path.join(os.getcwd(), "spark-warehouse")
    if on_cluster and by_default and not executors_share(spark, folder):
        shared = spark.conf.get("spark.checkpoint.dir", None)
        if not shared:
            raise ValueError(f"{folder} is local to this machine; set {WAREHOUSE_ROOT_KEY} to a folder "
                             "that all executors share")
        folder = shared.rstrip("/")
    return folder + "/goldleaf"


def as_of_date(spark: SparkSession) -> _dt.date:
    """Business date of a job run (see ``AS_OF_KEY``)."""
    value = spark.conf.get(AS_OF_KEY, None)
    if value:
        return _dt.date.fromisoformat(value)
    return DEFAULT_AS_OF


def run_timestamp() -> _dt.datetime:
    """Wall-clock start of a run, second precision, without time zone."""
    return _dt.datetime.now().replace(microsecond=0)

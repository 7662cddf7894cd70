"""Streaming loads: same rows as the batch jobs, across stops and restarts.

Each test lands an extract in several files, streams the first wave,
"stops", lands the rest and streams again; the final table must equal the
batch result over the whole extract, with no row lost or doubled.
"""

import datetime as dt
import os
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from goldleaf import jobs
from goldleaf.session import executors_share, warehouse_root
from goldleaf.streaming import stored_sales


def _land(df, folder, parts, start):
    """Write rows as ``parts`` separate Parquet files into ``folder``."""
    chunks = df.withColumn("_chunk", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(parts):
        chunks.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.mode("overwrite") \
            .parquet(f"{folder}/wave{start + i:03d}")
    return folder


def _rows(df, cols=None):
    return Counter(tuple(r) for r in df.select(*(cols or df.columns)).collect())


def _stored(spark, stream, wh, layer):
    stored_sales.start_over_unless_from(wh, layer, "/in/")
    stored_sales.append_sales(stream, wh, [layer])
    return wh.read(layer, stored_sales.SALES_TABLES[layer])


def test_registered_stream_job_resumes_without_duplicates(spark, sf001):
    first = jobs.sales_stream_cleanse(spark, sf001).count()
    second = jobs.sales_stream_cleanse(spark, sf001).count()
    assert first == second == jobs.sources(spark, sf001, ["crm_sales_details"])["crm_sales_details"].count()


def test_a_restart_after_customers_changed_leaves_no_old_key(spark, sf001, scratch):
    names = ["crm_sales_details", "crm_cust_info", "crm_prd_info", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"]
    src = jobs.sources(spark, sf001, names)
    folder = f"{scratch}/extracts"
    for name in names:
        src[name].coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    before = _rows(jobs.fact_sales_incremental(spark, folder))
    assert before == _rows(jobs.fact_sales(spark, folder))
    jobs.sales_by_country_stream(spark, folder)

    # Half of the customers leave, which numbers the others anew; more order lines arrive.
    src["crm_cust_info"].where("cst_id % 2 = 0").write.mode("overwrite").parquet(f"{folder}/crm_cust_info.parquet")
    src["crm_sales_details"].limit(50).write.mode("append").parquet(f"{folder}/crm_sales_details.parquet")
    after = _rows(jobs.fact_sales_incremental(spark, folder))
    assert after == _rows(jobs.fact_sales(spark, folder)) != before
    lines = jobs.silver_sales(spark, folder)
    customers = jobs.dim_customers(spark, folder)
    expected = lines.join(customers, lines["sls_cust_id"] == customers["customer_id"]).groupBy("country").agg(
        F.sum("sls_sales").alias("total_sales"), F.count(F.lit(1)).alias("order_lines"))
    assert _rows(jobs.sales_by_country_stream(spark, folder)) == _rows(expected)


def test_a_cluster_needs_a_shared_warehouse_folder(spark, tmp_path, monkeypatch):
    class Context:
        master = "yarn"

    class Session:
        sparkContext = Context()
        conf = {"spark.sql.warehouse.dir": f"file:{os.getcwd()}/spark-warehouse"}

    monkeypatch.setattr("goldleaf.session.executors_share", lambda spark, folder: False)
    with pytest.raises(ValueError, match="all executors share"):
        warehouse_root(Session())
    monkeypatch.setattr("goldleaf.session.executors_share", lambda spark, folder: True)
    assert warehouse_root(Session()) == f"file:{os.getcwd()}/spark-warehouse/goldleaf"
    monkeypatch.undo()
    assert executors_share(spark, f"file:{tmp_path}")
    Session.conf = {"spark.sql.warehouse.dir": "hdfs://data/warehouse"}
    assert warehouse_root(Session()) == "hdfs://data/warehouse/goldleaf"


def test_tables_go_to_the_checkpoint_folder_if_the_default_one_is_not_shared(spark, tmp_path, monkeypatch):
    class Context:
        master = "yarn"

    class Session:
        sparkContext = Context()
        conf = {"spark.sql.warehouse.dir": f"file:{os.getcwd()}/spark-warehouse", "spark.checkpoint.dir": "hdfs://data/kept/"}

    monkeypatch.setattr("goldleaf.session.executors_share", lambda spark, folder: False)
    assert warehouse_root(Session()) == "hdfs://data/kept/goldleaf"
    monkeypatch.undo()
    (tmp_path / "file").touch()
    assert not executors_share(spark, f"file:{tmp_path}/file")  # no folder can be made there

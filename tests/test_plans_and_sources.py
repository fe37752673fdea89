"""Plan shape, time-zone independence and source/sink round trips."""

import os
import tempfile

from pyspark.sql import functions as F

from tillroll.session import work_dir
from tillroll.jobs import analyses
from tillroll.operators import  trends
from tillroll.operators.kpis import time_frame_filter
from tillroll.operators.products import product_performance
from tillroll.plans import sales_lines
from tillroll.plans.sales_lines import load_sales_lines
from tillroll.sources import PosTables, read_table
from tillroll.sources.schemas import RECEIPTS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, tiny):
    plan = _plan(analyses.category_sales_share(spark, tiny))
    receipts_scan = [line for line in plan.splitlines() if "receipts.parquet" in line][0]
    assert "header_total" not in receipts_scan and "cashier_code" not in receipts_scan


def test_no_python_in_the_analyses(spark, tiny):
    for job in (analyses.kpi_summary, analyses.rfm_segments, analyses.sales_trend, analyses.sales_cube):
        plan = _plan(job(spark, tiny))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_results_do_not_depend_on_session_time_zone(spark, tiny):
    sales = load_sales_lines(PosTables(spark, tiny))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(map(tuple, trends.calendar_attributes(sales).collect()))
        pattern_utc = sorted(map(tuple, trends.sales_pattern(sales).collect()))
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert sorted(map(tuple, trends.calendar_attributes(sales).collect())) == utc
        assert sorted(map(tuple, trends.sales_pattern(sales).collect())) == pattern_utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_csv_delivery_reads_like_parquet(spark, tiny):
    receipts = read_table(spark, tiny, "receipts")
    folder = tempfile.mkdtemp(prefix="csv-")
    # Spark's CSV writer keeps only milliseconds by default; a delivery with
    # full microseconds must read back exactly.
    receipts.write.mode("overwrite").option("header", "true").option(
        "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    ).csv(os.path.join(folder, "receipts"))
    back = read_table(spark, folder, "receipts", fmt="csv")
    assert back.schema == RECEIPTS
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, receipts.collect()), key=str)


def test_sales_keep_every_clean_line(spark, odd):
    sales = load_sales_lines(PosTables(spark, odd))
    assert sales.count() == sales.select("receipt_id", "line_no").distinct().count()
    assert sales.filter(F.col("category").isNull() | F.col("segment").isNull()).count() == 0


def test_other_column_names_are_read_as_the_declared_ones(spark, tiny):
    root = work_dir(spark, "tests", fresh=True)
    PosTables(spark, tiny).shops.withColumnRenamed("shop_id", "store_no").write.parquet(f"{root}/shops")
    renamed = PosTables(spark, root, delivered_as={"shops": {"shop_id": "store_no"}}).shops
    assert sorted(map(str, renamed.collect())) == sorted(map(str, PosTables(spark, tiny).shops.collect()))


def test_join_tasks_grow_with_the_lines(spark, tiny, monkeypatch):
    tables = PosTables(spark, tiny)
    few = load_sales_lines(tables)
    size = sales_lines.table_bytes(spark, tiny, "receipt_lines")
    monkeypatch.setattr(sales_lines, "TASK_BYTES", -(-size // 23))
    many = load_sales_lines(tables)
    assert many.rdd.getNumPartitions() >= 20 > few.rdd.getNumPartitions()
    assert many.count() == few.count() and many.exceptAll(few).isEmpty()


def test_shuffles_start_with_more_partitions_for_more_lines(spark, tiny, monkeypatch):
    size = sales_lines.table_bytes(spark, tiny, "receipt_lines")
    monkeypatch.setattr(sales_lines, "TASK_BYTES", -(-size // 300))
    before = spark.conf.get(sales_lines.FIRST_PARTITIONS, None)
    try:
        plan = product_performance(load_sales_lines(PosTables(spark, tiny)))
        tasks = sales_lines.join_tasks(PosTables(spark, tiny))
        assert tasks > 200 and spark.conf.get(sales_lines.FIRST_PARTITIONS) == str(2 * tasks)
        assert plan.count() > 0
    finally:
        if before is None:
            spark.conf.unset(sales_lines.FIRST_PARTITIONS)
        else:
            spark.conf.set(sales_lines.FIRST_PARTITIONS, before)

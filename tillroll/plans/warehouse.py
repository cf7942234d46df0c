"""Building, checking, publishing and exporting the marts.

``build_marts`` rebuilds the fact table and the six marts in dependency
order, runs the thirteen data checks on them, and only then switches readers to the
new version of the datasets whose checks (and whose inputs' checks) passed.
A stop at any time leaves the published tables as they were, and a rerun
gives identical results.
"""

from __future__ import annotations

import hashlib
import logging
import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators import baskets, customers, demand, experiments, forecast, quality, revenue, staging
from ..sources.tables import RAW_COLUMNS, ensure_checkpoint_dir, raw_lines, read_table, require_columns, stored
from ..sources.versions import new_version, replace_table, switch, write_table
from ..sources.versions import published as published_table

log = logging.getLogger(__name__)

# The datasets a build produces, in dependency order, with what they are built from.
BUILD_ORDER = (
    ("staged_transactions", ()),
    ("clean_order_lines", ("staged_transactions",)),
    ("revenue_kpis", ("clean_order_lines",)),
    ("rfm_segments", ("clean_order_lines",)),
    ("cohort_retention", ("clean_order_lines",)),
    ("product_affinity", ("clean_order_lines",)),
    ("recommendations", ("product_affinity",)),
    ("crosssell_opportunity", ("clean_order_lines", "product_affinity")),
)

# Dashboard extracts: name, source mart, sort order, row limit, and whether
# the extract is small enough by construction to be written as one file.
EXTRACTS = (
    ("revenue_kpis", "revenue_kpis", ("invoice_month",), None),
    ("rfm_customers", "rfm_segments", (), None),
    ("rfm_segment_summary", "segment_summary", ("-total_revenue", "segment"), None),
    ("cohort_retention", "cohort_retention", ("cohort_month", "months_since"), None),
    ("recommendations", "recommendations", ("product", "rec_rank"), None),
    ("top_affinity", "top_affinity", ("position",), 200),
    ("crosssell_opportunity", "top_crosssell", ("position",), 15),
)


def warehouse_dir(spark: SparkSession, source_dir: str) -> str:
    """Folder holding the tables built from ``source_dir``.

    ``tillroll.warehouse.dir`` names it; otherwise it lies under the shared
    checkpoint folder, one sub-folder per source.
    """
    root = spark.conf.get("tillroll.warehouse.dir", None)
    if not root:
        root = os.path.join(ensure_checkpoint_dir(spark), "tillroll-warehouse")
    folder = os.path.normpath(source_dir)
    digest = hashlib.sha1(folder.encode("utf-8")).hexdigest()[:10]
    return os.path.join(root, f"{os.path.basename(folder) or 'source'}-{digest}")


def together(spark: SparkSession, *steps: Callable) -> list:
    """Run steps that don't need each other at the same time; returns their results in order.

    One step's tasks then use the cores that another's last or few tasks leave idle.  If a
    step fails, its error is raised once all others have ended.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [step.result() for step in running]


def ingest(spark: SparkSession, source: DataFrame, out_dir: str) -> DataFrame:
    """Land the source as the all-text table ``raw_invoice_lines`` and return its profile.

    The source must have the eight named columns; an empty source fails
    before anything is replaced.
    """
    raw = require_columns(source, RAW_COLUMNS, "source")
    raw = raw.select(*[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS])
    staging.source_gate(raw)
    return staging.profile_source(replace_table(raw, out_dir, "raw_invoice_lines"))


def build(spark: SparkSession, raw: DataFrame, out_dir: str, min_pair_baskets: int = 25) -> tuple[DataFrame, DataFrame, dict]:
    """Build all datasets as a new version, check them, and switch to those that passed.

    Returns (build report, quality report, published tables).  A dataset
    is published only if no check on it or on a dataset it is built from failed; the others
    keep their previous version.  All switch at once, and a build that stops changes nothing.
    """
    version = new_version(out_dir)
    try:
        return _build_in(spark, version, raw, out_dir, min_pair_baskets)
    except Exception:
        _remove_own_folder(spark, version)
        raise


def _build_in(spark: SparkSession, version: str, raw: DataFrame, out_dir: str, min_pair_baskets: int) -> tuple[DataFrame, DataFrame, dict]:
    def written(name: str, df: DataFrame) -> DataFrame:
        write_table(df, f"{version}/{name}")
        return spark.read.parquet(f"{version}/{name}")

    staged = staging.stage_transactions(raw)
    staged.createOrReplaceTempView("staged_transactions")
    staged_rows = Observation("staged_rows")  # counted while the fact table is written
    lines = written("clean_order_lines", staging.clean_order_lines(staged.observe(staged_rows, F.count(F.lit(1)).alias("rows"))))

    def product_marts() -> dict[str, DataFrame]:
        items = stored(baskets.basket_items(lines))
        stats = stored(baskets.product_stats(items))
        affinity = written("product_affinity", baskets.affinity_from_items(items, min_pair_baskets, stats=stats))
        return {
            "product_affinity": affinity,
            "recommendations": written("recommendations", baskets.recommendations(affinity)),
            "crosssell_opportunity": written("crosssell_opportunity", baskets.crosssell_opportunity(lines, affinity, stats=stats)),
        }

    products, kpis, segments, retention = together(
        spark,
        product_marts,
        lambda: written("revenue_kpis", revenue.revenue_kpis(lines)),
        lambda: written("rfm_segments", customers.rfm_segments(stored(revenue.rfm_metrics(lines)))),
        lambda: written("cohort_retention", customers.cohort_retention(lines)),
    )
    built = {
        "staged_transactions": staged,
        "clean_order_lines": lines,
        "revenue_kpis": kpis,
        "rfm_segments": segments,
        "cohort_retention": retention,
        **products,
    }

    report = quality.quality_report(built)
    checks = report.collect()  # thirteen rows
    failed = {r["dataset"] for r in checks if not r["passed"]}
    blocked = set()
    for name, inputs in BUILD_ORDER:
        if name in failed or any(i in blocked for i in inputs):
            blocked.add(name)

    published = {name: built[name] for name, _ in BUILD_ORDER if name not in blocked}
    rows = [(name, staged_rows.get["rows"] if name == "staged_transactions" else built[name].count(), name in published) for name, _ in BUILD_ORDER]
    switch(spark, out_dir, version, [name for name in published if name != "staged_transactions"])
    build_report = spark.createDataFrame(rows, "dataset string, rows bigint, published boolean")
    quality_rows = spark.createDataFrame(
        [(r["dataset"], r["check_name"], r["failures"], r["passed"]) for r in checks],
        "dataset string, check_name string, failures bigint, passed boolean",
    )
    return build_report, quality_rows, published


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete the scratch folder this run created (and nothing else)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def _sort_columns(order) -> list:
    return [F.desc(c[1:]) if c.startswith("-") else F.asc(c) for c in order]


def _sorted(df: DataFrame, order) -> DataFrame:
    return df.orderBy(*_sort_columns(order)) if order else df


def export_extracts(spark: SparkSession, marts: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the seven dashboard extracts as headed CSV and report rows written.

    Rows are counted once, during the write, by an observed metric placed
    after the sort.  Extracts bounded by construction (row limits, one row
    per month or segment) are written as a single file; the per-customer and
    per-product extracts are written as ordered part files of a range-sorted
    output, so no single task writes an unbounded table.  Writing into a
    folder that holds one of the exported marts is refused, since the
    overwrite would delete the files being read.
    """
    targets = {os.path.normpath(os.path.join(out_dir, name)) for name, *_ in EXTRACTS}
    sources = set()
    for df in {source: marts[source] for _, source, _, _ in EXTRACTS}.values():
        sources.update(os.path.normpath(f.replace("file://", "").replace("file:", "")).rsplit("/part-", 1)[0] for f in df.inputFiles())
    if targets & sources:
        raise ValueError("extracts would overwrite a table they are read from; choose another folder")

    def export(name: str, source: str, order: tuple[str, ...], limit: int | None) -> tuple[str, int]:
        df = _sorted(marts[source], order)
        if limit is not None:
            df = df.limit(limit)
        if limit is not None or name in ("revenue_kpis", "rfm_segment_summary", "cohort_retention"):
            df = df.repartition(1)
            if order:
                df = df.sortWithinPartitions(*_sort_columns(order))
        observation = Observation(f"rows_{name}")
        df = df.observe(observation, F.count(F.lit(1)).alias("rows"))
        df.write.mode("overwrite").option("header", True).option("escape", '"').option("quoteAll", False).csv(
            os.path.join(out_dir, name)
        )
        return name, int(observation.get["rows"])

    results = together(spark, *[partial(export, *extract) for extract in EXTRACTS])
    return spark.createDataFrame(results, "extract string, rows bigint")


def marts_for_export(published: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables that the extracts are written from; an error if a check held one back."""
    held_back = [name for name, _ in BUILD_ORDER if name not in published]
    if held_back:
        raise ValueError(f"nothing exported: data checks held back {', '.join(held_back)}")
    marts = dict(published)
    marts["segment_summary"] = customers.segment_summary(published["rfm_segments"])
    marts["top_affinity"] = baskets.top_affinity(published["product_affinity"])
    marts["top_crosssell"] = baskets.top_crosssell(published["crosssell_opportunity"])
    return marts


def experiment_plan_from(published: dict[str, DataFrame], staged: DataFrame) -> DataFrame:
    return experiments.experiment_plan(published["clean_order_lines"], staged, published["product_affinity"])


# ---------------------------------------------------------------------------
# Jobs taking (spark, folder of source tables)


def run_ingest_raw_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    out = warehouse_dir(spark, base_dir)
    return ingest(spark, read_table(spark, base_dir, "invoice_lines"), out)


def run_clean_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the fact table, replacing the previous one, and return a scan of it."""
    lines = staging.clean_order_lines(staging.stage_transactions(raw_lines(spark, base_dir)))
    return replace_table(lines, warehouse_dir(spark, base_dir), "clean_order_lines")


def run_build_marts(spark: SparkSession, base_dir: str) -> DataFrame:
    out = warehouse_dir(spark, base_dir)
    report, _, _ = build(spark, raw_lines(spark, base_dir), out)
    return report


def run_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    out = warehouse_dir(spark, base_dir)
    _, checks, _ = build(spark, raw_lines(spark, base_dir), out)
    return checks


def run_export_extracts(spark: SparkSession, base_dir: str) -> DataFrame:
    out = warehouse_dir(spark, base_dir)
    _, _, published = build(spark, raw_lines(spark, base_dir), out)
    return export_extracts(spark, marts_for_export(published), os.path.join(out, "extracts"))


def refresh_all(spark: SparkSession, read_source: Callable[[], DataFrame], out_dir: str) -> DataFrame:
    """Ingest, build, export and plan in order; a failed stage skips the rest.

    Each stage rebuilds its outputs from the raw table and then publishes them,
    so a repeated or restarted run leaves the same outputs.
    """
    stages = []
    status = "ok"
    published = None
    raw = None
    for stage in ("ingest", "build", "export", "experiment"):
        if status != "ok":
            stages.append((stage, "skipped", 0))
            continue
        try:
            if stage == "ingest":
                ingest(spark, read_source(), out_dir)
                raw = published_table(spark, out_dir, "raw_invoice_lines")
                outputs = 1
            elif stage == "build":
                report, _, published = build(spark, raw, out_dir)
                if not all(r["published"] for r in report.collect()):
                    raise RuntimeError("a data check failed")
                outputs = len(published)
            elif stage == "export":
                export_extracts(spark, marts_for_export(published), os.path.join(out_dir, "extracts"))
                outputs = len(EXTRACTS)
            else:
                plan = experiment_plan_from(published, staging.stage_transactions(raw))
                replace_table(plan, out_dir, "experiment_plan")
                outputs = 1
            stages.append((stage, "ok", outputs))
        except Exception:
            log.exception("stage %s failed", stage)
            status = "failed"
            stages.append((stage, "failed", 0))
    return spark.createDataFrame(stages, "stage string, status string, outputs bigint")


def run_refresh_all(spark: SparkSession, base_dir: str) -> DataFrame:
    out = warehouse_dir(spark, base_dir)
    return refresh_all(spark, lambda: read_table(spark, base_dir, "invoice_lines"), out)


def run_repurchase_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the forecast for the 90 days after the last sale; return one for the last 90 days, to compare."""
    lines = staging.clean_order_lines(staging.stage_transactions(raw_lines(spark, base_dir)))
    days = stored(forecast.purchase_days(lines))
    last = days.agg(F.max("day")).first()[0]
    if last is None:
        return days.select("customer_id", F.lit(0.5).alias("probability"), F.lit(False).alias("bought"))
    end = last + timedelta(1)
    coming = forecast.repurchase_forecast(days, end).select("customer_id", "probability", F.lit(end).alias("from_day"))
    replace_table(coming, warehouse_dir(spark, base_dir), "repurchase_forecast")
    return forecast.repurchase_forecast(days, end - timedelta(forecast.HORIZON_DAYS))


def run_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the forecast for the coming eight weeks; return one for the last eight, beside what was sold."""
    lines = staging.clean_order_lines(staging.stage_transactions(raw_lines(spark, base_dir)))
    weekly = stored(demand.weekly_demand(lines))
    last = lines.agg(F.max(F.to_date("invoice_ts"))).first()[0]
    if last is None:
        return weekly.select("stock_code", "week", "demand", F.lit(0.0).alias("forecast"))
    start = demand.next_week(last)
    whole = weekly.where(F.col("week") < F.lit(start))
    replace_table(demand.forecast_demand(whole, start), warehouse_dir(spark, base_dir), "demand_forecast")
    return demand.tested_forecast(whole, start - timedelta(7 * demand.WEEKS))

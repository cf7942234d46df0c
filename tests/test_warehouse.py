"""Ingest, build-and-publish, extracts and refresh on small made-up and real tables."""

from __future__ import annotations

import csv
import glob
import os
import tempfile
import threading
import time

import pytest
from pyspark.sql import functions as F

from tillroll.operators import customers, revenue
from tillroll.plans import warehouse
from tillroll.sources import versions
from tillroll.sources.tables import RAW_COLUMNS, ingest_csv, raw_lines
from tillroll.sources.versions import published

HEADER = ",".join(RAW_COLUMNS)


def test_ingest_csv_reads_text_and_doubled_quotes(spark):
    folder = tempfile.mkdtemp(prefix="tillroll-csv-")
    path = os.path.join(folder, "lines.csv")
    with open(path, "w", encoding="utf-8") as f:
        # Made-up source lines; the second description holds a comma and a doubled quote.
        f.write(HEADER + "\n")
        f.write('536365,85123A,WHITE HANGING HEART,6,12/1/2010 8:26,2.55,17850.0,United Kingdom\n')
        f.write('536366,22633,"HAND WARMER ""UNION"", JACK",6,12/1/2010 8:28,1.85,,France\n')
    rows = ingest_csv(spark, path).collect()
    assert [r["Description"] for r in rows] == ["WHITE HANGING HEART", 'HAND WARMER "UNION", JACK']
    assert rows[0]["CustomerID"] == "17850.0" and rows[1]["CustomerID"] is None
    assert all(isinstance(v, str) for v in rows[0])
    with pytest.raises(Exception):
        ingest_csv(spark, os.path.join(folder, "missing.csv")).collect()


def test_empty_source_fails_before_replacing(spark, sf_small):
    out = tempfile.mkdtemp(prefix="tillroll-ingest-")
    warehouse.ingest(spark, raw_lines(spark, sf_small), out).collect()
    before = published(spark, out, "raw_invoice_lines").count()
    with pytest.raises(ValueError):
        warehouse.ingest(spark, raw_lines(spark, sf_small).limit(0), out)
    assert published(spark, out, "raw_invoice_lines").count() == before


def test_failed_check_blocks_publishing(spark, sf_small):
    out = tempfile.mkdtemp(prefix="tillroll-build-")
    good = raw_lines(spark, sf_small)
    report, checks, _ = warehouse.build(spark, good, out)
    assert all(r["published"] for r in report.collect())
    published_before = published(spark, out, "clean_order_lines").count()
    # A made-up customer id with a fraction is not a guest but has no usable id.
    damaged = good.withColumn("CustomerID", F.when(F.col("InvoiceNo") == F.lit(good.first()["InvoiceNo"]), F.lit("12.5")).otherwise(F.col("CustomerID")))
    report, checks, _ = warehouse.build(spark, damaged, out)
    flags = {r["dataset"]: r["published"] for r in report.collect()}
    failed = {r["check_name"] for r in checks.collect() if not r["passed"]}
    assert "not_null_customer_id" in failed
    assert flags["clean_order_lines"] is False and flags["revenue_kpis"] is False and flags["recommendations"] is False
    assert flags["staged_transactions"] is True
    assert published(spark, out, "clean_order_lines").count() == published_before


def test_extracts_are_headed_csv_with_counted_rows(spark, sf_mid):
    out = tempfile.mkdtemp(prefix="tillroll-export-")
    _, _, tables = warehouse.build(spark, raw_lines(spark, sf_mid), out)
    with pytest.raises(ValueError):
        warehouse.export_extracts(spark, warehouse.marts_for_export(tables), os.path.dirname(os.path.dirname(tables["revenue_kpis"].inputFiles()[0].removeprefix("file://"))))
    out = os.path.join(out, "extracts")
    report = {r["extract"]: r["rows"] for r in warehouse.export_extracts(spark, warehouse.marts_for_export(tables), out).collect()}
    assert set(report) == {name for name, *_ in warehouse.EXTRACTS}
    assert report["top_affinity"] <= 200 and report["crosssell_opportunity"] <= 15
    for name, rows in report.items():
        files = sorted(glob.glob(os.path.join(out, name, "part-*.csv")))
        data = []
        for path in files:
            with open(path, newline="", encoding="utf-8") as f:
                reader = list(csv.reader(f))
                if reader:
                    data.extend(reader[1:])
        assert len(data) == rows
    kpis = sorted(glob.glob(os.path.join(out, "revenue_kpis", "part-*.csv")))
    with open(kpis[0], newline="", encoding="utf-8") as f:
        rows = list(csv.reader(f))
    assert rows[0][:2] == ["invoice_month", "revenue"]
    months = [r[0] for r in rows[1:]]
    assert months == sorted(months)


def test_refresh_twice_gives_identical_outputs(spark, sf_small):
    out = tempfile.mkdtemp(prefix="tillroll-refresh-")
    source = raw_lines(spark, sf_small)
    first = warehouse.refresh_all(spark, lambda: source, out).collect()
    assert [r["status"] for r in first] == ["ok"] * 4
    assert [r["outputs"] for r in first] == [1, 8, 7, 1]
    kpis_1 = published(spark, out, "revenue_kpis").collect()
    plan_1 = published(spark, out, "experiment_plan").collect()
    second = warehouse.refresh_all(spark, lambda: source, out).collect()
    assert first == second
    assert sorted(kpis_1) == sorted(published(spark, out, "revenue_kpis").collect())
    assert plan_1 == published(spark, out, "experiment_plan").collect()


def test_refresh_reports_a_missing_source(spark, tmp_path):
    missing = lambda: spark.read.parquet(str(tmp_path / "nothing.parquet"))
    stages = warehouse.refresh_all(spark, missing, str(tmp_path / "out")).collect()
    assert [r["status"] for r in stages] == ["failed", "skipped", "skipped", "skipped"]


def test_export_names_what_the_checks_held_back():
    with pytest.raises(ValueError, match="held back.*recommendations"):
        warehouse.marts_for_export({})


def test_a_build_that_stops_leaves_all_old_tables(spark, sf_small, tmp_path, monkeypatch):
    out = str(tmp_path)
    warehouse.build(spark, raw_lines(spark, sf_small), out)
    names = [name for name, _ in warehouse.BUILD_ORDER if name != "staged_transactions"]
    before = {name: published(spark, out, name).inputFiles() for name in names}
    half = raw_lines(spark, sf_small).sample(0.5, seed=1)

    def stop(*args):
        raise KeyboardInterrupt

    for step in (warehouse.quality, "quality_report"), (warehouse, "switch"):
        with monkeypatch.context() as m:
            m.setattr(*step, stop)
            with pytest.raises(KeyboardInterrupt):
                warehouse.build(spark, half, out)
        assert {name: published(spark, out, name).inputFiles() for name in names} == before
    warehouse.build(spark, half, out)
    after = {name: published(spark, out, name) for name in names}
    assert all(after[name].inputFiles() != before[name] for name in names)
    assert len(versions.unused_versions(spark, out)) == 3
    assert after["clean_order_lines"].count() < spark.read.parquet(*before["clean_order_lines"]).count()


def test_only_one_of_two_switches_at_a_time_succeeds(spark, tmp_path, monkeypatch):
    out = str(tmp_path)
    versions.replace_table(spark.range(3), out, "numbers")
    monkeypatch.setattr(versions, "_latest", lambda *args: (0, {}))
    with pytest.raises(RuntimeError, match="same time"):
        versions.replace_table(spark.range(5), out, "numbers")
    monkeypatch.undo()
    assert published(spark, out, "numbers").count() == 3
    with pytest.raises(ValueError, match="never published"):
        published(spark, out, "letters")


def test_build_makes_independent_marts_at_the_same_time(spark, sf_small, monkeypatch):
    both_started = threading.Barrier(2, timeout=60)

    def waits_for_the_other(make):
        return lambda lines: (both_started.wait(), make(lines))[1]

    monkeypatch.setattr(revenue, "revenue_kpis", waits_for_the_other(revenue.revenue_kpis))
    monkeypatch.setattr(customers, "cohort_retention", waits_for_the_other(customers.cohort_retention))
    report, _, _ = warehouse.build(spark, raw_lines(spark, sf_small), tempfile.mkdtemp(prefix="tillroll-together-"))
    assert [r["published"] for r in report.collect()] == [True] * 8


def test_a_failed_step_is_reported_after_the_others_ended(spark):
    ended = []

    def slow():
        time.sleep(0.5)
        ended.append("slow")

    with pytest.raises(ZeroDivisionError):
        warehouse.together(spark, lambda: 1 / 0, slow)
    assert ended == ["slow"]


def test_tables_are_written_in_files_of_bounded_length(spark, monkeypatch):
    monkeypatch.setattr(versions, "ROWS_PER_FILE", 10)
    table = versions.replace_table(spark.range(35).coalesce(1), tempfile.mkdtemp(prefix="tillroll-files-"), "numbers")
    assert len(table.inputFiles()) == 4
    assert table.count() == 35

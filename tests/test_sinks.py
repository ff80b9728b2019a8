"""Writers: year-partitioned publication and snapshot-versioned keyed tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from cinelytics.plans import quality
from cinelytics.sinks.text_report import safe_folder_name
from cinelytics.sources.tables import TableSet


@pytest.mark.parametrize("name", ["action", "Sci-Fi", "Children's", "%"])
def test_safe_folder_names(name):
    assert safe_folder_name(name) == name


@pytest.mark.parametrize("name", ["", "..", "a/b", "a\\b", "../etc"])
def test_unsafe_folder_names(name):
    with pytest.raises(ValueError):
        safe_folder_name(name)


def test_ingest_validate_and_file_jobs(spark, data_root, scratch):
    from cinelytics.jobs import run_dedupe, run_from_files, run_ingest, run_validate
    from cinelytics.plans.reports import ranking_order

    tables = f"{data_root}/odd"
    t = TableSet(spark, tables)
    out = os.path.join(scratch, "parsed")
    run_ingest(spark, tables, out)
    raw = t.raw_lines()
    for name, feed in [("ratings", "ratings"), ("tags", "tags")]:
        good = spark.read.parquet(os.path.join(out, name)).count()
        bad = spark.read.parquet(os.path.join(out, f"{name}_quarantine")).count()
        assert good + bad == raw.where(F.col("feed") == feed).count()
    checked = os.path.join(scratch, "checked")
    run_validate(spark, tables, checked)
    clean = spark.read.parquet(os.path.join(checked, "ratings_clean")).count()
    quarantined = spark.read.parquet(os.path.join(checked, "ratings_quarantine")).count()
    assert clean + quarantined == t.ratings().count()
    [path] = run_from_files(spark, tables, os.path.join(scratch, "files"), "ranking")
    lines = spark.read.text(path).count()
    from cinelytics.plans.files import ranking_from_files

    assert lines == ranking_from_files(spark, tables).orderBy(*ranking_order()).count()
    deduped = os.path.join(scratch, "deduped")
    run_dedupe(spark, tables, deduped)
    assert spark.read.parquet(deduped).count() == quality.dedupe_ratings(spark, tables).count()

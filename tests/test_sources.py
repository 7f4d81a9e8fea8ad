"""Reading delivered monthly Parquet files by month and by wildcard."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from faregrid.sources.files import (MissingFileError, month_rows_of_table, scan_glob,
                                    scan_month, scan_months)
from faregrid.sources.tables import trips


@pytest.fixture()
def monthly_files(spark, tiny, scratch):
    """Writes two months of the green table as delivered files, one file per name."""
    green = trips(spark, tiny, "green")
    names = ["green_tripdata_2024-01_000.parquet", "green_tripdata_2024-02_000.parquet"]
    for name in names:
        rows = green.where(F.col("source_file") == name).drop("source_file")
        rows.coalesce(1).write.parquet(os.path.join(scratch, "parts", name))
        part = [f for f in os.listdir(os.path.join(scratch, "parts", name))
                if f.endswith(".parquet")][0]
        os.link(os.path.join(scratch, "parts", name, part), os.path.join(scratch, name))
    return scratch, green


def test_scan_month_reads_one_month(spark, monthly_files):
    root, green = monthly_files
    jan = scan_month(spark, root, "green", date(2024, 1, 1))
    expected = month_rows_of_table(green, date(2024, 1, 1))
    assert jan.drop("source_file").exceptAll(expected).count() == 0
    assert jan.count() == expected.count()
    assert {r.source_file for r in jan.select("source_file").distinct().collect()} == {
        "green_tripdata_2024-01_000.parquet"}


def test_missing_month_fails(spark, monthly_files):
    root, _ = monthly_files
    with pytest.raises(MissingFileError):
        scan_month(spark, root, "green", date(2024, 3, 1))


def test_range_and_glob_agree(spark, monthly_files):
    root, _ = monthly_files
    months = scan_months(spark, root, ["green"], [date(2024, 1, 1), date(2024, 2, 1)])
    every = scan_glob(spark, os.path.join(root, "green_tripdata_*.parquet"), "green_files")
    assert months.exceptAll(every).count() == 0
    assert spark.table("green_files").count() == months.count()

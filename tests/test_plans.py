"""Physical plans: filters and column pruning reach the Parquet scan, partitions are pruned,
lookups are broadcast, the deduplication limits rows before its shuffle, and no Python
evaluation runs inside any query."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from faregrid.plans import audits, layout, model_build, questions
from faregrid.plans.model_build import ModelInputs
from faregrid.plans import star_schema as m


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_time_window_pushed_to_scan(spark, tiny):
    df = questions.short_trips_in_month(spark, tiny)
    text = plan(df)
    assert "GreaterThanOrEqual(lpep_pickup_datetime,2024-11-01T00:00)" in text
    assert "LessThan(lpep_pickup_datetime,2024-12-01T00:00)" in text


def test_only_two_location_columns_read(spark, tiny):
    text = plan(layout.location_column_scan(spark, tiny))
    assert "ReadSchema: struct<PULocationID:string,DOLocationID:string>" in text


def test_dropoff_range_prunes_partitions(spark, tiny):
    text = plan(layout.vendors_in_dropoff_range(spark, tiny))
    assert re.search(r"PartitionFilters: \[isnotnull\(dropoff_date#\d+\), "
                     r"\(dropoff_date#\d+ >= 2024-03-01\), \(dropoff_date#\d+ <= 2024-03-15\)\]",
                     text)


def test_fact_build_shape(spark, tiny):
    facts = ModelInputs.read(spark, tiny).facts()
    text = plan(m.monthly_zone_revenue(facts))
    assert "WindowGroupLimit" in text
    assert len(re.findall(r"^\(\d+\) BroadcastHashJoin", text, re.M)) == 3
    assert "SortMergeJoin" not in text


def test_trips_are_sorted_by_pickup_time_first(spark, tiny):
    text = plan(ModelInputs.read(spark, tiny).clean())
    sorts = re.findall(r"^Arguments: \[(\w+)#\d+ ASC NULLS FIRST", text, re.M)
    assert sorts and set(sorts) == {"pickup_datetime"}


@pytest.mark.parametrize("job", [model_build.monthly_zone_revenue, model_build.clean_trips,
                                 questions.pickup_zone_revenue_ranking])
def test_no_python_evaluation(spark, tiny, job):
    text = plan(job(spark, tiny))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_month_range_pushed_to_scan(spark, tiny):
    from datetime import date

    from faregrid.plans.interval import scan_month_range
    from faregrid.sources.tables import trips

    rows = scan_month_range({"yellow": trips(spark, tiny, "yellow")}, date(2024, 1, 1), date(2024, 2, 1))
    text = plan(rows)
    assert "GreaterThanOrEqual(source_file,yellow_tripdata_2024-01)" in text
    assert "LessThan(source_file,yellow_tripdata_2024-03)" in text


def test_profile_reads_a_file_name_once_a_row(spark, tiny):
    """Nothing but the step that reads the rows takes the file's name apart."""
    from faregrid.sources.tables import trips

    steps = re.split(r"\n\n", plan(audits.column_profile(trips(spark, tiny, "yellow"))))
    steps = [s for s in steps if re.match(r"\(\d+\)", s.strip())]
    spread = next(i for i, s in enumerate(steps) if re.match(r"\(\d+\) (Expand|Generate)", s.strip()))
    named = [i for i, s in enumerate(steps) if "regexp_extract" in s]
    assert named and max(named) < spread


def test_relationships_to_one_parent_read_the_table_once(spark, scratch):
    """Ids that are NULL, repeated or unknown count as when each column is checked alone."""
    from faregrid.operators.quality import Check, quality_report, violations

    path = f"{scratch}/trips"
    spark.createDataFrame([(1, 2, "1"), (9, 9, "9"), (None, 9, None), (9, 1, "x"), (2, None, "2")],
                          "pickup long, dropoff long, code string").write.parquet(path)
    trips = spark.read.parquet(path)
    zones = spark.createDataFrame([(1,), (2,), (2,), (None,)], "zone long")
    checks = [Check("trips", "relationships", c, parent=zones, parent_column="zone") for c in ("Pickup", "dropoff")]
    report = quality_report({"trips": trips}, checks)
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan(report), re.M)) == 1
    assert {r.column_name: (r.failures, r.passed) for r in report.collect()} == {"Pickup": (2, False), "dropoff": (2, False)}
    assert [violations(trips, check).count() for check in checks] == [2, 2]
    text = Check("trips", "relationships", "code", parent=zones.selectExpr("string(zone) AS zone"), parent_column="zone")
    counted = quality_report({"trips": trips}, [*checks, text]).collect()
    assert {r.column_name: r.failures for r in counted} == {"Pickup": 2, "dropoff": 2, "code": 2}
    empty = quality_report({"trips": trips.limit(0)}, checks).collect()
    assert [(r.failures, r.passed) for r in empty] == [(0, True)] * 2


def test_a_table_is_read_once_to_see_that_it_has_rows_without_nulls(spark, scratch):
    from faregrid.operators.quality import Check, quality_report

    path = f"{scratch}/staged"
    spark.createDataFrame([(1,), (None,), (None,)], "fare int").write.parquet(path)
    staged = spark.read.parquet(path)
    checks = [Check("staged", "not_null", "fare"), Check("staged", "row_count_greater_than_zero", None)]
    report = quality_report({"staged": staged}, checks)
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan(report), re.M)) == 1
    for rows, nulls, missing in ((staged, 2, 0), (staged.limit(0), 0, 1)):
        found = {(r.test, r.column_name): r.failures for r in quality_report({"staged": rows}, checks).collect()}
        assert found == {("not_null", "fare"): nulls, ("row_count_greater_than_zero", None): missing}
    assert dict(quality_report({"staged": staged}, checks[1:]).dtypes)["column_name"] == "string"

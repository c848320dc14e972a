"""Physical-plan properties: one scan, pruned columns, no Python, bounded top-k, broadcast joins."""

from __future__ import annotations

import os
import re

import pytest

from blotter.plans import jobs


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scanned_columns(plan: str) -> set[str]:
    """Column names of the (first) Parquet scan."""
    cols = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    return {re.sub(r"#\d+$", "", c.strip()) for c in cols.split(",")}


def scans(plan: str, table: str) -> int:
    return len(re.findall(rf"FileScan parquet [^\n]*{table}", plan))


@pytest.mark.parametrize("name", [
    "offense_counts", "year_offense_counts", "housing_counts", "top_offenses", "hotspots",
    "watchlist_by_day", "watchlist_day_pivot", "single_month_by_year", "rate_per_100k",
])
def test_one_scan_of_the_typed_view_and_no_python(spark, data_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir))
    assert scans(plan, "typed-complaints") == 1, plan
    assert "complaints_raw" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("name", ["quality_summary", "quality_report", "cleaning_funnel",
                                  "rejected_complaints", "clean_complaints", "rejections_by_gates",
                                  "duplicate_complaints", "latest_complaints"])
def test_raw_jobs_scan_once(spark, data_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir))
    assert scans(plan, "complaints_raw") == 1, plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_latest_complaints_sorts_no_whole_input_part(spark, data_dir):
    plan = plan_of(jobs.latest_complaints(spark, data_dir))
    assert plan.rindex("Exchange") > plan.rindex("Sort ["), plan  # the rows are spread before any sort


def test_quality_summary_shuffles_no_rows(spark, data_dir):
    plan = plan_of(jobs.quality_summary(spark, data_dir))
    assert "SinglePartition" in plan and "hashpartitioning" not in plan


def test_reports_read_only_needed_columns(spark, data_dir):
    plan = plan_of(jobs.precinct_counts(spark, data_dir))
    assert scanned_columns(plan) == {"boro_nm", "addr_pct_cd"}


def test_cleaning_reads_gate_and_needed_columns_only(spark, data_dir):
    from blotter.operators import clean

    raw = jobs.raw_complaints(spark, data_dir)
    df = clean.typed_complaints(clean.clean_complaints(raw)).select("boro_nm", "ky_cd")
    read = scanned_columns(plan_of(df))
    assert read == {"cmplnt_fr_dt", "cmplnt_fr_tm", "ofns_desc", "pd_cd", "pd_desc",
                    "crm_atpt_cptd_cd", "boro_nm", "addr_pct_cd", "lat_lon", "ky_cd"}


def test_top_k_keeps_k_rows_per_task_before_shuffle(spark, data_dir):
    plan = plan_of(jobs.top_park_offenses(spark, data_dir))
    assert "WindowGroupLimit" in plan


def test_small_sides_are_broadcast(spark, data_dir):
    for name in ("holiday_counts", "holiday_counts_user_calendar", "rate_per_100k"):
        plan = plan_of(getattr(jobs, name)(spark, data_dir))
        assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan, name

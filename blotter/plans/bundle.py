"""All count reports of one analysis run from a single pass over the typed view.

Every count report is a roll-up of one of a few borough-level "grains": the
calendar reports (year, month, day, weekday, with or without the offense)
all roll up from (start date, offense), housing counts from (offense,
development), and so on. One grouping-sets aggregate computes all grains in
a single scan; that table, whose size is bounded by the distinct keys and
not by the rows, is written once to the shared folder (which also cuts the
lineage: a lost executor never re-scans the input), and each report, with
its city-wide scope, is rolled up from it into its own folder.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators import filters
from blotter.operators.aggregate import count_by_scope
from blotter.plans.reports import REPORTS, key_column
from blotter.session import run_folder
from blotter.sources import sinks

# The finest borough-level groupings the count reports need.
GRAINS: dict[str, tuple[str, ...]] = {
    "date_offense": ("cmplnt_fr_dt", "ofns_desc"),
    "offense": ("ky_cd", "ofns_desc"),
    "detailed_offense": ("pd_cd", "pd_desc"),
    "time_offense": ("cmplnt_fr_tm", "ofns_desc"),
    "precinct": ("addr_pct_cd",),
    "housing_offense": ("ofns_desc", "hadevelopt"),
    "park_offense": ("ofns_desc", "parks_nm"),
}

# The grain each count report rolls up from.
GRAIN_OF: dict[str, str] = {
    "offense_counts": "offense",
    "detailed_offense_counts": "detailed_offense",
    "year_counts": "date_offense",
    "year_offense_counts": "date_offense",
    "month_counts": "date_offense",
    "month_offense_counts": "date_offense",
    "date_offense_counts": "date_offense",
    "day_counts": "date_offense",
    "day_offense_counts": "date_offense",
    "weekday_counts": "date_offense",
    "time_offense_counts": "time_offense",
    "precinct_counts": "precinct",
    "housing_counts": "housing_offense",
    "housing_offense_counts": "housing_offense",
    "park_offense_counts": "park_offense",
}

UNFILTERED_REPORTS = tuple(name for name, r in REPORTS.items() if r.unfiltered)


def grain_counts(typed: DataFrame, grains: dict[str, tuple[str, ...]] = GRAINS) -> DataFrame:
    """(grain, boro_nm, <every grain key column>, n) from one scan of ``typed``.

    Key columns a grain does not use are null on its rows; ``grouping_id``
    names the grain of each row.
    """
    keys: list[str] = []
    for g in grains.values():
        keys += [k for k in g if k not in keys]
    cols = ["boro_nm", *keys]

    def gid(members: Sequence[str]) -> int:
        return sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in members)

    sets = [["boro_nm", *g] for g in grains.values()]
    labels = {gid(s): name for s, name in zip(sets, grains)}
    counted = (
        typed.select("boro_nm", *[key_column(k) for k in keys])
        .groupingSets(sets, *cols)
        .agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_gid"))
    )
    grain = F.create_map(*[x for g, name in labels.items() for x in (F.lit(g), F.lit(name))])
    return counted.select(grain[F.col("_gid")].alias("grain"), *cols, "n")


def roll_up(grains: DataFrame, name: str) -> DataFrame:
    """Count report ``name`` (scope, keys..., n) rolled up from the grain table."""
    report = REPORTS[name]
    rows = grains.filter(F.col("grain") == F.lit(GRAIN_OF[name])).select(
        "boro_nm", *[key_column(k) for k in report.keys], "n")
    for k in report.drop_filler:
        rows = filters.drop_missing(rows, k)
    return count_by_scope(rows, report.keys, weight="n")


def count_reports_bundle(typed: DataFrame, out_dir: str,
                         names: Sequence[str] = tuple(REPORTS), fmt: str = "parquet",
                         parallel_writes: int = 8) -> DataFrame:
    """Write every named report to ``out_dir/<report>/scope=<scope>/`` from one scan.

    The reports are independent small jobs over the stored grain table, so
    up to ``parallel_writes`` of them are submitted at once and Spark's
    scheduler runs them side by side. Returns the manifest (report, scope,
    n_groups, n_total, path) of what was written, from the grain table.
    """
    spark = typed.sparkSession
    grains_path = f"{out_dir}/_grains"
    sinks.write_table(grain_counts(typed), grains_path)
    grains = spark.read.parquet(grains_path)

    def write(name: str) -> list[tuple]:
        path = f"{out_dir}/{name}"
        report = roll_up(grains, name)
        # CSV files are read by people, who look groups up by key.
        keys = [c for c in report.columns if c not in ("scope", "n")] if fmt == "csv" else []
        sinks.write_by_scope(report, path, fmt=fmt, sort_by=keys)
        if fmt == "parquet":
            written = spark.read.parquet(path)
        else:
            written = spark.read.schema(report.drop("scope").schema).csv(path)
        # One row per scope: a bounded summary of what was written.
        totals = written.groupBy("scope").agg(
            F.count(F.lit(1)).alias("n_groups"), F.sum("n").alias("n_total")).collect()
        return [(name, r["scope"], r["n_groups"], r["n_total"], path) for r in totals]

    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        rows = [row for rows in pool.map(write, names) for row in rows]
    return spark.createDataFrame(
        rows, "report string, scope string, n_groups bigint, n_total bigint, path string")


def report_totals_check(typed: DataFrame, names: Sequence[str] = UNFILTERED_REPORTS) -> DataFrame:
    """(report, scope, n_total, n_cleaned, balanced) for the unfiltered count reports.

    One scan computes the grains, and the cleaned rows per borough beside them. Each
    report is then rolled up from the stored grains as the bundle does it, and its counts
    are added up; a scope that a report lost has a total of 0.
    """
    spark = typed.sparkSession
    path = run_folder(spark, "totals-grains")
    sinks.write_table(grain_counts(typed, GRAINS | {"cleaned": ()}), path)
    grains = spark.read.parquet(path)
    cleaned = count_by_scope(grains.filter("grain = 'cleaned'"), [], weight="n").select(
        "scope", F.col("n").alias("n_cleaned"), F.explode(F.array(*map(F.lit, names))).alias("report"))
    rolled = [roll_up(grains, name).select(F.lit(name).alias("report"), "scope", "n") for name in names]
    totals = reduce(DataFrame.unionAll, rolled).groupBy("report", "scope").agg(F.sum("n").alias("n_total"))
    n_total, n_cleaned = (F.coalesce(c, F.lit(0).cast("bigint")) for c in ("n_total", "n_cleaned"))
    return totals.join(cleaned, ["report", "scope"], "full").select(
        "report", "scope", n_total.alias("n_total"), n_cleaned.alias("n_cleaned"), (n_total == n_cleaned).alias("balanced"))

"""Command-line jobs: clean, profile, analyse and explore a complaint extract.

    python -m blotter clean    --raw RAW --out DIR [--raw-format csv]
    python -m blotter profile  --raw RAW --out DIR
    python -m blotter analyze  --raw RAW --out DIR
    python -m blotter explore  --data DIR --out DIR [--cleaned DIR/cleaned] [--raw-format csv] [--side-format csv]

Every job overwrites its outputs, so a rerun after a stop replaces them.
Run with ``python -m blotter`` or ``spark-submit blotter/cli.py`` against any
Spark master; intermediate tables go under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from blotter.operators import clean, quality
from blotter.plans import bundle, crosstabs, explore, jobs, rankings, reports
from blotter.sources import sinks, tables

RANKINGS = (
    "top_offenses", "bottom_offenses", "top_detailed_offenses", "bottom_detailed_offenses",
    "top_precincts", "bottom_precincts", "top_housing", "bottom_housing",
    "top_housing_offenses", "bottom_housing_offenses", "top_park_offenses",
    "bottom_park_offenses", "top_times", "bottom_times", "top_times_by_half_day",
    "bottom_times_by_half_day", "bottom_day_offenses", "ranked_years", "ranked_months",
    "ranked_days", "ranked_weekdays", "watchlist_by_year", "watchlist_by_month",
    "watchlist_by_day", "hotspots",
)
PER_PRECINCT = ("top_precinct_offenses", "bottom_precinct_offenses")


def _typed_from(spark: SparkSession, args):
    return jobs.stored_typed(spark, args.raw, args.raw_format)


def run_clean(spark: SparkSession, args) -> None:
    raw = tables.read_complaints(spark, args.raw, args.raw_format)
    sinks.write_cleaned(clean.clean_complaints(raw), f"{args.out}/cleaned")
    sinks.write_table(clean.rejected_complaints(raw), f"{args.out}/rejected")
    sinks.write_table(clean.cleaning_funnel(raw), f"{args.out}/funnel")


def run_profile(spark: SparkSession, args) -> None:
    raw = tables.read_complaints(spark, args.raw, args.raw_format)
    sinks.write_table(quality.quality_report(raw), f"{args.out}/verdicts")
    sinks.write_table(quality.quality_summary(raw), f"{args.out}/verdict_counts")


def run_analyze(spark: SparkSession, args) -> None:
    typed = _typed_from(spark, args)
    bundle.count_reports_bundle(typed, f"{args.out}/counts", fmt="csv").count()
    for name in RANKINGS:
        sinks.write_ranked(getattr(rankings, name)(typed), f"{args.out}/ranked/{name}")
    for name in PER_PRECINCT:
        sinks.write_ranked(getattr(rankings, name)(typed), f"{args.out}/ranked/{name}",
                           partition_col="addr_pct_cd")
    sinks.write_by_scope(reports.precinct_offense_counts(typed),
                         f"{args.out}/precinct_offense_counts", partition_col="addr_pct_cd")
    sinks.write_by_scope(reports.offense_counts_plain_labels(typed), f"{args.out}/offense_counts_plain_labels",
                         sort_by=("ky_cd", "ofns_desc"))
    sinks.write_by_scope(reports.offense_points(typed), f"{args.out}/offense_points")
    crosstabs.write_crosstabs(typed, f"{args.out}/crosstabs")
    for period in ("year", "month", "day"):
        sinks.write_by_scope(rankings.watchlist_trend(typed, period),
                             f"{args.out}/watchlist_{period}_pivot", fmt="parquet")


def run_explore(spark: SparkSession, args) -> None:
    if args.cleaned:
        # The table is read by several reports, and quoted CSV is slow to parse.
        typed = jobs.kept(clean.typed_complaints(tables.read_columns(spark, args.cleaned)), "typed-cleaned")
    else:
        typed = jobs.stored_typed(spark, tables.table_path(args.data, tables.COMPLAINTS_RAW, args.raw_format), args.raw_format)
    jobs.write_exploration(typed, args.data, args.out, args.side_format)
    sinks.write_table(explore.holiday_counts(typed, explore.holiday_calendar(spark), bounded=True),
                      f"{args.out}/holiday_counts")
    sinks.write_table(explore.rates_pivot(spark.read.parquet(f"{args.out}/rate_per_100k")), f"{args.out}/rates_pivot")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="blotter", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("clean", "profile", "analyze"):
        p = sub.add_parser(name)
        p.add_argument("--raw", required=True, help="raw extract: Parquet or CSV file or folder")
        p.add_argument("--raw-format", default="parquet", choices=("parquet", "csv"))
        p.add_argument("--out", required=True)
    p = sub.add_parser("explore")
    p.add_argument("--data", required=True, help="folder with the raw complaints and the side tables")
    p.add_argument("--cleaned", help="cleaned complaints as the clean job writes them, instead of the raw ones")
    p.add_argument("--raw-format", default="parquet", choices=("parquet", "csv"), help="format of the raw complaints")
    p.add_argument("--side-format", default="parquet", choices=("parquet", "csv"),
                   help="format of the census, employment and holiday tables")
    p.add_argument("--out", required=True)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"blotter-{args.job}").getOrCreate()
    {"clean": run_clean, "profile": run_profile, "analyze": run_analyze,
     "explore": run_explore}[args.job](spark, args)


if __name__ == "__main__":
    main()

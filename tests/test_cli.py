"""The command-line jobs write every output they promise, and reruns replace them."""

from __future__ import annotations

import os
from types import SimpleNamespace

from blotter import cli, schema
from blotter.operators import clean
from blotter.sources import tables


def test_clean_profile_analyze_explore(spark, data_root, scratch):
    data = os.path.join(data_root, "sf0.001")
    raw_path = tables.table_path(data, tables.COMPLAINTS_RAW)
    args = SimpleNamespace(raw=raw_path, raw_format="parquet", out=f"{scratch}/clean")
    cli.run_clean(spark, args)
    cli.run_clean(spark, args)  # a rerun replaces, never appends
    cleaned = tables.read_columns(spark, f"{scratch}/clean/cleaned", list(schema.COLUMNS))
    raw = tables.read_complaints(spark, raw_path)
    assert cleaned.count() == clean.clean_complaints(raw).count()
    rejected = spark.read.parquet(f"{scratch}/clean/rejected")
    assert rejected.count() + cleaned.count() == clean.drop_header_rows(raw).count()

    cli.run_profile(spark, SimpleNamespace(raw=raw_path, raw_format="parquet",
                                           out=f"{scratch}/profile"))
    verdicts = spark.read.parquet(f"{scratch}/profile/verdicts")
    assert verdicts.count() == 24 * clean.drop_header_rows(raw).count()

    cli.run_analyze(spark, SimpleNamespace(raw=raw_path, raw_format="parquet",
                                           out=f"{scratch}/analysis"))
    assert sorted(os.listdir(f"{scratch}/analysis/ranked")) == sorted(
        cli.RANKINGS + cli.PER_PRECINCT)
    scopes = [d for d in os.listdir(f"{scratch}/analysis/ranked/top_offenses")
              if d.startswith("scope=")]
    assert "scope=ALL" in scopes and len(scopes) == 6
    precincts = sorted(d for d in os.listdir(f"{scratch}/analysis/precinct_offense_counts")
                       if "=" in d)
    assert precincts == ["addr_pct_cd=22", "addr_pct_cd=75"]
    boroughs = [d for d in os.listdir(f"{scratch}/analysis/offense_points") if "=" in d]
    assert "scope=ALL" not in boroughs and len(boroughs) == 5
    trend = spark.read.parquet(f"{scratch}/analysis/watchlist_year_pivot")
    assert "robbery" in trend.columns and trend.select("scope").distinct().count() == 6

    cli.run_explore(spark, SimpleNamespace(data=data, out=f"{scratch}/explore", side_format="parquet", raw_format="parquet", cleaned=None))
    # The same from CSV: the table that the clean job wrote, and the side tables as users keep them.
    for name in (tables.CENSUS, tables.HOLIDAY_DATES_RAW, tables.EMPLOYMENT_RAW):
        spark.read.parquet(tables.table_path(data, name)).write.option("header", name != tables.EMPLOYMENT_RAW).csv(f"{scratch}/side/{name}.csv")
    cli.run_explore(spark, SimpleNamespace(data=f"{scratch}/side", out=f"{scratch}/explore-csv", side_format="csv", cleaned=f"{scratch}/clean/cleaned"))
    for name in ("holiday_counts", "holiday_counts_user_calendar", "rate_per_100k", "rates_pivot", "single_month_by_year", "employment_series"):
        rows, from_csv = (sorted(map(tuple, spark.read.parquet(f"{scratch}/{folder}/{name}").collect()), key=str) for folder in ("explore", "explore-csv"))
        assert rows and rows == from_csv, name
    cells = spark.read.parquet(f"{scratch}/analysis/crosstabs/cells")
    assert cells.select("ranking").distinct().count() == 15 and os.path.isdir(f"{scratch}/analysis/crosstabs/top_park_offenses")


def test_side_tables_read_alike_from_csv(spark, data_root, scratch):
    data = os.path.join(data_root, "sf0.001")
    for name, header in ((tables.CENSUS, True), (tables.EMPLOYMENT_RAW, False)):
        spark.read.parquet(tables.table_path(data, name)).write.option("header", header).csv(f"{scratch}/{name}.csv")
    read = {tables.CENSUS: tables.read_census, tables.EMPLOYMENT_RAW: tables.read_employment_raw}
    for name, reader in read.items():
        from_csv, from_parquet = (sorted(map(tuple, reader(spark, tables.table_path(folder, name, fmt), fmt).collect()), key=str)
                                  for folder, fmt in ((scratch, "csv"), (data, "parquet")))
        assert from_csv == from_parquet and from_csv

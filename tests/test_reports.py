"""Laws the count, ranking and exploration reports must obey on the test tables."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from blotter import profile
from blotter.operators import clean, reshape
from blotter.plans import bundle, explore, jobs, rankings, reports


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def typed(spark, odd_dir):
    return jobs.typed(spark, odd_dir)


def _scope_totals(df):
    return {r.scope: r.n for r in df.groupBy("scope").agg(F.sum("n").alias("n")).collect()}


@pytest.mark.parametrize("name", bundle.UNFILTERED_REPORTS)
def test_unfiltered_reports_count_every_row_once(typed, name):
    totals = _scope_totals(reports.count_report(typed, name))
    rows = {r.boro_nm: r["count"] for r in typed.groupBy("boro_nm").count().collect()}
    assert totals["ALL"] == typed.count()
    assert {k: v for k, v in totals.items() if k != "ALL"} == rows
    assert sum(v for k, v in totals.items() if k != "ALL") == totals["ALL"]


def test_filtered_reports_leave_out_missing(typed):
    housing = _scope_totals(reports.housing_counts(typed))
    na = {r.scope: r.n for r in reports.housing_counts(typed).filter("hadevelopt = 'NA'").collect()}
    pairs = _scope_totals(reports.housing_offense_counts(typed))
    assert pairs == {s: housing[s] - na.get(s, 0) for s in housing if housing[s] - na.get(s, 0)}
    parks = reports.park_offense_counts(typed)
    assert parks.filter("parks_nm = 'NA' OR parks_nm IS NULL").count() == 0


def test_precinct_mix_reconciles(typed):
    mix = {r.addr_pct_cd: r.n for r in reports.precinct_offense_counts(typed)
           .groupBy("addr_pct_cd").agg(F.sum("n").alias("n")).collect()}
    all_rows = {r.addr_pct_cd: r.n for r in reports.precinct_counts(typed)
                .filter("scope = 'ALL' AND addr_pct_cd IN (75, 22)").collect()}
    assert mix == all_rows and set(mix) <= {75, 22}


def test_points_and_locations(typed):
    points = reports.offense_points(typed)
    per_scope = Counter(r.scope for r in points.collect())
    located = reports.location_counts(typed)
    assert _scope_totals(located) == dict(per_scope)
    assert "ALL" not in per_scope


def test_ranking_rules(typed):
    ranked = rankings.top_offenses(typed).collect()
    by_scope = defaultdict(list)
    for r in ranked:
        by_scope[r.scope].append(r)
    counts = reports.offense_counts(typed).collect()
    for scope, rows in by_scope.items():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 11
        full = sorted((c for c in counts if c.scope == scope),
                      key=lambda c: (-c.n, c.ky_cd is None, c.ky_cd or 0, c.ofns_desc))
        assert [(r.ky_cd, r.ofns_desc, r.n) for r in rows] == [
            (c.ky_cd, c.ofns_desc, c.n) for c in full[:11]]


def test_ranking_is_stable_under_repartitioning(spark, odd_dir):
    raw = jobs.raw_complaints(spark, odd_dir)
    typed = clean.typed_complaints(clean.clean_complaints(raw))
    spread = clean.typed_complaints(clean.clean_complaints(raw.repartition(7)))
    a = sorted(map(tuple, rankings.bottom_times(typed).collect()))
    b = sorted(map(tuple, rankings.bottom_times(spread).collect()))
    assert a == b


def test_hotspots_cut_per_borough(typed):
    got = Counter(r.scope for r in rankings.hotspots(typed).collect())
    located = Counter(r.scope for r in reports.location_counts(typed).collect())
    for scope, k in profile.HOTSPOTS_PER_BOROUGH.items():
        assert got.get(scope, 0) == min(k, located.get(scope, 0))


def test_approx_hotspots_within_stated_error(typed):
    exact = {(r.scope, r.latitude, r.longitude): r.n
             for r in reports.location_counts(typed).collect()}
    points = Counter()
    for (scope, _, _), n in exact.items():
        points[scope] += n
    got = {(r.scope, r.latitude, r.longitude): r.n_est
           for r in rankings.approx_hotspots(typed).collect()}
    for key, c in exact.items():
        big = points[key[0]]
        if c >= 0.002 * big:
            assert key in got
        if c < 0.001 * big:
            assert key not in got
    for key, n_est in got.items():
        assert abs(n_est - exact[key]) <= 0.001 * points[key[0]]


def test_watchlist_pivot_matches_long_form(spark, odd_dir):
    long = jobs.watchlist_by_year(spark, odd_dir).collect()
    wide = jobs.watchlist_year_pivot(spark, odd_dir).collect()
    expect = defaultdict(dict)
    for r in long:
        expect[(r.scope, r.year)][r.ofns_desc] = r.n
    assert len(wide) == len(expect)
    for r in wide:
        cells = expect[(r.scope, r.year)]
        for label, col in zip(profile.WATCHLIST, profile.WATCHLIST_COLUMNS):
            assert r[col] == cells.get(label)


def test_pivot_ranked_by_offense_brute_force(spark, odd_dir):
    ranked = rankings.top_housing_offenses(jobs.typed(spark, odd_dir)).collect()
    wide = jobs.pivot_ranked_by_offense(spark, odd_dir)
    labels = sorted({r.ofns_desc for r in ranked})
    names = [reshape.column_name_for(v) for v in labels]
    assert wide.columns[2:] == sorted(set(names), key=names.index)
    cells = {(r.scope, r.hadevelopt, reshape.column_name_for(r.ofns_desc)): r.n for r in ranked}
    rows = wide.collect()
    assert len(rows) == len({(r.scope, r.hadevelopt) for r in ranked})
    for row in rows:
        for name in wide.columns[2:]:
            assert row[name] == cells.get((row.scope, row.hadevelopt, name))


def test_pivot_ranked_by_code_brute_force(spark, odd_dir):
    ranked = rankings.top_offenses(jobs.typed(spark, odd_dir)).collect()
    wide = jobs.pivot_ranked_by_code(spark, odd_dir).collect()
    cells = {(r.scope, r.ofns_desc, reshape.column_name_for(r.ky_cd)): r.n for r in ranked}
    assert sum(v for row in wide for k, v in row.asDict().items()
               if k not in ("scope", "ofns_desc") and v is not None) == sum(cells.values())
    for row in wide:
        for k, v in row.asDict().items():
            if k not in ("scope", "ofns_desc"):
                assert v == cells.get((row.scope, row.ofns_desc, k))


def test_bundle_matches_report_functions(spark, odd_dir, scratch):
    typed = jobs.typed(spark, odd_dir)
    manifest = bundle.count_reports_bundle(typed, scratch).collect()
    assert {m.report for m in manifest} == set(reports.REPORTS)
    for name in reports.REPORTS:
        written = spark.read.parquet(f"{scratch}/{name}")
        direct = reports.count_report(typed, name)
        cols = direct.columns
        assert sorted(map(tuple, written.select(*cols).collect()), key=str) == sorted(
            map(tuple, direct.collect()), key=str), name


def test_report_totals_check_balanced(spark, odd_dir):
    rows = jobs.report_totals_check(spark, odd_dir).collect()
    assert len(rows) == 13 * 6 and all(r.balanced for r in rows)


def test_report_totals_check_shows_a_report_that_loses_rows(spark, typed, monkeypatch):
    whole = bundle.roll_up
    monkeypatch.setattr(bundle, "roll_up", lambda grains, name: whole(grains, name).filter(
        "scope != 'BRONX'" if name == "year_counts" else "true"))
    rows = bundle.report_totals_check(typed).collect()
    assert len(rows) == 13 * 6
    assert [(r.report, r.scope, r.n_total) for r in rows if not r.balanced] == [("year_counts", "BRONX", 0)]


def test_single_month_groups_at_most_rows(spark, odd_dir):
    rows = jobs.single_month_by_year(spark, odd_dir).collect()
    assert rows and all(r.n_groups <= r.n for r in rows)
    years = {r.year for r in rows if r.scope == "ALL"}
    assert min(years) == 2006


def test_holiday_calendar_rules(spark):
    cal = {(r.holiday, r.date.isoformat()) for r in explore.holiday_calendar(spark).collect()}
    assert len(cal) == 8 * 11
    for fact in [("memorialday", "2006-05-29"), ("laborday", "2006-09-04"),
                 ("thanksgiving", "2006-11-23"), ("thanksgiving", "2013-11-28"),
                 ("memorialday", "2016-05-30"), ("laborday", "2015-09-07"),
                 ("newyear", "2010-01-01"), ("nineeleven", "2011-09-11")]:
        assert fact in cal


def test_user_calendar_skips_blanks_and_dedupes(spark):
    # A made-up two-row calendar: one blank cell, one impossible date, one repeat.
    wide = spark.createDataFrame(
        [(0, "12/25/2006", "", "7/4/2006"), (1, "12/25/2006", "02/30/2007", "07/04/2007")],
        "row_index long, christmas string, halloween string, julyfour string")
    got = sorted((r.holiday, r.date.isoformat())
                 for r in explore.calendar_from_table(wide).collect())
    assert got == [("christmas", "2006-12-25"), ("julyfour", "2006-07-04"),
                   ("julyfour", "2007-07-04")]


def test_employment_series_keeps_bad_values_as_null(spark, odd_dir):
    rows = jobs.employment_series(spark, odd_dir).collect()
    assert all(r.month is None or r.month.day == 1 for r in rows)
    assert any(r.employment is None for r in rows)


def test_hotspot_schemas_and_tie_order(typed):
    approx = rankings.approx_hotspots(typed)
    assert [(f.name, f.dataType.simpleString()) for f in approx.schema] == [
        ("scope", "string"), ("latitude", "double"), ("longitude", "double"), ("n_est", "bigint")]
    ranked = rankings.hotspots(typed).collect()
    by_scope = defaultdict(list)
    for r in ranked:
        by_scope[r.scope].append(r)
    for rows in by_scope.values():
        rows.sort(key=lambda r: r.rank)
        keys = [(-r.n, r.latitude, r.longitude) for r in rows]
        assert keys == sorted(keys)

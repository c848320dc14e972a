"""Trends, holidays, busiest places, repairs and the exploration from CSV against plain Python versions of them."""

from __future__ import annotations

import datetime
import os
from collections import Counter, defaultdict
from statistics import median

import pytest

from blotter import schema
from blotter.functions.rules import GATE_COLUMNS
from blotter.operators import clean
from blotter.plans import explore, jobs, places, repair, trends
from blotter.schema import RAW_SCHEMA
from blotter.sources import sinks, tables
from tests.rows import row


@pytest.fixture(scope="module")
def typed(spark, data_root):
    return jobs.typed(spark, os.path.join(data_root, "odd"))


@pytest.fixture(scope="module")
def complaints(typed):
    return typed.select("boro_nm", "ofns_desc", "cmplnt_fr_dt", "latitude", "longitude").collect()


def _groups(rows):
    """Rows by scope and offense, all offenses together under None."""
    groups = defaultdict(list)
    for r in rows:
        for scope in ("ALL", r.boro_nm):
            for offense in (None, r.ofns_desc):
                groups[scope, offense].append(r)
    return groups


def test_trends_compare_every_pair_of_years(typed, complaints):
    dated = [r for r in complaints if r.cmplnt_fr_dt]
    months = [r.cmplnt_fr_dt.year * 12 + r.cmplnt_fr_dt.month for r in dated]
    found = {(r.scope, r.ofns_desc): r for r in trends.offense_trends(typed).collect()}
    groups = _groups(dated)
    assert found.keys() == groups.keys()
    for key, rows in groups.items():
        counts = Counter(r.cmplnt_fr_dt.year * 12 + r.cmplnt_fr_dt.month for r in rows)
        changes = [(counts[b] - counts[a]) / ((b - a) // 12) for a in range(min(months), max(months) + 1) for b in range(a + 12, max(months) + 1, 12)]
        agreement = sum((c > 0) - (c < 0) for c in changes) / len(changes)
        assert found[key].n == len(rows) and abs(found[key].slope - median(changes)) < 1e-9 and abs(found[key].agreement - agreement) < 1e-9


def test_holidays_are_compared_with_the_same_weekday(spark, typed, complaints):
    calendar = [tuple(r) for r in explore.holiday_calendar(spark).collect()]
    days = Counter((offense, r.cmplnt_fr_dt) for r in complaints if r.cmplnt_fr_dt for offense in (None, r.ofns_desc))
    first, last = min(d for _, d in days), max(d for _, d in days)
    taken, expected = {d for _, d in calendar}, {}
    for holiday, date in calendar:
        around = [date + datetime.timedelta(7 * k) for k in range(-4, 5) if k]
        around = [d for d in around if first <= d <= last and d not in taken]
        if first <= date <= last and around:
            for offense in {o for o, _ in days}:
                old = expected.get((holiday, offense), (0, 0, 0))
                expected[holiday, offense] = (old[0] + 1, old[1] + days[offense, date], old[2] + sum(days[offense, d] for d in around) / len(around))
    found = {(r.holiday, r.ofns_desc): r for r in trends.holiday_effect(typed, explore.holiday_calendar(spark)).collect()}
    assert found.keys() == expected.keys()
    for key, (dates, n, usual) in expected.items():
        r = found[key]
        assert (r.n_dates, r.n) == (dates, n) and abs(r.expected - usual) < 1e-9
        assert r.change_pct is None if usual == 0 else abs(r.change_pct - (n - usual) / usual * 100) < 1e-6


def test_busiest_places_add_up_to_their_share(typed, complaints):
    found = {(r.scope, r.ofns_desc): tuple(r)[2:] for r in places.place_concentration(typed).collect()}
    expected = {}
    for key, rows in _groups(r for r in complaints if None not in (r.latitude, r.longitude)).items():
        counts = sorted(Counter((r.latitude, r.longitude) for r in rows).values(), reverse=True)
        least = [next(k for k in range(1, len(counts) + 1) if part * sum(counts[:k]) >= len(rows)) for part in (4, 2)]
        expected[key] = (len(rows), len(counts), *least)
    assert found == expected


def test_places_that_hold_exactly_half(spark):
    rows = [("QUEENS", "ROBBERY", float(p), 0.0) for p in (1, 1, 1, 2, 3, 4)]
    found = places.place_concentration(spark.createDataFrame(rows, "boro_nm string, ofns_desc string, latitude double, longitude double"))
    assert {tuple(r)[2:] for r in found.collect()} == {(6, 4, 1, 1)}


def test_repairs(spark):
    # Made-up complaints: the cleaned ones are the evidence for the faulty ones.
    sound = [row(pd_cd="388", pd_desc="B", ofns_desc=o) for o in ("X", "X", "Y", "Y", "Z")] + [row(pd_cd="389", pd_desc="B", addr_pct_cd="44", boro_nm="BRONX")]
    faulty = {
        "spelling": row(boro_nm=" Queens ", crm_atpt_cptd_cd="completed"),
        "offense": row(ofns_desc="", pd_cd="388"),
        "code": row(pd_cd="", pd_desc="B"),
        "borough": row(boro_nm="Q", addr_pct_cd="44"),
        "pair": row(lat_lon=None, latitude=" 40.5", longitude="-73.5"),
        "no pair": row(lat_lon=None, latitude="", longitude="-73.5"),
        "both codes": row(pd_cd="", pd_desc=None),
        "date": row(cmplnt_fr_dt="7/4/1999", boro_nm="queens"),
        "unknown precinct": row(boro_nm="", addr_pct_cd="110 "),
    }
    names = list(faulty)
    raw = spark.createDataFrame([*sound, *(tuple(name if c == "cmplnt_num" else v for c, v in zip(schema.COLUMNS, faulty[name])) for name in names * 2)], RAW_SCHEMA)
    cleaned, rejected = clean.clean_complaints(raw), clean.rejected_complaints(raw)
    found = repair.repaired_complaints(rejected, repair.evidence_counts(cleaned))
    rows = {r.cmplnt_num: r for r in found.collect()}
    assert {k: r.repaired for k, r in rows.items()} == {
        "spelling": ["crm_atpt_cptd_cd", "boro_nm"], "offense": ["ofns_desc"], "code": ["pd_cd"], "borough": ["boro_nm"], "pair": ["lat_lon"]}
    assert found.count() == 2 * len(rows)
    assert (rows["spelling"].boro_nm, rows["offense"].ofns_desc, rows["code"].pd_cd, rows["borough"].boro_nm, rows["pair"].lat_lon) == (
        "QUEENS", "X", "388", "BRONX", "( 40.5, -73.5)")


def test_repaired_rows_pass_cleaning_unchanged(spark, data_root):
    repaired = jobs.repaired_complaints(spark, os.path.join(data_root, "odd"))
    rows = repaired.drop("repaired")
    assert rows.count() > 0 and clean.clean_complaints(rows).exceptAll(rows).count() == rows.exceptAll(clean.clean_complaints(rows)).count() == 0
    assert {c for r in repaired.select("repaired").distinct().collect() for c in r.repaired} <= set(GATE_COLUMNS)


def test_csv_files_change_no_figure(spark, data_root):
    folder = os.path.join(data_root, "odd")
    found = jobs.exploration_reports(spark, folder)
    direct = explore.figures({name: getattr(jobs, name)(spark, folder) for name in (
        "holiday_counts_user_calendar", "rate_per_100k", "single_month_by_year", "employment_series")})
    assert sorted(map(str, found.collect())) == sorted(map(str, direct.collect()))


def test_odd_cells_survive_csv(spark, scratch):
    odd = ['a,b', 'say "so"', '"', 'back\\slash\\', '\\"', 'two\nlines', 'two\r\nlines', 'one\rreturn', ' edges ', "'", '#', '""', ',\n"']
    df = spark.createDataFrame([row(ofns_desc=text, pd_desc=text[::-1]) for text in odd], RAW_SCHEMA)
    sinks.write_cleaned(df, scratch + "/cells")
    read = tables.read_columns(spark, scratch + "/cells", ["ofns_desc", "pd_desc"])
    assert {tuple(r) for r in read.collect()} == {(text, text[::-1]) for text in odd}


def test_empty_tables(spark):
    raw = spark.createDataFrame([], RAW_SCHEMA)
    typed = clean.typed_complaints(clean.clean_complaints(raw))
    assert trends.offense_trends(typed).count() == trends.holiday_effect(typed, explore.holiday_calendar(spark)).count() == 0
    assert places.place_concentration(typed).count() == repair.repaired_complaints(clean.rejected_complaints(raw), repair.evidence_counts(raw)).count() == 0

"""Reports on places, times, spellings and contradictions, with figures worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime
import os
import random

from blotter.operators import clean
from blotter.plans import jobs, places, spellings, timing
from blotter.schema import RAW_SCHEMA
from tests.rows import row

CITY = "boro_nm string, addr_pct_cd int, ofns_desc string, cmplnt_fr_dt date, cmplnt_fr_tm string, cmplnt_to_dt date, cmplnt_to_tm string, x_coord_cd int, y_coord_cd int"


def _day(n: int) -> datetime.date:
    return datetime.date(2012, 1, 2) + datetime.timedelta(n)  # a Monday


def _rows(spark, rows):
    names = [c.split()[0] for c in CITY.split(", ")]
    normal = dict(boro_nm="QUEENS", addr_pct_cd=110, ofns_desc="ROBBERY", cmplnt_fr_dt=_day(0), cmplnt_fr_tm="10:00:00", x_coord_cd=0, y_coord_cd=0)
    return spark.createDataFrame([tuple((normal | r).get(n) for n in names) for r in rows], CITY)


def test_near_repeats_count_each_complaint_once(spark):
    rows = [dict(x_coord_cd=x, y_coord_cd=y, cmplnt_fr_dt=d) for x, y, d in [
        (0, 0, _day(0)), (0, 0, _day(0)),               # copies: both are followed, not by each other
        (600, -800, _day(14)),                          # exactly 1,000 feet away, on the last day that is soon
        (601, -800, _day(15)),                          # too far from the first two, but near the third
        (-5_000, 0, _day(0)), (-5_000, 0, _day(28)), (-5_000, 1_000, _day(42)), (-5_000, 0, _day(71)), (None, 0, _day(1)), (0, 0, None)]]
    rows += [dict(ofns_desc="ARSON", cmplnt_fr_dt=_day(3))]
    found = {tuple(r) for r in places.near_repeats(_rows(spark, rows)).collect()}
    assert found == {("ROBBERY", 8, 4, 1), ("ARSON", 1, 0, 0)}


def test_surroundings_lie_in_two_strips(spark):
    found = spark.range(-25, 25).select("id", places._around("id", 5).alias("strips")).collect()
    assert all(len(r.strips) == 2 and {(r.id + d) // 10 for d in range(-5, 6)} <= set(r.strips) for r in found)


def test_near_repeats_equal_the_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    spots = [(rng.choice("AB"), rng.randrange(-4_000, 4_000), rng.randrange(-4_000, 4_000), rng.randrange(150)) for _ in range(400)]
    followed = lambda s, first, last: any(
        s[0] == t[0] and first <= t[3] - s[3] <= last and (s[1] - t[1]) ** 2 + (s[2] - t[2]) ** 2 <= 1_000_000 for t in spots)
    expected = {(o, sum(s[0] == o for s in spots), *(sum(s[0] == o and followed(s, *span) for s in spots) for span in ((1, 14), (15, 28)))) for o in "AB"}
    rows = [dict(ofns_desc=o, x_coord_cd=x, y_coord_cd=y, cmplnt_fr_dt=_day(d)) for o, x, y, d in spots]
    assert {tuple(r) for r in places.near_repeats(_rows(spark, rows)).collect()} == expected


def test_labels_are_counted_before_their_names_are_compared(spark, monkeypatch):
    compared, plain = spark.sparkContext.accumulator(0), spellings.spelling_key
    monkeypatch.setattr(spellings, "spelling_key", lambda label: (compared.add(1), plain(label))[1])
    labels = spark.range(600).selectExpr("if(id % 3 = 0, 'ROBBERY', 'Robbery') AS ofns_desc")
    found = {tuple(r) for r in spellings.standard_labels(labels, ["ofns_desc"]).collect()}
    assert found == {("ofns_desc", "ROBBERY", 200, "Robbery"), ("ofns_desc", "Robbery", 400, "Robbery")}
    assert 0 < compared.value < 50


def test_squares_that_do_not_differ_have_no_score(spark):
    rows = [dict(x_coord_cd=x) for x in (0, 999, 1_000, 1_500, -1, -1_000, 9_000, 9_001)]
    found = places.significant_hotspots(_rows(spark, rows))
    assert {tuple(r) for r in found.collect()} == {(k, 0, 2, None) for k in (-1, 0, 1, 9)}
    # Counts 4, 1, 1 in squares of which the first two touch: mean 2, deviation 2 ** 0.5.
    found = places.significant_hotspots(_rows(spark, [dict(x_coord_cd=x) for x in (1, 2, 3, 4, 1_001, 5_001)]))
    assert {r.cell_x: r.z for r in found.collect()} == {0: 0.7071, 1: 0.7071, 5: -0.7071}


def test_incident_hours_spread_each_complaint(spark):
    rows = _rows(spark, [
        dict(cmplnt_fr_tm="10:30:00", cmplnt_to_dt=_day(0), cmplnt_to_tm="12:00:00"),     # a third and two thirds
        dict(cmplnt_fr_tm="59:07", cmplnt_to_dt=_day(0), cmplnt_to_tm="00:59:07"),        # no time at all
        dict(cmplnt_fr_dt=_day(6), cmplnt_fr_tm="23:00:00", cmplnt_to_dt=_day(7), cmplnt_to_tm="1:00:00"),  # over the end of the week
        dict(boro_nm="BRONX", cmplnt_fr_dt=_day(1), cmplnt_fr_tm="0", cmplnt_to_dt=_day(15), cmplnt_to_tm="0"),  # two whole weeks
        dict(cmplnt_to_dt=_day(3), cmplnt_to_tm="24:00:00"), dict(cmplnt_fr_dt=None)])
    found = {(r.scope, r.weekday, r.hour): r.weight for r in timing.incident_hours(rows).collect()}
    queens = {k[1:]: round(v, 9) for k, v in found.items() if k[0] == "QUEENS"}
    assert queens == {(0, 10): round(1 + 1 / 3, 9), (0, 11): round(2 / 3, 9), (0, 0): 1.5, (6, 23): 0.5}
    assert len(found) == 4 + 2 * 168 and all(abs(v - 1 / 168) < 1e-12 for k, v in found.items() if k[0] == "BRONX")
    assert abs(sum(v for k, v in found.items() if k[0] == "ALL") - 5) < 1e-9


def test_a_count_at_the_limit_is_no_surge(spark):
    # 28 days with a mean of 1 and a deviation of 1: the limit is 4.
    before = [2 * (n % 2) for n in range(28)]
    for n, surges in ((4, []), (5, [(110, _day(28), 5, 1.0, 1.0)])):
        rows = [dict(cmplnt_fr_dt=_day(i)) for i, k in enumerate([*before, n]) for _ in range(k)] + [dict(cmplnt_fr_dt=_day(0), addr_pct_cd=5)]
        assert [tuple(r) for r in timing.precinct_surges(_rows(spark, rows)).collect()] == surges


def test_forecasts_learn_from_earlier_years_alone(spark, data_root):
    typed = jobs.typed(spark, os.path.join(data_root, "sf0.01"))
    rows = timing.precinct_forecast(typed).collect()
    latest = max(r.month.year for r in rows)
    assert sum((r.forecast - r.n) ** 2 for r in rows) <= sum((r.n_year_before - r.n) ** 2 for r in rows)
    changed = typed.filter(f"year(cmplnt_fr_dt) < {latest} or hash(cmplnt_num) % 3 = 0")
    forecasts = {(r.addr_pct_cd, r.month): r.forecast for r in rows}
    again = timing.precinct_forecast(changed).collect()
    assert again and all(abs(forecasts[r.addr_pct_cd, r.month] - r.forecast) < 1e-9 for r in again)
    new = timing.precinct_forecast(_rows(spark, [{}, {}])).collect()  # nothing to learn from
    assert [tuple(r) for r in new] == [(110, datetime.date(2012, 1, 1), 2, 0, 0.0)]


def test_the_29th_of_february_is_compared_with_the_28th(spark):
    dates = [datetime.date(2016, 2, 29), datetime.date(2015, 2, 28), datetime.date(2015, 2, 22), datetime.date(2015, 3, 1)]
    found = timing.precinct_period_comparison(_rows(spark, [dict(cmplnt_fr_dt=d) for d in dates]))
    assert {r.period: (r.n_now, r.n_before, r.change_pct) for r in found.collect()} == {
        "week": (1, 1, 0.0), "four_weeks": (1, 2, -50.0), "year_to_date": (1, 2, -50.0)}


def test_spellings(spark, scratch):
    assert {spellings.spelling_key(t) for t in ("Willow Park", "WILLOW PARK\xa0", " willow--park", "Wíllow’s'\tPark".replace("s", ""))} == {"WILLOW PARK"}
    raw = [row(parks_nm=p) for p in ["Willow Park"] * 2 + ["WILLOW PARK "] * 2 + ["WILLOW  PARK", "--", "-", ""]]
    typed = clean.typed_complaints(clean.clean_complaints(spark.createDataFrame(raw, RAW_SCHEMA)))
    labels = spellings.write_standard_labels(typed, scratch)
    assert {(r.label, r.n, r.standard) for r in labels.filter("column_name = 'parks_nm'").collect()} == {
        ("Willow Park", 2, "WILLOW PARK "), ("WILLOW PARK ", 2, "WILLOW PARK "), ("WILLOW  PARK", 1, "WILLOW PARK "), ("--", 1, "--"), ("-", 1, "-")}
    written = spark.read.parquet(f"{scratch}/complaints")
    assert written.columns == typed.columns and sorted(str(r.parks_nm) for r in written.collect()) == ["-", "--", "None"] + ["WILLOW PARK "] * 5


def test_new_reports_take_empty_tables(spark):
    empty = clean.typed_complaints(clean.clean_complaints(spark.createDataFrame([], RAW_SCHEMA)))
    for report in (places.near_repeats, places.significant_hotspots, timing.incident_hours, timing.precinct_surges, timing.precinct_forecast,
                   timing.precinct_period_comparison, spellings.standard_labels):
        assert report(empty).count() == 0, report.__name__

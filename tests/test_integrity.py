"""Integrity reports checked against a brute-force count on rows the tests build."""

from __future__ import annotations

import datetime
from collections import Counter, defaultdict

from blotter import schema
from blotter.operators import clean
from blotter.plans import integrity
from tests.rows import odd_rows, row


def test_duplicate_complaints_brute_force(spark):
    rows = odd_rows() + [row(cmplnt_num="100000002", rpt_dt="07/05/2012"),
                         row(cmplnt_num="100000002", rpt_dt="1/2/2013"),
                         row(cmplnt_num=""), row(cmplnt_num="")]
    cleaned = clean.clean_complaints(spark.createDataFrame(rows, schema.RAW_SCHEMA))
    kept = [tuple(r) for r in cleaned.collect()]
    by_number = defaultdict(list)
    for r in kept:
        if r[0]:
            by_number[r[0]].append(r)

    def day(text):
        m, d, y = (int(x) for x in text.split("/"))
        return datetime.date(y, m, d)

    expected = {
        num: (len(rs), len(set(rs)), min(day(r[5]) for r in rs), max(day(r[5]) for r in rs))
        for num, rs in by_number.items() if len(rs) > 1
    }
    got = {r.cmplnt_num: (r.n_rows, r.n_distinct_rows, r.first_rpt_dt, r.last_rpt_dt)
           for r in integrity.duplicate_complaints(cleaned).collect()}
    assert got == expected
    assert got["100000001"][:2] == (2, 1)
    assert got["100000002"][:2] == (3, 3)


def test_precinct_borough_mismatch_brute_force(spark):
    rows = [row(addr_pct_cd="75", boro_nm="BROOKLYN")] * 3 + [
        row(addr_pct_cd="075", boro_nm="QUEENS"),
        row(addr_pct_cd="22", boro_nm="MANHATTAN"),
        row(addr_pct_cd="40", boro_nm="BRONX"), row(addr_pct_cd="40", boro_nm="MANHATTAN")]
    typed = clean.typed_complaints(clean.clean_complaints(
        spark.createDataFrame(rows, schema.RAW_SCHEMA)))
    pairs = Counter((r.addr_pct_cd, r.boro_nm) for r in typed.collect())
    per_precinct = Counter()
    boroughs = defaultdict(set)
    for (p, b), n in pairs.items():
        per_precinct[p] += n
        boroughs[p].add(b)
    got = {(r.addr_pct_cd, r.boro_nm): (r.n, r.n_precinct, r.share, r.is_main)
           for r in integrity.precinct_borough_mismatch(typed).collect()}
    expected = {}
    for (p, b), n in pairs.items():
        if len(boroughs[p]) > 1:
            main = sorted(((-m, bb) for (pp, bb), m in pairs.items() if pp == p))[0][1]
            expected[(p, b)] = (n, per_precinct[p], n / per_precinct[p], b == main)
    assert got == expected
    assert set(got) == {(75, "BROOKLYN"), (75, "QUEENS"), (40, "BRONX"), (40, "MANHATTAN")}


def test_latest_complaints_brute_force(spark):
    rows = odd_rows() + [row(cmplnt_num="100000002", rpt_dt="07/05/2012"),
                         row(cmplnt_num="100000002", rpt_dt="1/2/2013"),
                         row(cmplnt_num="100000002", rpt_dt="xx", juris_desc="LATE"),
                         row(cmplnt_num="")]
    cleaned = clean.clean_complaints(spark.createDataFrame(rows, schema.RAW_SCHEMA))
    kept = [tuple(r) for r in cleaned.collect()]

    def day(text):
        try:
            m, d, y = (int(x) for x in text.split("/"))
            return datetime.date(y, m, d)
        except ValueError:
            return None

    def rank(r):
        reported = day(r[5])
        return (reported is not None, reported or datetime.date.min,
                tuple((v is not None, v or "") for v in r))

    best = {}
    for r in kept:
        if r[0] and (r[0] not in best or rank(r) > rank(best[r[0]])):
            best[r[0]] = r
    expected = sorted(list(best.values()) + [r for r in kept if not r[0]], key=str)
    got = sorted(map(tuple, integrity.latest_complaints(cleaned).collect()), key=str)
    assert got == expected
    assert [r for r in got if r[0] == "100000002"][0][5] == "1/2/2013"


def test_report_delay_buckets_brute_force(spark):
    from blotter.plans import explore

    rows = [row(cmplnt_num=str(100000100 + i), cmplnt_fr_dt=start, rpt_dt=reported, boro_nm=boro)
            for i, (start, reported, boro) in enumerate([
                ("07/04/2012", "07/04/2012", "QUEENS"),
                ("07/04/2012", "07/11/2012", "QUEENS"),
                ("07/04/2012", "07/12/2012", "BRONX"),
                ("07/04/2012", "08/03/2012", "BRONX"),
                ("07/04/2012", "07/04/2013", "BRONX"),     # 365 days (2013 is no leap year)
                ("07/04/2012", "07/05/2013", "BRONX"),
                ("07/04/2012", "07/01/2012", "QUEENS"),    # reported before it started
                ("02/31/2012", "03/01/2012", "QUEENS"),    # no such start date
                ("07/04/2012", "2012-07-05", "QUEENS"),    # unreadable report date
            ])]
    typed = clean.typed_complaints(clean.clean_complaints(
        spark.createDataFrame(rows, schema.RAW_SCHEMA)))
    got = {(r.scope, r.delay): r.n for r in explore.report_delay_counts(typed).collect()}
    per_row = ["same day", "1-7 days", "8-30 days", "8-30 days", "31-365 days", "over a year",
               "report before start", "unknown", "unknown"]
    boros = ["QUEENS", "QUEENS", "BRONX", "BRONX", "BRONX", "BRONX", "QUEENS", "QUEENS", "QUEENS"]
    expected = Counter(zip(boros, per_row)) + Counter(("ALL", d) for d in per_row)
    assert got == dict(expected)

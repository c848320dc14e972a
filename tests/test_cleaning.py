"""Cleaning, typing and the rejected-row and funnel reports on rows the tests build."""

from __future__ import annotations

import datetime

from blotter import schema
from blotter.operators import clean, quality
from tests.rows import header, odd_rows, row


def raw_df(spark, rows):
    return spark.createDataFrame(rows, schema.RAW_SCHEMA)


def test_clean_keeps_valid_rows_and_fills_blanks(spark):
    out = clean.clean_complaints(raw_df(spark, odd_rows())).collect()
    nums = sorted((r.cmplnt_num for r in out), key=str)
    assert nums == sorted(["100000001", "100000001", "100000002", "100000004", "100000005",
                           "100000007", "100000009", "100000010", "", "100000013"], key=str)
    for r in out:
        for c in ("cmplnt_to_dt", "cmplnt_to_tm", "loc_of_occur_desc", "prem_typ_desc",
                  "parks_nm", "hadevelopt"):
            assert r[c] not in (None, "")
    first = [r for r in out if r.cmplnt_num == "100000001"][0]
    assert first.cmplnt_to_dt == "01/01/1900" and first.cmplnt_to_tm == "00:00:00"
    assert first.parks_nm == "NA" and first.pd_desc == "ROBBERY,OPEN AREA"
    blank_id = [r for r in out if r.cmplnt_num == ""][0]
    assert blank_id.cmplnt_to_dt == "07/05/2012"
    spaced = [r for r in out if r.cmplnt_num == "100000005"][0]
    assert spaced.ofns_desc == " ROBBERY"


def test_clean_is_idempotent(spark):
    once = clean.clean_complaints(raw_df(spark, odd_rows()))
    twice = clean.clean_complaints(once)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_header_rows_removed_everywhere(spark):
    rows = [header(), row(), header(), header()]
    assert clean.drop_header_rows(raw_df(spark, rows)).count() == 1
    report = quality.quality_report(raw_df(spark, rows))
    assert report.count() == 24


def test_non_header_row_with_header_text_in_one_cell_is_kept(spark):
    odd = row(latitude="Latitude")
    report = quality.quality_report(raw_df(spark, [odd])).filter("column_name = 'latitude'")
    assert [(r.value, r.status) for r in report.collect()] == [("Latitude", "INVALID")]


def test_typed_view(spark):
    typed = clean.typed_complaints(clean.clean_complaints(raw_df(spark, odd_rows())))
    assert typed.schema == schema.TYPED_SCHEMA or [f.dataType for f in typed.schema] == [
        f.dataType for f in schema.TYPED_SCHEMA]
    by_num = {r.cmplnt_num: r for r in typed.collect()}
    assert by_num["100000001"].cmplnt_fr_dt == datetime.date(2012, 7, 4)
    assert by_num["100000001"].cmplnt_to_dt is None          # the filler end date
    assert by_num["100000001"].parks_nm is None              # the 'NA' filler
    assert by_num["100000004"].cmplnt_fr_dt is None          # no such day
    assert by_num["100000005"].cmplnt_fr_dt == datetime.date(2010, 1, 5)
    assert by_num["100000007"].addr_pct_cd == 75
    assert by_num["100000009"].x_coord_cd is None and by_num["100000009"].latitude is None
    assert by_num["100000010"].ky_cd is None
    assert by_num[""].cmplnt_to_dt == datetime.date(2012, 7, 5)
    assert by_num["100000001"].latitude == 40.74 and by_num["100000001"].longitude == -73.87


def test_rejected_and_funnel_add_up(spark):
    raw = raw_df(spark, odd_rows())
    rejected = clean.rejected_complaints(raw).collect()
    kept = clean.clean_complaints(raw).count()
    non_header = clean.drop_header_rows(raw).count()
    assert len(rejected) + kept == non_header
    failed = {r.cmplnt_num: r.failed_columns for r in rejected}
    assert failed["100000003"] == ["boro_nm"]
    assert failed["100000006"] == ["cmplnt_fr_tm"]
    assert failed["100000008"] == ["lat_lon"]
    assert failed["100000012"] == ["lat_lon"]
    funnel = {r.column_name: (r.n_checked, r.n_failed) for r in clean.cleaning_funnel(raw).collect()}
    assert funnel["*"] == (non_header, len(rejected))
    assert funnel["boro_nm"] == (non_header, 1)
    summary = quality.quality_summary(raw).collect()
    for gate in ("cmplnt_fr_dt", "lat_lon", "boro_nm"):
        not_valid = sum(r.n for r in summary if r.column_name == gate and r.status != "VALID")
        assert funnel[gate][1] == not_valid


def test_quality_summary_adds_up_per_column(spark):
    raw = raw_df(spark, odd_rows())
    non_header = clean.drop_header_rows(raw).count()
    summary = quality.quality_summary(raw).collect()
    totals = {}
    for r in summary:
        totals[r.column_name] = totals.get(r.column_name, 0) + r.n
        assert r.n > 0
        assert (r.value_type is None) == (r.status != "VALID")
    assert totals == {c: non_header for c in schema.COLUMNS}
    coords = {(r.status, r.n) for r in summary if r.column_name == "x_coord_cd"}
    assert ("INVALID", 2) in coords          # a blank and a null coordinate are INVALID


def test_type_tags_come_from_the_schema(spark):
    from blotter.functions.types import tag_value_type

    df = spark.createDataFrame([(1, 2, 1.5, "75", None)],
                               "i int, l long, d double, s string, n string")
    for col, tag in (("i", "INT"), ("l", "LONG"), ("d", "FLOAT"), ("s", "STRING"), ("n", None)):
        assert tag_value_type(df, col).first()[f"{col}_type"] == tag


def test_normalize_dates(spark):
    from pyspark.sql import functions as F

    from blotter.functions.parse import normalize_dates

    df = spark.createDataFrame([("1/5/2010",), ("02/31/2010",), ("2010-01-05",), (None,)], "d string")
    assert [r.n for r in df.select(normalize_dates(F.col("d")).alias("n")).collect()] == [
        "01/05/2010", None, None, None]


def test_group_count_and_distinct(spark):
    from blotter.operators.aggregate import distinct_rows, with_group_count

    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3), (None, 3)], "k string, v int")
    counted = sorted(map(tuple, with_group_count(df, ["k"]).collect()), key=str)
    assert counted == sorted([("a", 1, 2), ("a", 1, 2), ("b", 2, 1), (None, 3, 2), (None, 3, 2)],
                             key=str)
    assert distinct_rows(df).count() == 3


def test_rejections_by_gates_brute_force(spark):
    from collections import Counter

    raw = raw_df(spark, odd_rows())
    rejected = [tuple(r.failed_columns) for r in clean.rejected_complaints(raw).collect()]
    expected = Counter(rejected)
    got = {tuple(r.failed_columns): (r.n, r.share)
           for r in clean.rejections_by_gates(raw).collect()}
    assert {k: v[0] for k, v in got.items()} == dict(expected)
    assert abs(sum(v[1] for v in got.values()) - 1.0) < 1e-12

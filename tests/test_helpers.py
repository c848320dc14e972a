"""Helper operators on small tables the tests build, odd values included."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from blotter.functions import calendar, labels
from blotter.operators import filters, joins, rank


def test_sort_by_key_puts_nulls_last(spark):
    df = spark.createDataFrame([(10, 1), (None, 5), (2, 3), (1, 9)], "k int, n long")
    assert [r.k for r in rank.sort_by_key(df, ["k"]).collect()] == [1, 2, 10, None]


def test_global_top_k(spark):
    df = spark.createDataFrame([("a", 3), ("b", 5), ("c", 5), (None, 5), ("d", 1)],
                               "k string, n long")
    assert [r.k for r in rank.top_k_global(df, ["k"], 3).collect()] == ["b", "c", None]
    assert [r.k for r in rank.top_k_global(df, ["k"], 2, descending=False).collect()] == ["d", "a"]


def test_month_number_and_names(spark):
    df = spark.createDataFrame([("Jan",), ("Dec",), ("Sept",), ("",), (None,)], "m string")
    assert [r.n for r in df.select(calendar.month_number("m").alias("n")).collect()] == [
        1, 12, None, None, None]
    d = spark.createDataFrame([(datetime.date(2016, 2, 29),)], "d date")
    row = calendar.with_calendar(d, "d").first()
    assert (row.year, row.month, row.month_name, row.day, row.weekday, row.weekday_name) == (
        2016, 2, "Feb", 29, 0, "Mon")


def test_label_clean_up(spark):
    df = spark.createDataFrame([(" NEGLIGENCE,OTHER ",), ("TOOLS (OTHER)",), ("RANGER'S",)], "s string")
    out = df.select(labels.replace_commas("s", "").alias("a"), labels.strip_label("s").alias("b"),
                    labels.plain_label("s").alias("c")).collect()
    assert [tuple(r) for r in out] == [
        (" NEGLIGENCEOTHER ", "NEGLIGENCE,OTHER", "NEGLIGENCE OTHER"),
        ("TOOLS (OTHER)", "TOOLS OTHER", "TOOLS OTHER"),
        ("RANGER'S", "RANGERS", "RANGERS")]
    nums = spark.createDataFrame([("(3610.5)",), (".",), ("n/a",)], "s string")
    assert [r.v for r in nums.select(labels.to_number("s").alias("v")).collect()] == [
        3610.5, None, None]


def test_time_ranges_compare_text(spark):
    df = spark.createDataFrame([("00:00:00",), ("11:59:58",), ("11:59:59",), ("12:00:00",),
                                ("23:59:59",), ("9:05:00",)], "t string")
    am = [r.t for r in filters.in_time_range(df, "00:00:00", "11:59:59", "t").collect()]
    assert am == ["00:00:00", "11:59:58"]
    halves = [r.h for r in df.select(filters.half_day("t").alias("h")).collect()]
    assert halves == ["AM", "AM", None, "PM", None, None]


def test_on_dates_semi_and_inner(spark):
    rows = spark.createDataFrame([(datetime.date(2010, 12, 25),), (datetime.date(2010, 12, 26),),
                                  (None,)], "cmplnt_fr_dt date")
    # A made-up calendar listing one date under two names.
    cal = spark.createDataFrame([("christmas", datetime.date(2010, 12, 25)),
                                 ("other", datetime.date(2010, 12, 25))], "holiday string, date date")
    assert joins.on_dates(rows, cal, keep_names=False).count() == 1
    assert sorted(r.holiday for r in joins.on_dates(rows, cal).collect()) == ["christmas", "other"]


def test_borough_and_missing_filters(spark):
    df = spark.createDataFrame([("BRONX", "NA"), ("BRONX", None), ("QUEENS", "X")],
                               "boro_nm string, parks_nm string")
    assert filters.in_borough(df, "BRONX").count() == 2
    assert [r.parks_nm for r in filters.drop_missing(df, "parks_nm").collect()] == ["X"]
    assert filters.in_watchlist(spark.createDataFrame(
        [(" ROBBERY",), ("ROBBERY ",), ("robbery",)], "ofns_desc string")).select(
        F.col("ofns_desc")).distinct().collect()[0].ofns_desc == "ROBBERY"


def test_offense_points_match_substring_or_exact(spark):
    from blotter import schema
    from blotter.operators import clean
    from tests.rows import row

    rows = [row(boro_nm="BRONX", ofns_desc="FELONY ASSAULT"),
            row(boro_nm="BRONX", ofns_desc="ASSAULT"),
            row(boro_nm="QUEENS", ofns_desc="PETIT LARCENY"),
            row(boro_nm="QUEENS", ofns_desc="ASSAULT"),          # assault is not mapped in Queens
            row(boro_nm="BRONX", ofns_desc="assault 3"),         # the match is case-sensitive
            row(boro_nm="BRONX", ofns_desc="ASSAULT", latitude="", longitude="")]
    typed = clean.typed_complaints(clean.clean_complaints(spark.createDataFrame(rows, schema.RAW_SCHEMA)))
    contains = sorted(r.scope for r in filters.offense_points(typed).collect())
    exact = sorted(r.scope for r in filters.offense_points(typed, match="exact").collect())
    assert contains == ["BRONX", "BRONX", "QUEENS"]
    assert exact == ["BRONX"]


def test_date_parser_agrees_with_the_calendar(spark):
    import random

    from blotter.functions.parse import parse_mdy_date

    rnd = random.Random(7)
    cells = []
    for _ in range(3000):
        m, d, y = rnd.randint(0, 13), rnd.randint(0, 32), rnd.choice([1999, 2000, 2011, 2012, 2016])
        cells.append(rnd.choice(["{m}/{d}/{y}", "{m:02d}/{d:02d}/{y}", "{m:02d}/{d}/{y}",
                                 "{m}/{d}/{y} ", "{m}-{d}-{y}", "{m:03d}/{d}/{y}"]).format(m=m, d=d, y=y))

    def expected(text):
        import re

        if not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text):
            return None
        m, d, y = (int(x) for x in text.split("/"))
        try:
            return datetime.date(y, m, d)
        except ValueError:
            return None

    df = spark.createDataFrame([(c,) for c in cells], "cell string")
    for r in df.select("cell", parse_mdy_date("cell").alias("d")).collect():
        assert r.d == expected(r.cell), r.cell


def test_integer_parser_agrees_with_python(spark):
    import random
    import re

    from blotter.functions.parse import parse_int

    rnd = random.Random(11)
    cells = ["".join(rnd.choice("0123456789+- \t.x") for _ in range(rnd.randint(1, 12)))
             for _ in range(4000)] + ["2147483647", "2147483648", "-2147483648", " +075 ", "0"]

    def expected(text):
        if not re.fullmatch(r"\s*[+-]?[0-9]+\s*", text):
            return None
        v = int(text)
        return v if -2**31 <= v < 2**31 else None

    df = spark.createDataFrame([(c,) for c in cells], "cell string")
    for r in df.select("cell", parse_int("cell").alias("v")).collect():
        assert r.v == expected(r.cell), repr(r.cell)


def test_observed_pivot_refuses_unbounded_columns(spark):
    import pytest

    from blotter.operators import reshape

    df = spark.createDataFrame([("a", "x", 1), ("a", "y", 2), ("b", "z", 3), ("b", None, 4)],
                               "k string, label string, n long")
    wide = reshape.pivot_observed(df, ["k"], "label")
    assert wide.columns == ["k", "x", "y", "z", "null"]
    assert {r.k: (r.x, r.y, r.z, r["null"]) for r in wide.collect()} == {
        "a": (1, 2, None, None), "b": (None, None, 3, 4)}
    with pytest.raises(ValueError):
        reshape.pivot_observed(df, ["k"], "label", max_values=3)


def test_scoped_count_keeps_null_borough_apart_from_all(spark):
    from blotter.operators.aggregate import count_by_scope

    df = spark.createDataFrame([("BRONX", 1), (None, 1), (None, 2), ("BRONX", None)],
                               "boro_nm string, k int")
    got = sorted(((r.scope, r.k, r.n) for r in count_by_scope(df, ["k"]).collect()), key=str)
    assert got == sorted([("ALL", 1, 2), ("ALL", 2, 1), ("ALL", None, 1), ("BRONX", 1, 1),
                          ("BRONX", None, 1), (None, 1, 1), (None, 2, 1)], key=str)


def test_decimal_values_equal_python_float(spark):
    import random
    import re

    from blotter.functions.parse import DECIMAL_TEXT, parse_decimal

    rnd = random.Random(13)
    cells = [f"{rnd.choice(['', '+', '-', ' '])}{rnd.uniform(-100, 100):.{rnd.randint(0, 9)}f}"
             f"{rnd.choice(['', 'e1', 'E-2', 'e+0'])}{rnd.choice(['', ' '])}" for _ in range(3000)]
    cells += ["4.05e1", ".5", "5.", "1e308", "1e309", "-0.0"]
    df = spark.createDataFrame([(c,) for c in cells], "cell string")
    for r in df.select("cell", parse_decimal("cell").alias("v")).collect():
        want = float(r.cell) if re.match(DECIMAL_TEXT, r.cell) else None
        assert r.v == want, repr(r.cell)

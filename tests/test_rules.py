"""Boundary cases of every per-cell rule, judged through Spark."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from blotter.functions import rules as R

# (rule, valid cells, invalid cells, verdict of a blank cell)
CASES = [
    (R.COMPLAINT_ID, ["10", "123456789", "12abc"], ["7", "012", "x12", " 12"], "NULL"),
    (R.DATE, ["01/01/2006", "12/31/2016", "1/5/2010", "02/31/2010"],
     ["12/31/2005", "01/01/2017", "13/01/2010", "01/32/2010", "2010-01-05", " 1/5/2010",
      "001/05/2010", "1/5/10"], "NULL"),
    (R.TIME, ["00:00:00", "23:59:59", "9:05:00", "59:07", "5"],
     ["24:00:00", "12:60:00", "60", "noon", " 9:05:00"], "NULL"),
    (R.CODE, ["100", "999"], ["099", "99", "1000", "x341", " 341"], "NULL"),
    (R.DESCRIPTION, ["ROBBERY", "NA", " ", "x" * 5000], [], "NULL"),
    (R.ATTEMPT_STATUS, ["COMPLETED", "ATTEMPTED"], ["completed", " COMPLETED"], "NULL"),
    (R.LAW_CATEGORY, ["FELONY", "MISDEMEANOR", "VIOLATION"], ["INFRACTION", "felony"], "NULL"),
    (R.BOROUGH, ["BRONX", "STATEN ISLAND"], ["Bronx", "STATEN", " QUEENS"], "NULL"),
    (R.PRECINCT, ["1", "123", "075", "+75", " 75 ", "\t75"],
     ["0", "124", "75.0", "x", "7 5", "99999999999"], "NULL"),
    (R.OCCURRENCE_LOCATION, ["INSIDE", "OPPOSITE OF"], ["NA", "FRONT", "inside"], "NULL"),
    (R.X_COORD, ["909901", "1067599", " 1000000 "],
     ["909900", "1067600", "1,000,000", "1000000.0"], "INVALID"),
    (R.Y_COORD, ["117501", "274999"], ["117500", "275000", "150000.0"], "INVALID"),
    (R.LATITUDE, ["40.0001", "4.05e1", " 40.5 ", "40.50", "+40.5", ".405e2"],
     ["40", "40.", "41", "nan", "NaN", "inf", "40.5d", "40.5f", "4O.5"], "INVALID"),
    (R.LONGITUDE, ["-73.9", "-74.999"], ["-73", "-75", "73.9", "nan"], "INVALID"),
    (R.LAT_LON, ["(40.7, -73.9)", "40.7,-73.9", "((40.7, -73.9", "( 40.7 , -73.9 )",
                 "40.7)(,-73.9"],
     ["(-73.9, 40.7)", "(40.7)", "(40.7, -73.9, 0)", "(40.7, )", "(, -73.9)",
      "(40.7; -73.9)", "(40.7d, -73.9)", "(nan, -73.9)"], "INVALID"),
]


@pytest.mark.parametrize("rule,valid,invalid,blank", CASES, ids=[c[0].name + str(i)
                                                                 for i, c in enumerate(CASES)])
def test_rule_verdicts(spark, rule, valid, invalid, blank):
    cells = [(v, "VALID") for v in valid] + [(v, "INVALID") for v in invalid] + [
        ("", blank), (None, blank)]
    df = spark.createDataFrame(cells, "cell string, expected string")
    got = df.select(
        "cell", "expected", rule.status("cell").alias("status"),
        rule.value_type("cell").alias("value_type"), rule.passes("cell").alias("passes"),
    ).collect()
    for row in got:
        assert row.status == row.expected, (rule.name, row.cell, row.status)
        assert row.passes == (row.expected == "VALID")
        assert row.value_type == (rule.tag if row.expected == "VALID" else None)


def test_every_column_has_a_rule():
    from blotter import schema

    assert set(R.COLUMN_RULES) == set(schema.COLUMNS)
    judged = [c for cols in R.RULE_COLUMNS.values() for c in cols]
    assert sorted(judged) == sorted(schema.COLUMNS)
    assert all(R.COLUMN_RULES[c].name == name for name, cols in R.RULE_COLUMNS.items()
               for c in cols)


def test_date_years_are_parameters(spark):
    rule = R.date_rule(2010, 2011)
    df = spark.createDataFrame([("1/1/2009",), ("1/1/2010",), ("12/31/2011",), ("1/1/2012",)],
                               "cell string")
    assert [r.s for r in df.select(rule.status("cell").alias("s")).collect()] == [
        "INVALID", "VALID", "VALID", "INVALID"]


def test_custom_rule_plugs_in(spark):
    rule = R.Rule("even_length", "STRING", lambda c: F.length(c) % 2 == 0)
    df = spark.createDataFrame([("ab",), ("abc",), ("",)], "cell string")
    assert [r.s for r in df.select(rule.status("cell").alias("s")).collect()] == [
        "VALID", "INVALID", "NULL"]


def _random_cells(alphabet: str, max_len: int, n: int, seed: int) -> list[str]:
    import random

    rnd = random.Random(seed)
    return ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, max_len)))
            for _ in range(n)]


def test_cheap_tests_equal_their_patterns(spark):
    """Each rule's cheap form agrees with the plain pattern it stands for, on random text."""
    import re

    from blotter.functions.parse import DECIMAL_TEXT, parse_decimal

    cells = (_random_cells("0123456789.eE+- \t", 7, 4000, 1)
             + _random_cells("0123456789 +-.a", 4, 3000, 2)
             + ["1.e5", "+.5", "5.", ".", "e5", "1e", "--1", "1e+", " 4.05e1 ", "0x1p3", "1d"])
    df = spark.createDataFrame([(c,) for c in cells], "cell string")
    got = df.select(
        "cell",
        parse_decimal("cell").isNotNull().alias("decimal"),
        R.COMPLAINT_ID.passes("cell").alias("id"),
        R.CODE.passes("cell").alias("code"),
    ).collect()
    for r in got:
        assert r.decimal == bool(re.match(DECIMAL_TEXT, r.cell)), r.cell
        assert r.id == bool(re.match(r"^[1-9][0-9]", r.cell)), r.cell
        assert r.code == bool(re.fullmatch(r"[1-9][0-9]{2}", r.cell)), r.cell


def test_lat_lon_cheap_form_equals_split_definition(spark):
    """The pair rule equals: drop parentheses, split at commas, two valid parts."""
    import re

    from blotter.functions.parse import DECIMAL_TEXT

    import random

    rnd = random.Random(4)
    near = [f"{rnd.choice(['(', '', '((', ' ('])}{rnd.choice(['', '+'])}{rnd.uniform(39.5, 41.5):.{rnd.randint(0, 4)}f}"
            f"{rnd.choice([',', ', ', ' ,'])}{rnd.uniform(-75.5, -72.5):.{rnd.randint(0, 4)}f}"
            f"{rnd.choice([')', '', ' )', ')('])}" for _ in range(3000)]
    cells = _random_cells("0123456789.-,() e", 14, 4000, 3) + near + [
        "(40.7, -73.9)", "40.5,-74", "(40.7,,-73.9)", "40.5,-74,", "(40, -74)", "(41.0, -74)"]

    def expected(cell: str) -> bool:
        parts = cell.replace("(", "").replace(")", "").split(",")
        if len(parts) != 2 or not all(re.match(DECIMAL_TEXT, p) for p in parts):
            return False
        lat, lon = float(parts[0]), float(parts[1])
        return 40 < lat < 41 and -75 < lon < -73

    df = spark.createDataFrame([(c,) for c in cells], "cell string")
    for r in df.select("cell", R.LAT_LON.passes("cell").alias("ok")).collect():
        assert r.ok == expected(r.cell), r.cell


def test_a_line_break_after_a_date_or_time_is_invalid(spark):
    cells = spark.createDataFrame([("01/05/2010\n", "12:00:00\n"), ("01/05/2010\r\n", "12:00:00\r\n")], "d string, t string")
    found = cells.select(R.COLUMN_RULES["cmplnt_fr_dt"].status("d"), R.COLUMN_RULES["cmplnt_fr_tm"].status("t")).collect()
    assert {v for row in found for v in row} == {R.INVALID}

"""The reports restated as DuckDB SQL, used by the tests as an independent check.

Each statement reads the tables as views named after them
(``complaints_raw``, ``census_estimates``, ``employment_raw``,
``holiday_dates_raw``) and states the report's result directly: the city-wide
scope is a ``UNION ALL`` copy of the rows rather than grouping sets, the
holiday rules use day arithmetic rather than ``next_day``, and so on, so a
slip in one formulation does not hide in the other.
"""

from __future__ import annotations

from blotter import profile, schema

INT_TEXT = r"^\s*([+-]?[0-9]+)\s*$"
DECIMAL_TEXT = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _list(values) -> str:
    return ", ".join(_q(v) for v in values)


def _int(c: str) -> str:
    return f"TRY_CAST(regexp_extract({c}, {_q(INT_TEXT)}, 1) AS INTEGER)"


def _dec(c: str) -> str:
    return f"TRY_CAST(regexp_extract({c}, {_q(DECIMAL_TEXT)}, 1) AS DOUBLE)"


def _lat(c: str) -> str:
    return f"({_dec(c)} > 40 AND {_dec(c)} < 41)"


def _lon(c: str) -> str:
    return f"({_dec(c)} > -75 AND {_dec(c)} < -73)"


def _mdy(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN TRY_STRPTIME({c}, '%m/%d/%Y')::DATE END")


_PARTS = "string_split(replace(replace({c}, '(', ''), ')', ''), ',')"

# Test of a non-blank cell under each rule, and the verdict of a blank cell.
_TESTS = {
    "validate_complaint_id": ("regexp_matches({c}, '^[1-9][0-9]')", "STRING", "NULL"),
    "validate_dates": ("regexp_full_match({c}, "
                       "'(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])/20(0[6-9]|1[0-6])')",
                       "DATE", "NULL"),
    "validate_times": ("regexp_full_match({c}, '((([01]?[0-9]|2[0-3]):)?[0-5]?[0-9]:)?[0-5]?[0-9]')",
                       "TIME", "NULL"),
    "validate_codes": ("regexp_full_match({c}, '[1-9][0-9][0-9]')", "STRING", "NULL"),
    "validate_descriptions": ("TRUE", "STRING", "NULL"),
    "validate_attempt_status": ("{c} IN ('COMPLETED', 'ATTEMPTED')", "STRING", "NULL"),
    "validate_law_category": ("{c} IN ('FELONY', 'MISDEMEANOR', 'VIOLATION')", "STRING", "NULL"),
    "validate_borough": ("{c} IN (" + _list(profile.BOROUGHS) + ")", "STRING", "NULL"),
    "validate_precinct": ("(" + _int("{c}") + " BETWEEN 1 AND 123)", "INT", "NULL"),
    "validate_occurrence_location": ("{c} IN (" + _list(profile.OCCURRENCE_LOCATIONS) + ")",
                                     "STRING", "NULL"),
    "validate_x_coord": ("(" + _int("{c}") + " > 909900 AND " + _int("{c}") + " < 1067600)",
                         "COORDINATES", "INVALID"),
    "validate_y_coord": ("(" + _int("{c}") + " > 117500 AND " + _int("{c}") + " < 275000)",
                         "COORDINATES", "INVALID"),
    "validate_latitude": (_lat("{c}"), "COORDINATE", "INVALID"),
    "validate_longitude": (_lon("{c}"), "COORDINATE", "INVALID"),
    "validate_lat_lon": ("(len(" + _PARTS + ") = 2 AND " + _lat(_PARTS + "[1]") + " AND "
                         + _lon(_PARTS + "[2]") + ")", "STRING", "INVALID"),
}

_RULE_OF = {c: rule for rule, cols in {
    "validate_complaint_id": ("cmplnt_num",),
    "validate_dates": ("cmplnt_fr_dt", "cmplnt_to_dt", "rpt_dt"),
    "validate_times": ("cmplnt_fr_tm", "cmplnt_to_tm"),
    "validate_codes": ("ky_cd", "pd_cd"),
    "validate_descriptions": ("ofns_desc", "pd_desc", "juris_desc", "prem_typ_desc", "parks_nm",
                              "hadevelopt"),
    "validate_attempt_status": ("crm_atpt_cptd_cd",),
    "validate_law_category": ("law_cat_cd",),
    "validate_borough": ("boro_nm",),
    "validate_precinct": ("addr_pct_cd",),
    "validate_occurrence_location": ("loc_of_occur_desc",),
    "validate_x_coord": ("x_coord_cd",),
    "validate_y_coord": ("y_coord_cd",),
    "validate_latitude": ("latitude",),
    "validate_longitude": ("longitude",),
    "validate_lat_lon": ("lat_lon",),
}.items() for c in cols}


def _valid(c: str) -> str:
    test = _TESTS[_RULE_OF[c]][0].format(c=c)
    return f"({c} IS NOT NULL AND {c} <> '' AND coalesce({test}, FALSE))"


def _status(c: str) -> str:
    test, _, blank = _TESTS[_RULE_OF[c]]
    return (f"CASE WHEN {c} IS NULL OR {c} = '' THEN '{blank}' "
            f"WHEN coalesce({test.format(c=c)}, FALSE) THEN 'VALID' ELSE 'INVALID' END")


def _value_type(c: str) -> str:
    return f"CASE WHEN {_valid(c)} THEN '{_TESTS[_RULE_OF[c]][1]}' END"


_GATES = ("cmplnt_fr_dt", "cmplnt_fr_tm", "ofns_desc", "pd_cd", "pd_desc", "crm_atpt_cptd_cd",
          "boro_nm", "addr_pct_cd", "lat_lon")
_FILLS = {"cmplnt_to_dt": "01/01/1900", "cmplnt_to_tm": "00:00:00", "loc_of_occur_desc": "NA",
          "prem_typ_desc": "NA", "parks_nm": "NA", "hadevelopt": "NA"}

_NOT_HEADER = "NOT (" + " AND ".join(
    f"{c} IS NOT DISTINCT FROM {_q(schema.HEADER_TEXT[c])}" for c in schema.COLUMNS) + ")"

_FILLED = ", ".join(
    f"CASE WHEN {c} IS NULL OR {c} = '' THEN {_q(_FILLS[c])} ELSE {c} END AS {c}"
    if c in _FILLS else c for c in schema.COLUMNS)


def _typed_col(c: str) -> str:
    if c == "cmplnt_to_dt":
        return f"CASE WHEN {c} = '01/01/1900' THEN NULL ELSE {_mdy(c)} END AS {c}"
    if c in schema.DATE_COLUMNS:
        return f"{_mdy(c)} AS {c}"
    if c in schema.INT_COLUMNS:
        return f"{_int(c)} AS {c}"
    if c in schema.DOUBLE_COLUMNS:
        return f"{_dec(c)} AS {c}"
    if c in schema.FILLED_TEXT_COLUMNS:
        return f"CASE WHEN {c} = 'NA' THEN NULL ELSE {c} END AS {c}"
    return c


# The raw rows without header lines, the cleaned rows, the typed view, and
# the typed rows twice over: once under their borough and once under 'ALL'.
BASE = f"""
raw AS (SELECT * FROM complaints_raw WHERE {_NOT_HEADER}),
cleaned AS (SELECT {_FILLED} FROM raw WHERE {" AND ".join(_valid(c) for c in _GATES)}),
typed AS (SELECT {", ".join(_typed_col(c) for c in schema.COLUMNS)} FROM cleaned),
scoped AS (
  SELECT boro_nm AS scope, *, CAST(year(cmplnt_fr_dt) AS INTEGER) AS year,
         CAST(month(cmplnt_fr_dt) AS INTEGER) AS month, strftime(cmplnt_fr_dt, '%b') AS month_name,
         CAST(day(cmplnt_fr_dt) AS INTEGER) AS day, CAST(isodow(cmplnt_fr_dt) - 1 AS INTEGER) AS weekday,
         strftime(cmplnt_fr_dt, '%a') AS weekday_name,
         coalesce(hadevelopt, 'NA') AS housing, coalesce(parks_nm, 'NA') AS park
  FROM typed
  UNION ALL
  SELECT 'ALL' AS scope, *, CAST(year(cmplnt_fr_dt) AS INTEGER),
         CAST(month(cmplnt_fr_dt) AS INTEGER), strftime(cmplnt_fr_dt, '%b'),
         CAST(day(cmplnt_fr_dt) AS INTEGER), CAST(isodow(cmplnt_fr_dt) - 1 AS INTEGER),
         strftime(cmplnt_fr_dt, '%a'), coalesce(hadevelopt, 'NA'), coalesce(parks_nm, 'NA')
  FROM typed
)"""


def _with(body: str) -> str:
    return f"WITH {BASE}\n{body}"


CLEAN_COMPLAINTS = _with("SELECT * FROM cleaned")
TYPED_COMPLAINTS = _with("SELECT * FROM typed")

QUALITY_REPORT = _with("\nUNION ALL\n".join(
    f"SELECT cmplnt_num, '{c}' AS column_name, {c} AS value, {_status(c)} AS status, "
    f"{_value_type(c)} AS value_type FROM raw" for c in schema.COLUMNS))


def _validate_sql(rule: str) -> str:
    cols = [c for c in schema.COLUMNS if _RULE_OF[c] == rule]
    return _with("\nUNION ALL\n".join(
        f"SELECT cmplnt_num, '{c}' AS column_name, {c} AS value, {_status(c)} AS status, "
        f"{_value_type(c)} AS value_type FROM raw" for c in cols))


QUALITY_SUMMARY = "WITH " + BASE + ",\nreport AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {_status(c)} AS status, {_value_type(c)} AS value_type FROM raw"
    for c in schema.COLUMNS) + """)
SELECT column_name, status, value_type, count(*) AS n FROM report GROUP BY ALL"""

CLEANING_FUNNEL = _with("\nUNION ALL\n".join(
    [f"SELECT '{c}' AS column_name, count(*) AS n_checked, "
     f"count(*) FILTER (WHERE NOT {_valid(c)}) AS n_failed FROM raw" for c in _GATES]
    + ["SELECT '*' AS column_name, count(*) AS n_checked, count(*) FILTER (WHERE NOT ("
       + " AND ".join(_valid(c) for c in _GATES) + ")) AS n_failed FROM raw"]))

_FAILED_GATES = "list_filter([" + ", ".join(
    f"CASE WHEN NOT {_valid(c)} THEN '{c}' END" for c in _GATES) + "], lambda x: x IS NOT NULL)"
_ANY_GATE_FAILS = "NOT (" + " AND ".join(_valid(c) for c in _GATES) + ")"

REJECTED_COMPLAINTS = _with(
    f"SELECT *, {_FAILED_GATES} AS failed_columns FROM raw WHERE {_ANY_GATE_FAILS}")

REJECTIONS_BY_GATES = _with(
    "SELECT failed_columns, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM ("
    f"SELECT {_FAILED_GATES} AS failed_columns FROM raw WHERE {_ANY_GATE_FAILS}) "
    "GROUP BY failed_columns")


def _counts(keys: str, where: str = "TRUE") -> str:
    return f"SELECT scope, {keys}, count(*) AS n FROM scoped WHERE {where} GROUP BY ALL"


OFFENSE_COUNTS = _with(_counts("ky_cd, ofns_desc"))
DETAILED_OFFENSE_COUNTS = _with(_counts("pd_cd, pd_desc"))
YEAR_COUNTS = _with(_counts("year"))
YEAR_OFFENSE_COUNTS = _with(_counts("year, ofns_desc"))
MONTH_COUNTS = _with(_counts("month, month_name"))
MONTH_OFFENSE_COUNTS = _with(_counts("month, ofns_desc"))
DATE_OFFENSE_COUNTS = _with(_counts("cmplnt_fr_dt, ofns_desc"))
DAY_COUNTS = _with(_counts("day"))
DAY_OFFENSE_COUNTS = _with(_counts("day, ofns_desc"))
WEEKDAY_COUNTS = _with(_counts("weekday, weekday_name"))
TIME_OFFENSE_COUNTS = _with(_counts("cmplnt_fr_tm, ofns_desc"))
PRECINCT_COUNTS = _with(_counts("addr_pct_cd"))
HOUSING_COUNTS = _with(_counts("housing AS hadevelopt"))
HOUSING_OFFENSE_COUNTS = _with(_counts("ofns_desc, housing AS hadevelopt", "housing <> 'NA'"))
PARK_OFFENSE_COUNTS = _with(_counts("ofns_desc, park AS parks_nm", "park <> 'NA'"))
PRECINCT_OFFENSE_COUNTS = _with(
    "SELECT addr_pct_cd, ky_cd, ofns_desc, count(*) AS n FROM typed "
    "WHERE addr_pct_cd IN (75, 22) GROUP BY ALL")
OFFENSE_COUNTS_PLAIN_LABELS = _with(
    "SELECT scope, ky_cd, trim(replace(replace(replace(replace(ofns_desc, ',', ' '), '''', ''), "
    "'(', ''), ')', '')) AS ofns_desc, count(*) AS n FROM scoped GROUP BY ALL")

_POINTS = ("SELECT boro_nm AS scope, latitude, longitude FROM typed WHERE "
           "((boro_nm IN ('BRONX', 'BROOKLYN', 'STATEN ISLAND') AND contains(ofns_desc, 'ASSAULT')) "
           "OR (boro_nm IN ('MANHATTAN', 'QUEENS') AND contains(ofns_desc, 'LARCENY'))) "
           "AND latitude IS NOT NULL AND longitude IS NOT NULL")
OFFENSE_POINTS = _with(_POINTS)
LOCATION_COUNTS = _with(
    f"SELECT scope, latitude, longitude, count(*) AS n FROM ({_POINTS}) GROUP BY ALL")


def _ranked(counts_body: str, keys: list[str], descending: bool, k: int | None,
            partition: str = "scope", columns: str = "*") -> str:
    order = ("n DESC" if descending else "n ASC") + "".join(f", {c} ASC NULLS LAST" for c in keys)
    cut = f"WHERE rank <= {k}" if k is not None else ""
    return _with(
        f"SELECT {columns} FROM (SELECT *, CAST(row_number() OVER (PARTITION BY {partition} "
        f"ORDER BY {order}) AS INTEGER) AS rank FROM ({counts_body})) {cut}")


def _body(full: str) -> str:
    """The SELECT of a statement built by ``_with``."""
    return full[len(_with("")):]


OFFENSE = ["ky_cd", "ofns_desc"]
TOP_OFFENSES = _ranked(_body(OFFENSE_COUNTS), OFFENSE, True, 11)
BOTTOM_OFFENSES = _ranked(_body(OFFENSE_COUNTS), OFFENSE, False, 11)
TOP_DETAILED_OFFENSES = _ranked(_body(DETAILED_OFFENSE_COUNTS), ["pd_cd", "pd_desc"], True, 11)
BOTTOM_DETAILED_OFFENSES = _ranked(_body(DETAILED_OFFENSE_COUNTS), ["pd_cd", "pd_desc"], False, 10)
TOP_PRECINCTS = _ranked(_body(PRECINCT_COUNTS), ["addr_pct_cd"], True, 10)
BOTTOM_PRECINCTS = _ranked(_body(PRECINCT_COUNTS), ["addr_pct_cd"], False, 10)
TOP_PRECINCT_OFFENSES = _ranked(_body(PRECINCT_OFFENSE_COUNTS), OFFENSE, True, 10, "addr_pct_cd")
BOTTOM_PRECINCT_OFFENSES = _ranked(_body(PRECINCT_OFFENSE_COUNTS), OFFENSE, False, 10,
                                   "addr_pct_cd")
_DEVELOPMENTS = _counts("housing AS hadevelopt", "housing <> 'NA'")
TOP_HOUSING = _ranked(_DEVELOPMENTS, ["hadevelopt"], True, 10)
BOTTOM_HOUSING = _ranked(_DEVELOPMENTS, ["hadevelopt"], False, 10)
TOP_HOUSING_OFFENSES = _ranked(_body(HOUSING_OFFENSE_COUNTS), ["ofns_desc", "hadevelopt"], True, 10)
BOTTOM_HOUSING_OFFENSES = _ranked(_body(HOUSING_OFFENSE_COUNTS), ["ofns_desc", "hadevelopt"],
                                  False, 10)
TOP_PARK_OFFENSES = _ranked(_body(PARK_OFFENSE_COUNTS), ["ofns_desc", "parks_nm"], True, 10)
BOTTOM_PARK_OFFENSES = _ranked(_body(PARK_OFFENSE_COUNTS), ["ofns_desc", "parks_nm"], False, 10)
TOP_TIMES = _ranked(_body(TIME_OFFENSE_COUNTS), ["cmplnt_fr_tm", "ofns_desc"], True, 10)
BOTTOM_TIMES = _ranked(_body(TIME_OFFENSE_COUNTS), ["cmplnt_fr_tm", "ofns_desc"], False, 10)
_HALVES = (
    "SELECT scope, CASE WHEN cmplnt_fr_tm >= '00:00:00' AND cmplnt_fr_tm < '11:59:59' THEN 'AM' "
    "WHEN cmplnt_fr_tm >= '12:00:00' AND cmplnt_fr_tm < '23:59:59' THEN 'PM' END AS half, "
    "cmplnt_fr_tm, ofns_desc, n FROM (" + _body(TIME_OFFENSE_COUNTS) + ") WHERE half IS NOT NULL")
TOP_TIMES_BY_HALF_DAY = _ranked(_HALVES, ["cmplnt_fr_tm", "ofns_desc"], True, 10, "scope, half")
BOTTOM_TIMES_BY_HALF_DAY = _ranked(_HALVES, ["cmplnt_fr_tm", "ofns_desc"], False, 10,
                                   "scope, half")
BOTTOM_DAY_OFFENSES = _ranked(_body(DAY_OFFENSE_COUNTS), ["day", "ofns_desc"], False, 10)
RANKED_YEARS = _ranked(_body(YEAR_COUNTS), ["year"], True, None)
RANKED_MONTHS = _ranked(_body(MONTH_COUNTS), ["month", "month_name"], True, None)
RANKED_DAYS = _ranked(_body(DAY_COUNTS), ["day"], True, None)
RANKED_WEEKDAYS = _ranked(_body(WEEKDAY_COUNTS), ["weekday", "weekday_name"], True, None)

_WATCH = _list(profile.WATCHLIST)


def _watch_counts(period: str) -> str:
    return (f"SELECT scope, {period}, trim(ofns_desc) AS ofns_desc, count(*) AS n FROM scoped "
            f"WHERE trim(ofns_desc) IN ({_WATCH}) GROUP BY ALL")


WATCHLIST_BY_YEAR = _ranked(_watch_counts("year"), ["year", "ofns_desc"], True, None)
WATCHLIST_BY_MONTH = _ranked(_watch_counts("month"), ["month", "ofns_desc"], True, None)
WATCHLIST_BY_DAY = _ranked(_watch_counts("day"), ["day", "ofns_desc"], True, None)


def _watch_pivot(period: str) -> str:
    cells = ", ".join(
        f"CAST(sum(n) FILTER (WHERE ofns_desc = {_q(label)}) AS BIGINT) AS {name}"
        for label, name in zip(profile.WATCHLIST, profile.WATCHLIST_COLUMNS))
    return _with(f"SELECT scope, {period}, {cells} FROM ({_watch_counts(period)}) GROUP BY ALL")


WATCHLIST_YEAR_PIVOT = _watch_pivot("year")
WATCHLIST_MONTH_PIVOT = _watch_pivot("month")
WATCHLIST_DAY_PIVOT = _watch_pivot("day")

HOTSPOTS = _with(
    "SELECT scope, latitude, longitude, n, rank FROM (SELECT *, CAST(row_number() OVER ("
    "PARTITION BY scope ORDER BY n DESC, latitude ASC NULLS LAST, longitude ASC NULLS LAST) "
    "AS INTEGER) AS rank FROM (" + _body(LOCATION_COUNTS) + ")) WHERE rank <= CASE WHEN scope IN "
    "('MANHATTAN', 'STATEN ISLAND') THEN 10 ELSE 50 END")

# The holiday calendar by rule: fixed dates, the last Monday of May, the first
# Monday of September and the fourth Thursday of November, 2006-2016.
_CALENDAR = """
years AS (SELECT CAST(y AS INTEGER) AS y FROM generate_series(2006, 2016) t(y)),
calendar AS (
  SELECT 'newyear' AS holiday, make_date(y, 1, 1) AS date FROM years
  UNION ALL SELECT 'memorialday', CAST(make_date(y, 5, 31)
      - to_days(CAST((isodow(make_date(y, 5, 31)) + 6) % 7 AS INTEGER)) AS DATE) FROM years
  UNION ALL SELECT 'julyfour', make_date(y, 7, 4) FROM years
  UNION ALL SELECT 'laborday', CAST(make_date(y, 9, 1)
      + to_days(CAST((8 - isodow(make_date(y, 9, 1))) % 7 AS INTEGER)) AS DATE) FROM years
  UNION ALL SELECT 'nineeleven', make_date(y, 9, 11) FROM years
  UNION ALL SELECT 'halloween', make_date(y, 10, 31) FROM years
  UNION ALL SELECT 'thanksgiving', CAST(make_date(y, 11, 1)
      + to_days(CAST((4 - isodow(make_date(y, 11, 1)) + 7) % 7 + 21 AS INTEGER)) AS DATE) FROM years
  UNION ALL SELECT 'christmas', make_date(y, 12, 25) FROM years
)"""

HOLIDAY_COUNTS = "WITH " + BASE + "," + _CALENDAR + """
SELECT c.holiday, c.date, count(*) AS n FROM typed t JOIN calendar c ON t.cmplnt_fr_dt = c.date
GROUP BY ALL"""

HOLIDAY_COUNTS_USER_CALENDAR = "WITH " + BASE + """,
long AS (UNPIVOT holiday_dates_raw ON COLUMNS(* EXCLUDE (row_index)) INTO NAME holiday VALUE text),
calendar AS (SELECT DISTINCT holiday, """ + _mdy("text") + """ AS date FROM long),
""" + """picked AS (SELECT * FROM calendar WHERE date IS NOT NULL)
SELECT c.holiday, c.date, count(*) AS n FROM typed t JOIN picked c ON t.cmplnt_fr_dt = c.date
GROUP BY ALL"""

RATE_PER_100K = _with("""
SELECT c.scope, c.year, c.n, p.population, c.n / p.population * 100000 AS per_100k
FROM (SELECT boro_nm AS scope, CAST(year(cmplnt_fr_dt) AS INTEGER) AS year, count(*) AS n
      FROM typed WHERE cmplnt_fr_dt IS NOT NULL GROUP BY ALL) c
JOIN census_estimates p ON upper(p.county) = c.scope AND p.year = c.year""")

RATES_PIVOT = "WITH rates AS (" + RATE_PER_100K + ")\nSELECT year, " + ", ".join(
    f"max(per_100k) FILTER (WHERE scope = {_q(b)}) AS {name}" for b, name in zip(
        ("BRONX", "BROOKLYN", "MANHATTAN", "QUEENS", "STATEN ISLAND"),
        ("bronx", "brooklyn", "manhattan", "queens", "staten_island"))) + " FROM rates GROUP BY year"

SINGLE_MONTH_BY_YEAR = _with(
    "SELECT scope, year, count(*) AS n, count(DISTINCT (cmplnt_fr_dt, ofns_desc)) AS n_groups "
    "FROM scoped WHERE month = 2 GROUP BY ALL")

REPORT_DELAY_COUNTS = _with("""
SELECT scope, delay, count(*) AS n FROM (
  SELECT scope, CASE
      WHEN rpt_dt IS NULL OR cmplnt_fr_dt IS NULL THEN 'unknown'
      WHEN rpt_dt < cmplnt_fr_dt THEN 'report before start'
      WHEN rpt_dt = cmplnt_fr_dt THEN 'same day'
      WHEN rpt_dt - cmplnt_fr_dt <= 7 THEN '1-7 days'
      WHEN rpt_dt - cmplnt_fr_dt <= 30 THEN '8-30 days'
      WHEN rpt_dt - cmplnt_fr_dt <= 365 THEN '31-365 days'
      ELSE 'over a year' END AS delay
  FROM scoped)
GROUP BY ALL""")

EMPLOYMENT_SERIES = (
    "SELECT CASE WHEN regexp_full_match(month_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') "
    "THEN TRY_STRPTIME(month_text, '%Y-%m-%d')::DATE END AS month, "
    + _dec("replace(replace(employment_text, '(', ''), ')', '')") + " AS employment "
    "FROM employment_raw WHERE month_text IS DISTINCT FROM 'DATE'")

_UNFILTERED = {
    "offense_counts": "ky_cd, ofns_desc", "detailed_offense_counts": "pd_cd, pd_desc",
    "year_counts": "year", "year_offense_counts": "year, ofns_desc",
    "month_counts": "month, month_name", "month_offense_counts": "month, ofns_desc",
    "date_offense_counts": "cmplnt_fr_dt, ofns_desc", "day_counts": "day",
    "day_offense_counts": "day, ofns_desc", "weekday_counts": "weekday, weekday_name",
    "time_offense_counts": "cmplnt_fr_tm, ofns_desc", "precinct_counts": "addr_pct_cd",
    "housing_counts": "housing",
}
REPORT_TOTALS_CHECK = _with(
    "SELECT r.report, r.scope, r.n_total, c.n_cleaned, r.n_total = c.n_cleaned AS balanced FROM ("
    + "\nUNION ALL\n".join(
        f"SELECT '{name}' AS report, scope, CAST(sum(n) AS BIGINT) AS n_total "
        f"FROM ({_counts(keys)}) GROUP BY scope" for name, keys in _UNFILTERED.items())
    + ") r JOIN (SELECT scope, count(*) AS n_cleaned FROM scoped GROUP BY scope) c "
    "ON r.scope = c.scope")

DUPLICATE_COMPLAINTS = _with(
    "SELECT cmplnt_num, count(*) AS n_rows, count(DISTINCT (" + ", ".join(schema.COLUMNS)
    + ")) AS n_distinct_rows, min(" + _mdy("rpt_dt") + ") AS first_rpt_dt, max("
    + _mdy("rpt_dt") + ") AS last_rpt_dt FROM cleaned WHERE cmplnt_num IS NOT NULL "
    "AND cmplnt_num <> '' GROUP BY cmplnt_num HAVING count(*) > 1")

LATEST_COMPLAINTS = _with(
    "SELECT * EXCLUDE (_rank) FROM (SELECT *, row_number() OVER (PARTITION BY cmplnt_num ORDER BY "
    + _mdy("rpt_dt") + " DESC NULLS LAST, "
    + ", ".join(f"{c} DESC NULLS LAST" for c in schema.COLUMNS)
    + ") AS _rank FROM cleaned WHERE cmplnt_num IS NOT NULL AND cmplnt_num <> '') WHERE _rank = 1 "
    "UNION ALL SELECT * FROM cleaned WHERE cmplnt_num IS NULL OR cmplnt_num = ''")

PRECINCT_BOROUGH_MISMATCH = _with("""
SELECT addr_pct_cd, boro_nm, n, n_precinct, n / n_precinct AS share, is_main FROM (
  SELECT addr_pct_cd, boro_nm, n,
         count(*) OVER (PARTITION BY addr_pct_cd) AS n_boroughs,
         CAST(sum(n) OVER (PARTITION BY addr_pct_cd) AS BIGINT) AS n_precinct,
         row_number() OVER (PARTITION BY addr_pct_cd ORDER BY n DESC, boro_nm) = 1 AS is_main
  FROM (SELECT addr_pct_cd, boro_nm, count(*) AS n FROM typed GROUP BY ALL))
WHERE n_boroughs > 1""")

# Query name to statement, for every query whose result SQL can state.
_SECONDS = ("(list_sum(list_transform(list_zip(list_reverse(string_split({c}, ':')), [1, 60, 3600]), "
            "lambda x: coalesce(TRY_CAST(x[1] AS BIGINT), 0) * x[2]))::BIGINT)")


def _seconds(c: str) -> str:
    return _SECONDS.format(c=c)


NEAR_REPEATS = _with("""
, spots AS (SELECT ofns_desc, cmplnt_fr_dt AS d, x_coord_cd::BIGINT AS x, y_coord_cd::BIGINT AS y FROM typed
            WHERE cmplnt_fr_dt IS NOT NULL AND x_coord_cd IS NOT NULL AND y_coord_cd IS NOT NULL),
pairs AS (SELECT DISTINCT a.*, b.d - a.d AS days FROM (SELECT DISTINCT * FROM spots) a JOIN (SELECT DISTINCT * FROM spots) b
          ON a.ofns_desc = b.ofns_desc AND b.d - a.d BETWEEN 1 AND 28 AND (a.x - b.x) ** 2 + (a.y - b.y) ** 2 <= 1000000)
SELECT ofns_desc, count(*) AS n,
       count(*) FILTER (EXISTS (FROM pairs p WHERE p.ofns_desc = s.ofns_desc AND p.d = s.d AND p.x = s.x AND p.y = s.y AND days <= 14)) AS n_soon,
       count(*) FILTER (EXISTS (FROM pairs p WHERE p.ofns_desc = s.ofns_desc AND p.d = s.d AND p.x = s.x AND p.y = s.y AND days > 14)) AS n_later
FROM spots s GROUP BY ofns_desc""")

SIGNIFICANT_HOTSPOTS = _with("""
, squares AS (SELECT floor(x_coord_cd / 1000)::INTEGER AS cell_x, floor(y_coord_cd / 1000)::INTEGER AS cell_y, count(*) AS n
              FROM typed WHERE x_coord_cd IS NOT NULL AND y_coord_cd IS NOT NULL GROUP BY ALL),
total AS (SELECT count(*) AS t, avg(n) AS m, stddev_pop(n) AS s FROM squares),
around AS (SELECT a.cell_x, a.cell_y, any_value(a.n) AS n, count(*) AS w, sum(b.n) AS b FROM squares a
           JOIN squares b ON abs(a.cell_x - b.cell_x) <= 1 AND abs(a.cell_y - b.cell_y) <= 1 GROUP BY ALL)
SELECT cell_x, cell_y, n, CASE WHEN t > 1 AND s > 0 AND t > w THEN round((b - m * w) / (s * sqrt((t * w - w * w) / (t - 1))), 4) END AS z
FROM around, total""")

INCIDENT_HOURS = _with(f"""
, timed AS (SELECT scope, weekday * 86400 + {_seconds("cmplnt_fr_tm")} AS a,
                   CASE WHEN {_valid("cmplnt_to_tm")} THEN (cmplnt_to_dt - cmplnt_fr_dt) * 86400 + {_seconds("cmplnt_to_tm")} - {_seconds("cmplnt_fr_tm")} END AS length
            FROM scoped WHERE cmplnt_fr_dt IS NOT NULL),
parts AS (SELECT scope, a // 3600 % 168 AS slot, 1.0::DOUBLE AS weight FROM timed WHERE length IS NULL OR length <= 0
          UNION ALL
          SELECT scope, h % 168, (least(a + length, (h + 1) * 3600) - greatest(a, h * 3600)) / length
          FROM (SELECT *, unnest(range(a // 3600, (a + length + 3599) // 3600)) AS h FROM timed WHERE length > 0))
SELECT scope, (slot // 24)::INTEGER AS weekday, (slot % 24)::INTEGER AS hour, sum(weight) AS weight FROM parts GROUP BY ALL""")

PRECINCT_SURGES = _with("""
, days AS (SELECT unnest(range(min(cmplnt_fr_dt), max(cmplnt_fr_dt) + 1, INTERVAL 1 DAY))::DATE AS date FROM typed),
filled AS (SELECT addr_pct_cd, date, count(cmplnt_num) AS n FROM (SELECT DISTINCT addr_pct_cd FROM typed) CROSS JOIN days
           LEFT JOIN (SELECT addr_pct_cd AS p, cmplnt_fr_dt, coalesce(cmplnt_num, '') AS cmplnt_num FROM typed) ON p = addr_pct_cd AND cmplnt_fr_dt = date GROUP BY ALL),
seen AS (SELECT *, count(*) OVER w AS judged, sum(n) OVER w AS s, sum(n * n) OVER w AS q FROM filled
         WINDOW w AS (PARTITION BY addr_pct_cd ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT addr_pct_cd, date, n, s / 28 AS mean_before, sqrt(q / 28 - (s / 28) ** 2) AS sd_before FROM seen
WHERE judged = 28 AND 28 * n > s AND (28 * n - s) ** 2 > 9 * (28 * q - s * s)""")

PRECINCT_PERIOD_COMPARISON = _with("""
, latest AS (SELECT max(cmplnt_fr_dt) AS d FROM typed),
periods AS (SELECT period, a, d AS b FROM latest, (SELECT 'week' AS period, d - 6 AS a FROM latest UNION ALL SELECT 'four_weeks', d - 27 FROM latest
            UNION ALL SELECT 'year_to_date', date_trunc('year', d)::DATE FROM latest)),
counted AS (SELECT addr_pct_cd, ofns_desc, period, count(*) FILTER (cmplnt_fr_dt BETWEEN a AND b) AS n_now,
                   count(*) FILTER (cmplnt_fr_dt BETWEEN a - INTERVAL 1 YEAR AND b - INTERVAL 1 YEAR) AS n_before
            FROM typed CROSS JOIN periods GROUP BY ALL)
SELECT *, CASE WHEN n_before > 0 THEN (n_now - n_before) / n_before * 100 END AS change_pct FROM counted WHERE n_now + n_before > 0""")

EMPLOYMENT_CORRELATION = _with(f"""
, series AS ({EMPLOYMENT_SERIES}),
pairs AS (SELECT row_number() OVER () AS pair, * FROM series WHERE month IS NOT NULL AND employment IS NOT NULL),
offenses AS (SELECT scope, ofns_desc, cmplnt_fr_dt FROM scoped UNION ALL SELECT scope, NULL, cmplnt_fr_dt FROM scoped),
counted AS (SELECT g.scope, g.ofns_desc, pair, any_value(employment) AS employment, count(o.cmplnt_fr_dt) AS n
            FROM (SELECT DISTINCT scope, ofns_desc FROM offenses) g CROSS JOIN pairs
            LEFT JOIN offenses o ON o.scope = g.scope AND o.ofns_desc IS NOT DISTINCT FROM g.ofns_desc AND date_trunc('month', o.cmplnt_fr_dt) = date_trunc('month', month)
            GROUP BY ALL)
SELECT scope, ofns_desc, count(*) AS n_months, sum(n)::BIGINT AS n,
       CASE WHEN min(n) < max(n) AND min(employment) < max(employment) THEN corr(employment, n) END AS correlation FROM counted GROUP BY ALL""")

CONTRADICTORY_COMPLAINTS = _with(f"""
, judged AS (SELECT *, list_filter([
    CASE WHEN cmplnt_to_dt < cmplnt_fr_dt OR (cmplnt_to_dt = cmplnt_fr_dt AND cmplnt_to_tm <> '00:00:00' AND {_valid("cmplnt_to_tm")}
              AND {_seconds("cmplnt_to_tm")} < {_seconds("cmplnt_fr_tm")}) THEN 'ends_before_start' END,
    CASE WHEN rpt_dt < cmplnt_fr_dt THEN 'reported_before_start' END,
    CASE WHEN {_dec(_PARTS.format(c="lat_lon") + "[1]")} <> latitude OR {_dec(_PARTS.format(c="lat_lon") + "[2]")} <> longitude THEN 'places_differ' END
  ], lambda x: x IS NOT NULL) AS contradictions FROM typed)
SELECT * FROM judged WHERE len(contradictions) > 0""")

STANDARD_LABELS = _with("""
, cells AS (UNPIVOT (SELECT ofns_desc, pd_desc, juris_desc, prem_typ_desc, parks_nm, hadevelopt FROM typed)
            ON COLUMNS(*) INTO NAME column_name VALUE label),
counts AS (SELECT column_name, label, count(*) AS n,
                  trim(regexp_replace(replace(replace(strip_accents(upper(label)), chr(39), ''), '’', ''), '[^\\p{L}\\p{Nd}]+', ' ', 'g')) AS key
           FROM cells WHERE label <> '' GROUP BY ALL)
SELECT column_name, label, n, first_value(label) OVER (PARTITION BY column_name, key, CASE WHEN key = '' THEN label END ORDER BY n DESC, label) AS standard FROM counts""")

STATEMENTS: dict[str, str] = {
    "clean_complaints": CLEAN_COMPLAINTS,
    "typed_complaints": TYPED_COMPLAINTS,
    "quality_report": QUALITY_REPORT,
    "quality_summary": QUALITY_SUMMARY,
    "cleaning_funnel": CLEANING_FUNNEL,
    "rejected_complaints": REJECTED_COMPLAINTS,
    "rejections_by_gates": REJECTIONS_BY_GATES,
    "stream_clean_complaints": CLEAN_COMPLAINTS,
    "stream_quality_summary": QUALITY_SUMMARY,
    "stream_offense_counts": OFFENSE_COUNTS,
    **{rule: _validate_sql(rule) for rule in _TESTS},
    "offense_counts": OFFENSE_COUNTS,
    "detailed_offense_counts": DETAILED_OFFENSE_COUNTS,
    "year_counts": YEAR_COUNTS,
    "year_offense_counts": YEAR_OFFENSE_COUNTS,
    "month_counts": MONTH_COUNTS,
    "month_offense_counts": MONTH_OFFENSE_COUNTS,
    "date_offense_counts": DATE_OFFENSE_COUNTS,
    "day_counts": DAY_COUNTS,
    "day_offense_counts": DAY_OFFENSE_COUNTS,
    "weekday_counts": WEEKDAY_COUNTS,
    "time_offense_counts": TIME_OFFENSE_COUNTS,
    "precinct_counts": PRECINCT_COUNTS,
    "precinct_offense_counts": PRECINCT_OFFENSE_COUNTS,
    "housing_counts": HOUSING_COUNTS,
    "housing_offense_counts": HOUSING_OFFENSE_COUNTS,
    "park_offense_counts": PARK_OFFENSE_COUNTS,
    "offense_points": OFFENSE_POINTS,
    "location_counts": LOCATION_COUNTS,
    "offense_counts_plain_labels": OFFENSE_COUNTS_PLAIN_LABELS,
    "top_offenses": TOP_OFFENSES,
    "bottom_offenses": BOTTOM_OFFENSES,
    "top_detailed_offenses": TOP_DETAILED_OFFENSES,
    "bottom_detailed_offenses": BOTTOM_DETAILED_OFFENSES,
    "top_precincts": TOP_PRECINCTS,
    "bottom_precincts": BOTTOM_PRECINCTS,
    "top_precinct_offenses": TOP_PRECINCT_OFFENSES,
    "bottom_precinct_offenses": BOTTOM_PRECINCT_OFFENSES,
    "top_housing": TOP_HOUSING,
    "bottom_housing": BOTTOM_HOUSING,
    "top_housing_offenses": TOP_HOUSING_OFFENSES,
    "bottom_housing_offenses": BOTTOM_HOUSING_OFFENSES,
    "top_park_offenses": TOP_PARK_OFFENSES,
    "bottom_park_offenses": BOTTOM_PARK_OFFENSES,
    "top_times": TOP_TIMES,
    "bottom_times": BOTTOM_TIMES,
    "top_times_by_half_day": TOP_TIMES_BY_HALF_DAY,
    "bottom_times_by_half_day": BOTTOM_TIMES_BY_HALF_DAY,
    "bottom_day_offenses": BOTTOM_DAY_OFFENSES,
    "ranked_years": RANKED_YEARS,
    "ranked_months": RANKED_MONTHS,
    "ranked_days": RANKED_DAYS,
    "ranked_weekdays": RANKED_WEEKDAYS,
    "watchlist_by_year": WATCHLIST_BY_YEAR,
    "watchlist_by_month": WATCHLIST_BY_MONTH,
    "watchlist_by_day": WATCHLIST_BY_DAY,
    "hotspots": HOTSPOTS,
    "watchlist_year_pivot": WATCHLIST_YEAR_PIVOT,
    "watchlist_month_pivot": WATCHLIST_MONTH_PIVOT,
    "watchlist_day_pivot": WATCHLIST_DAY_PIVOT,
    "rates_pivot": RATES_PIVOT,
    "holiday_counts": HOLIDAY_COUNTS,
    "holiday_counts_user_calendar": HOLIDAY_COUNTS_USER_CALENDAR,
    "rate_per_100k": RATE_PER_100K,
    "single_month_by_year": SINGLE_MONTH_BY_YEAR,
    "employment_series": EMPLOYMENT_SERIES,
    "report_delay_counts": REPORT_DELAY_COUNTS,
    "report_totals_check": REPORT_TOTALS_CHECK,
    "duplicate_complaints": DUPLICATE_COMPLAINTS,
    "latest_complaints": LATEST_COMPLAINTS,
    "precinct_borough_mismatch": PRECINCT_BOROUGH_MISMATCH,
    "near_repeats": NEAR_REPEATS,
    "significant_hotspots": SIGNIFICANT_HOTSPOTS,
    "incident_hours": INCIDENT_HOURS,
    "precinct_surges": PRECINCT_SURGES,
    "precinct_period_comparison": PRECINCT_PERIOD_COMPARISON,
    "employment_correlation": EMPLOYMENT_CORRELATION,
    "contradictory_complaints": CONTRADICTORY_COMPLAINTS,
    "standard_labels": STANDARD_LABELS,
}

"""Per-cell validation rules.

A rule judges one text cell and gives a verdict: a ``status`` of ``VALID``,
``INVALID`` or ``NULL`` and, when valid, a ``value_type`` tag. Rules are
built from five kinds: present (any non-blank text), pattern, set, integer
range and decimal range, plus the combined latitude/longitude pair. Cells are
never trimmed or case-folded before a pattern or set test.

A rule is a pure ``Column -> Column`` expression, so judging any number of
columns is one projection over one scan; callers may add their own rules as
``Rule`` objects with any ``Column`` predicate.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter import profile
from blotter.functions.parse import DECIMAL_CHARS, INTEGER_TEXT, col_of, is_blank

VALID = "VALID"
INVALID = "INVALID"
NULL = "NULL"

# Patterns of the pattern rules, written for rlike (which searches, so each is anchored).
TIME_PATTERN = r"^((([01]?[0-9]|2[0-3]):)?[0-5]?[0-9]:)?[0-5]?[0-9]\z"


@dataclass(frozen=True)
class Rule:
    """A named test of one cell.

    ``test`` receives the cell and returns a boolean Column; it is only
    consulted for non-blank cells. ``blank_status`` is the verdict of a blank
    cell: NULL for most rules, INVALID for the coordinate rules.
    """

    name: str
    tag: str
    test: Callable[[Column], Column]
    blank_status: str = NULL

    def passes(self, c: str | Column) -> Column:
        """True exactly when the verdict is VALID (never null)."""
        c = col_of(c)
        return ~is_blank(c) & F.coalesce(self.test(c), F.lit(False))

    def status(self, c: str | Column) -> Column:
        """VALID, INVALID or NULL.

        The pass test comes first: Spark shares repeated subexpressions only
        in the first condition of a CASE, which is always evaluated.
        """
        c = col_of(c)
        return (
            F.when(self.passes(c), F.lit(VALID))
            .when(is_blank(c), F.lit(self.blank_status))
            .otherwise(F.lit(INVALID))
        )

    def value_type(self, c: str | Column) -> Column:
        return F.when(self.passes(c), F.lit(self.tag))


def present(name: str = "validate_descriptions", tag: str = "STRING") -> Rule:
    """Any non-blank text is valid; no cell is invalid."""
    return Rule(name, tag, lambda c: F.lit(True))


def pattern(name: str, regex: str, tag: str) -> Rule:
    return Rule(name, tag, lambda c: c.rlike(regex))


def one_of(name: str, values: tuple[str, ...], tag: str = "STRING") -> Rule:
    return Rule(name, tag, lambda c: c.isin(*values))


def int_range(name: str, low: int, high: int, tag: str, inclusive: bool,
              blank_status: str = NULL) -> Rule:
    """An integer (optional sign, digits, white space around) in a range."""

    def test(c: Column) -> Column:
        v = c.try_cast("int")
        in_range = (v >= low) & (v <= high) if inclusive else (v > low) & (v < high)
        return c.rlike(INTEGER_TEXT) & in_range

    return Rule(name, tag, test, blank_status)


def strictly_between(v: Column, low: float, high: float) -> Column:
    return (v > low) & (v < high)


def decimal_range(name: str, low: float, high: float, tag: str = "COORDINATE",
                  blank_status: str = INVALID) -> Rule:
    """A decimal number (no 'nan', 'inf' or letter suffix) strictly between two bounds."""

    def test(c: Column) -> Column:
        return c.rlike(DECIMAL_CHARS) & strictly_between(c.try_cast("double"), low, high)

    return Rule(name, tag, test, blank_status)


def year_pattern(first_year: int, last_year: int) -> str:
    """Four-digit years from first to last as one alternation per decade ('200[6-9]|201[0-6]')."""
    parts = []
    for decade in range(first_year // 10, last_year // 10 + 1):
        low = max(first_year, decade * 10) % 10
        high = min(last_year, decade * 10 + 9) % 10
        parts.append(f"{decade}[{low}-{high}]")
    return "|".join(parts)


def date_pattern(first_year: int = profile.FIRST_YEAR, last_year: int = profile.LAST_YEAR) -> str:
    """Month/day/year with month 1-12, day 1-31 and one of the years, as one anchored pattern."""
    years = year_pattern(first_year, last_year)
    return rf"^(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])/({years})\z"


def complaint_id_rule() -> Rule:
    """Starts with a digit 1-9 and then a digit; anything may follow.

    Compares the first two characters instead of running a pattern: a
    one-character string lies between '1' and '9' exactly when it is one of
    those digits.
    """

    def test(c: Column) -> Column:
        return F.substring(c, 1, 1).between("1", "9") & F.substring(c, 2, 1).between("0", "9")

    return Rule("validate_complaint_id", "STRING", test)


def code_rule() -> Rule:
    """Exactly three digits, the first not 0 ('100' to '999').

    Three characters that cast to an integer from 100 to 999 can only be
    three digits (a sign, space or point would leave two digits at most).
    """

    def test(c: Column) -> Column:
        return (F.length(c) == 3) & c.try_cast("int").between(100, 999)

    return Rule("validate_codes", "STRING", test)


def date_rule(first_year: int = profile.FIRST_YEAR, last_year: int = profile.LAST_YEAR) -> Rule:
    """Month/day/year with month 1-12, day 1-31 and a year in range; no calendar check."""
    return pattern("validate_dates", date_pattern(first_year, last_year), "DATE")


# Two runs of number characters separated by the only comma; each run must
# then cast to a number, which holds exactly for decimal numbers.
PAIR_PATTERN = r"^\s*[0-9.eE+-]+\s*,\s*[0-9.eE+-]+\s*$"


def lat_lon_rule(lat_bounds: tuple[float, float] = profile.LATITUDE_BOUNDS,
                 lon_bounds: tuple[float, float] = profile.LONGITUDE_BOUNDS) -> Rule:
    """'(lat, lon)': drop every parenthesis, split at commas, need two valid parts.

    The shape test (exactly one comma between two numbers) stands for the
    split into two parts and for each part's number test, so only
    well-formed cells reach the two casts and the bounds.
    """

    def test(c: Column) -> Column:
        bare = F.replace(F.replace(c, F.lit("("), F.lit("")), F.lit(")"), F.lit(""))
        parts = F.split(bare, ",", 2)
        return (
            bare.rlike(PAIR_PATTERN)
            & strictly_between(F.get(parts, 0).try_cast("double"), *lat_bounds)
            & strictly_between(F.get(parts, 1).try_cast("double"), *lon_bounds)
        )

    return Rule("validate_lat_lon", "STRING", test, INVALID)


COMPLAINT_ID = complaint_id_rule()
DATE = date_rule()
TIME = pattern("validate_times", TIME_PATTERN, "TIME")
CODE = code_rule()
DESCRIPTION = present()
ATTEMPT_STATUS = one_of("validate_attempt_status", profile.ATTEMPT_STATUSES)
LAW_CATEGORY = one_of("validate_law_category", profile.LAW_CATEGORIES)
BOROUGH = one_of("validate_borough", profile.BOROUGHS)
PRECINCT = int_range("validate_precinct", *profile.PRECINCT_RANGE, tag="INT", inclusive=True)
OCCURRENCE_LOCATION = one_of("validate_occurrence_location", profile.OCCURRENCE_LOCATIONS)
X_COORD = int_range("validate_x_coord", *profile.X_COORD_BOUNDS, tag="COORDINATES",
                    inclusive=False, blank_status=INVALID)
Y_COORD = int_range("validate_y_coord", *profile.Y_COORD_BOUNDS, tag="COORDINATES",
                    inclusive=False, blank_status=INVALID)
LATITUDE = decimal_range("validate_latitude", *profile.LATITUDE_BOUNDS)
LONGITUDE = decimal_range("validate_longitude", *profile.LONGITUDE_BOUNDS)
LAT_LON = lat_lon_rule()

# The rule of each of the 24 complaint columns.
COLUMN_RULES: dict[str, Rule] = {
    "cmplnt_num": COMPLAINT_ID,
    "cmplnt_fr_dt": DATE,
    "cmplnt_fr_tm": TIME,
    "cmplnt_to_dt": DATE,
    "cmplnt_to_tm": TIME,
    "rpt_dt": DATE,
    "ky_cd": CODE,
    "ofns_desc": DESCRIPTION,
    "pd_cd": CODE,
    "pd_desc": DESCRIPTION,
    "crm_atpt_cptd_cd": ATTEMPT_STATUS,
    "law_cat_cd": LAW_CATEGORY,
    "juris_desc": DESCRIPTION,
    "boro_nm": BOROUGH,
    "addr_pct_cd": PRECINCT,
    "loc_of_occur_desc": OCCURRENCE_LOCATION,
    "prem_typ_desc": DESCRIPTION,
    "parks_nm": DESCRIPTION,
    "hadevelopt": DESCRIPTION,
    "x_coord_cd": X_COORD,
    "y_coord_cd": Y_COORD,
    "latitude": LATITUDE,
    "longitude": LONGITUDE,
    "lat_lon": LAT_LON,
}

# Columns whose cell must be VALID for cleaning to keep the row, in table order.
GATE_COLUMNS: tuple[str, ...] = (
    "cmplnt_fr_dt", "cmplnt_fr_tm", "ofns_desc", "pd_cd", "pd_desc",
    "crm_atpt_cptd_cd", "boro_nm", "addr_pct_cd", "lat_lon",
)

# Columns judged by each named validation job.
RULE_COLUMNS: dict[str, tuple[str, ...]] = {
    "validate_complaint_id": ("cmplnt_num",),
    "validate_dates": ("cmplnt_fr_dt", "cmplnt_to_dt", "rpt_dt"),
    "validate_times": ("cmplnt_fr_tm", "cmplnt_to_tm"),
    "validate_codes": ("ky_cd", "pd_cd"),
    "validate_descriptions": ("ofns_desc", "pd_desc", "juris_desc", "prem_typ_desc",
                              "parks_nm", "hadevelopt"),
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
}

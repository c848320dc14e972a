"""City profile: the fixed values that the generic operators are run with.

Everything here is a default that a caller may override by passing its own
value to the operator or report.
"""

from __future__ import annotations

# The five borough names as the extract spells them.
BOROUGHS: tuple[str, ...] = ("MANHATTAN", "BRONX", "BROOKLYN", "QUEENS", "STATEN ISLAND")

# Scope label of the whole city in every count report.
ALL_SCOPE = "ALL"

# Years accepted by the date rule and covered by the holiday calendar.
FIRST_YEAR = 2006
LAST_YEAR = 2016

# Allowed values of the set rules.
ATTEMPT_STATUSES = ("COMPLETED", "ATTEMPTED")
LAW_CATEGORIES = ("MISDEMEANOR", "VIOLATION", "FELONY")
OCCURRENCE_LOCATIONS = ("FRONT OF", "INSIDE", "REAR OF", "OUTSIDE", "OPPOSITE OF")

# Bounds of the range rules; all comparisons are strict except the precinct's.
PRECINCT_RANGE = (1, 123)
X_COORD_BOUNDS = (909900, 1067600)
Y_COORD_BOUNDS = (117500, 275000)
LATITUDE_BOUNDS = (40.0, 41.0)
LONGITUDE_BOUNDS = (-75.0, -73.0)

# Values that cleaning writes into blank cells.
END_DATE_FILLER = "01/01/1900"
END_TIME_FILLER = "00:00:00"
TEXT_FILLER = "NA"

# The ten offenses of the trend reports, spelled as in the data.
WATCHLIST: tuple[str, ...] = (
    "PETIT LARCENY",
    "HARRASSMENT 2",
    "ASSAULT 3 & RELATED OFFENSES",
    "CRIMINAL MISCHIEF & RELATED OF",
    "GRAND LARCENY",
    "OFF. AGNST PUB ORD SENSBLTY &",
    "DANGEROUS DRUGS",
    "ROBBERY",
    "BURGLARY",
    "FELONY ASSAULT",
)

# Column name of each watchlist label in the trend pivots, in the same order.
WATCHLIST_COLUMNS: tuple[str, ...] = (
    "petit_larceny",
    "harrassment_2",
    "assault_3",
    "criminal_mischief",
    "grand_larceny",
    "off_agnst_pub_ord",
    "dangerous_drugs",
    "robbery",
    "burglary",
    "felony_assault",
)

# Precincts of the offense-mix reports: the busiest and the quietest.
FOCUS_PRECINCTS: tuple[int, ...] = (75, 22)

# Text bounds of the two half days, each [start, end): the morning and the afternoon.
HALF_DAYS: tuple[tuple[str, str, str], ...] = (
    ("AM", "00:00:00", "11:59:59"),
    ("PM", "12:00:00", "23:59:59"),
)

# Offense points for the maps: boroughs where assaults are mapped, boroughs
# where larcenies are mapped, matched as substrings of the offense label.
POINT_SELECTIONS: tuple[tuple[tuple[str, ...], str], ...] = (
    (("BRONX", "BROOKLYN", "STATEN ISLAND"), "ASSAULT"),
    (("MANHATTAN", "QUEENS"), "LARCENY"),
)

# Number of hotspots kept per borough.
HOTSPOTS_PER_BOROUGH: dict[str, int] = {
    "BRONX": 50,
    "BROOKLYN": 50,
    "QUEENS": 50,
    "MANHATTAN": 10,
    "STATEN ISLAND": 10,
}

# Holidays of the calendar built by rule, by the names the reports use.
HOLIDAYS: tuple[str, ...] = (
    "newyear", "memorialday", "julyfour", "laborday",
    "nineeleven", "halloween", "thanksgiving", "christmas",
)

# Rate scale of the per-capita report.
RATE_PER = 100_000

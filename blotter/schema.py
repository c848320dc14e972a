"""Column layout of the complaint extract and of its typed view."""

from __future__ import annotations

from pyspark.sql import types as T

# The 24 columns of the raw extract, in file order. Cells are bound by position.
COLUMNS: tuple[str, ...] = (
    "cmplnt_num", "cmplnt_fr_dt", "cmplnt_fr_tm", "cmplnt_to_dt", "cmplnt_to_tm", "rpt_dt",
    "ky_cd", "ofns_desc", "pd_cd", "pd_desc", "crm_atpt_cptd_cd", "law_cat_cd",
    "juris_desc", "boro_nm", "addr_pct_cd", "loc_of_occur_desc", "prem_typ_desc", "parks_nm",
    "hadevelopt", "x_coord_cd", "y_coord_cd", "latitude", "longitude", "lat_lon",
)

# Header text of each column as it appears when a header line of a merged
# extract turns up as a data row: the name in capitals, except the last three.
HEADER_TEXT: dict[str, str] = {
    c: c.upper() for c in COLUMNS if c not in ("latitude", "longitude", "lat_lon")
} | {"latitude": "Latitude", "longitude": "Longitude", "lat_lon": "Lat_Lon"}

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in COLUMNS])

DATE_COLUMNS = ("cmplnt_fr_dt", "cmplnt_to_dt", "rpt_dt")
INT_COLUMNS = ("ky_cd", "pd_cd", "addr_pct_cd", "x_coord_cd", "y_coord_cd")
DOUBLE_COLUMNS = ("latitude", "longitude")
FILLED_TEXT_COLUMNS = ("loc_of_occur_desc", "prem_typ_desc", "parks_nm", "hadevelopt")

_TYPES = {c: T.DateType() for c in DATE_COLUMNS} | {c: T.IntegerType() for c in INT_COLUMNS} | {
    c: T.DoubleType() for c in DOUBLE_COLUMNS
}
TYPED_SCHEMA = T.StructType(
    [T.StructField(c, _TYPES.get(c, T.StringType()), True) for c in COLUMNS]
)

CENSUS_SCHEMA = T.StructType([
    T.StructField("county", T.StringType(), True),
    T.StructField("year", T.IntegerType(), True),
    T.StructField("population", T.LongType(), True),
    T.StructField("density", T.DoubleType(), True),
])

EMPLOYMENT_RAW_SCHEMA = T.StructType([
    T.StructField("month_text", T.StringType(), True),
    T.StructField("employment_text", T.StringType(), True),
])

VERDICT_COLUMNS = ("cmplnt_num", "column_name", "value", "status", "value_type")

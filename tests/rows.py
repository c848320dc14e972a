"""Small raw complaint tables built by the tests, with odd rows on purpose."""

from __future__ import annotations

from blotter import schema

# A made-up complaint whose every cell passes its rule.
NORMAL = {
    "cmplnt_num": "100000001", "cmplnt_fr_dt": "07/04/2012", "cmplnt_fr_tm": "21:30:00",
    "cmplnt_to_dt": "", "cmplnt_to_tm": "", "rpt_dt": "07/05/2012", "ky_cd": "105",
    "ofns_desc": "ROBBERY", "pd_cd": "388", "pd_desc": "ROBBERY,OPEN AREA",
    "crm_atpt_cptd_cd": "COMPLETED", "law_cat_cd": "FELONY", "juris_desc": "CITY",
    "boro_nm": "QUEENS", "addr_pct_cd": "110", "loc_of_occur_desc": "", "prem_typ_desc": "STREET",
    "parks_nm": "", "hadevelopt": "", "x_coord_cd": "1020000", "y_coord_cd": "210000",
    "latitude": "40.74", "longitude": "-73.87", "lat_lon": "(40.74, -73.87)",
}


def row(**changes) -> tuple:
    cells = dict(NORMAL, **changes)
    return tuple(cells[c] for c in schema.COLUMNS)


def header() -> tuple:
    return tuple(schema.HEADER_TEXT[c] for c in schema.COLUMNS)


def odd_rows() -> list[tuple]:
    """Normal rows plus repeats, header lines, blanks, nulls and near-misses."""
    return [
        row(),
        row(),                                            # an exact repeat
        header(),                                         # a header line in the middle
        row(cmplnt_num="100000002", rpt_dt="09/01/2012"),  # repeated complaint, later report
        row(cmplnt_num="100000003", boro_nm="Bronx"),     # title-case borough: dropped
        row(cmplnt_num="100000004", cmplnt_fr_dt="02/31/2010"),  # valid, no such day
        row(cmplnt_num="100000005", cmplnt_fr_dt="1/5/2010", ofns_desc=" ROBBERY"),
        row(cmplnt_num="100000006", cmplnt_fr_tm="24:00:00"),    # dropped
        row(cmplnt_num="100000007", addr_pct_cd="075", boro_nm="BROOKLYN",
            ofns_desc="ASSAULT 3 & RELATED OFFENSES", hadevelopt="HOUSES (3)"),
        row(cmplnt_num="100000008", lat_lon="(-73.87, 40.74)"),  # swapped pair: dropped
        row(cmplnt_num="100000009", x_coord_cd="", y_coord_cd="", latitude="", longitude=""),
        row(cmplnt_num="100000010", parks_nm="RANGER'S PARK", ky_cd="", boro_nm="MANHATTAN",
            ofns_desc="PETIT LARCENY"),
        row(cmplnt_num="", cmplnt_to_dt="07/05/2012", cmplnt_to_tm="01:00:00"),
        row(cmplnt_num="100000012", prem_typ_desc=None, parks_nm=None, hadevelopt=None,
            x_coord_cd=None, y_coord_cd=None, latitude=None, longitude=None,
            lat_lon=None),                                # short row: dropped on lat_lon
        row(cmplnt_num="100000013", loc_of_occur_desc="NA", hadevelopt="NA"),
    ]

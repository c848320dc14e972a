"""CSV round trips: the cleaned table and reports survive a write and a read unchanged."""

from __future__ import annotations

import os

from blotter import schema
from blotter.operators import clean
from blotter.sources import sinks, tables
from tests.rows import header, odd_rows, row


def test_cleaned_csv_round_trip(spark, scratch):
    rows = odd_rows() + [row(cmplnt_num="100000020", pd_desc='QUOTED "X", AND COMMA',
                             prem_typ_desc="  PADDED  ", juris_desc="NA")]
    cleaned = clean.clean_complaints(spark.createDataFrame(rows, schema.RAW_SCHEMA))
    path = f"{scratch}/cleaned"
    sinks.write_cleaned(cleaned, path)
    back = tables.read_columns(spark, path, list(schema.COLUMNS))

    def blanks_alike(rows):
        # CSV keeps no difference between a null and an empty cell; both are blank.
        return sorted((tuple("" if v is None else v for v in r) for r in rows), key=str)

    assert blanks_alike(back.collect()) == blanks_alike(cleaned.collect())
    again = clean.clean_complaints(back)
    assert again.count() == cleaned.count()


def test_raw_csv_with_repeated_headers(spark, scratch):
    # Header lines at the top and in the middle of a made-up extract, as merged files have.
    path = f"{scratch}/raw.csv"
    lines = [header(), row(), row(pd_desc="A, B"), header(), row(cmplnt_num="100000002")]

    def encode(cells):
        return ",".join('"' + (c or "").replace('"', '""') + '"' if c and ("," in c or '"' in c)
                        else (c or "") for c in cells)

    with open(path, "w") as f:
        f.write("\n".join(encode(r) for r in lines) + "\n")
    raw = tables.read_complaints(spark, path, fmt="csv")
    assert raw.count() == 5
    cleaned = clean.clean_complaints(raw).collect()
    assert len(cleaned) == 3
    assert sorted(r.pd_desc for r in cleaned) == ["A, B", "ROBBERY,OPEN AREA", "ROBBERY,OPEN AREA"]


def test_ranked_and_scoped_writers(spark, scratch, data_root):
    from blotter.plans import jobs

    ranked = jobs.top_offenses(spark, f"{data_root}/sf0.001")
    sinks.write_ranked(ranked, f"{scratch}/ranked")
    back = spark.read.option("header", True).schema(
        "ky_cd int, ofns_desc string, n bigint, rank int, scope string").csv(f"{scratch}/ranked")
    assert sorted(map(tuple, back.select(*ranked.columns).collect()), key=str) == sorted(
        map(tuple, ranked.collect()), key=str)
    counts = jobs.precinct_counts(spark, f"{data_root}/sf0.001")
    sinks.write_by_scope(counts, f"{scratch}/counts")
    back = tables.read_counts(spark, f"{scratch}/counts", "addr_pct_cd int, n bigint")
    assert back.count() == counts.count()
    sinks.write_text_report(counts, f"{scratch}/text")
    assert spark.read.text(f"{scratch}/text").count() == counts.count()


def test_files_of_a_scope_keep_their_order(spark, scratch):
    rows = spark.range(400).selectExpr("(id * 37) % 400 AS key", "id AS n", "if(id % 3 = 0, 'ALL', 'BRONX') AS scope").repartition(7)
    sinks.write_by_scope(rows, f"{scratch}/counts", sort_by=["key"])
    sinks.write_ranked(rows, f"{scratch}/ranked", order_col="key")
    for name, header in (("counts", 0), ("ranked", 1)):
        for scope in ("ALL", "BRONX"):
            folder, keys = f"{scratch}/{name}/scope={scope}", []
            for file in sorted(f for f in os.listdir(folder) if f.endswith(".csv")):
                with open(f"{folder}/{file}") as lines:
                    keys += [int(line.split(",")[0].strip('"')) for line in list(lines)[header:]]
            assert len(keys) > 100 and keys == sorted(keys)


def test_a_large_cleaned_table_is_read_in_parts(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "CSV_ROWS", 10)
    rows = [row(cmplnt_num=str(100000000 + i), ofns_desc='line\nbreak, "quoted"') for i in range(45)]  # made up for the test
    sinks.write_cleaned(spark.createDataFrame(rows, schema.RAW_SCHEMA).coalesce(1), f"{scratch}/parts")
    back = tables.read_columns(spark, f"{scratch}/parts")
    assert len(back.inputFiles()) == 5
    assert sorted(r.cmplnt_num for r in back.filter("ofns_desc like 'line\n%'").collect()) == sorted(str(100000000 + i) for i in range(45))

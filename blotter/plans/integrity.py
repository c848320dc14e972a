"""Integrity reports on the cleaned complaints: repeated numbers, split precincts, contradicting cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter import profile, schema
from blotter.functions import parse, rules
from blotter.functions.parse import is_blank, parse_mdy_date


def duplicate_complaints(cleaned: DataFrame) -> DataFrame:
    """Complaint numbers on more than one cleaned row.

    (cmplnt_num, n_rows, n_distinct_rows, first_rpt_dt, last_rpt_dt): how
    many rows carry the number, how many of them differ in any cell, and
    the range of their report dates (a repeat is often the same complaint
    reported again later). Blank numbers identify nothing and are left out.

    Two plain aggregates, both partial before their shuffle: exact copies
    collapse first (keyed by the number and a SHA-256 digest of the row's
    JSON form, which tells null from empty and never confuses cell
    boundaries, so even a row repeated millions of times is one row per task
    and only the digest, not all 24 cells, crosses the shuffle), then the
    copies are counted per number.
    """
    rows = cleaned.filter(~is_blank("cmplnt_num"))
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in schema.COLUMNS])), 256)
    copies = rows.groupBy("cmplnt_num", digest.alias("_row")).agg(
        F.count(F.lit(1)).alias("copies"), F.min(parse_mdy_date("rpt_dt")).alias("_reported"))
    per_number = copies.groupBy("cmplnt_num").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.min("_reported").alias("first_rpt_dt"),
        F.max("_reported").alias("last_rpt_dt"),
    )
    return per_number.filter(F.col("n_rows") > 1)


def latest_complaints(cleaned: DataFrame) -> DataFrame:
    """The cleaned table with one row per complaint number: the one reported last.

    Among rows of a number the latest report date wins (an unreadable date
    ranks below any real one) and remaining ties go to the greatest row,
    compared cell by cell, so the choice never depends on row order. Rows
    with a blank number identify nothing and all stay.

    One scan and one ``max`` over a (report date, row) struct: rows group by
    their number, and a blank-number row by its own row id (derived from its
    scan partition and position, so a recomputed partition gets the same
    ids). Such a ``max`` sorts the rows of its task, so rows are spread
    evenly first: a task's memory then does not depend on how large the input
    files are. The aggregate is partial, so a number repeated on a third of all
    rows still reaches the second shuffle as one row per task.
    """
    blank = is_blank("cmplnt_num")
    candidate = F.struct(parse_mdy_date("rpt_dt").alias("reported"),
                         F.struct(*[F.col(c) for c in schema.COLUMNS]).alias("row"))
    keyed = cleaned.withColumn("_row_id", F.monotonically_increasing_id()).repartition("_row_id").select(
        F.when(~blank, F.col("cmplnt_num")).alias("_number"),
        F.when(blank, F.col("_row_id")).alias("_blank_row"),
        candidate.alias("_candidate"),
    )
    latest = keyed.groupBy("_number", "_blank_row").agg(F.max("_candidate").alias("_latest"))
    return latest.select("_latest.row.*")


def precinct_borough_mismatch(typed: DataFrame) -> DataFrame:
    """Precincts recorded under more than one borough, with each borough's count.

    (addr_pct_cd, boro_nm, n, n_precinct, share, is_main): ``share`` is the
    borough's part of the precinct's complaints and ``is_main`` marks the
    borough with the most (ties go to the first name). Counting comes first,
    so the window only sees one row per precinct and borough (at most five).
    """
    counts = typed.groupBy("addr_pct_cd", "boro_nm").agg(F.count(F.lit(1)).alias("n"))
    per_precinct = Window.partitionBy("addr_pct_cd")
    ranked = Window.partitionBy("addr_pct_cd").orderBy(F.col("n").desc(), F.col("boro_nm").asc())
    return (
        counts.withColumns({
            "n_boroughs": F.count(F.lit(1)).over(per_precinct),
            "n_precinct": F.sum("n").over(per_precinct),
            "is_main": F.row_number().over(ranked) == 1,
        })
        .filter(F.col("n_boroughs") > 1)
        .select("addr_pct_cd", "boro_nm", "n", "n_precinct",
                (F.col("n") / F.col("n_precinct")).alias("share"), "is_main")
    )


def contradictions(end_filler: str = profile.END_TIME_FILLER) -> Column:
    """Names of the rules that a typed row breaks between its cells; a comparison with a null breaks none.

    ``ends_before_start``, ``reported_before_start`` and ``places_differ`` (the coordinate pair isn't the latitude and
    longitude beside it). An end time that is invalid, or the filler of cleaning, is not compared.
    """
    ended = rules.TIME.passes("cmplnt_to_tm") & (F.col("cmplnt_to_tm") != end_filler)
    earlier = (F.col("cmplnt_to_dt") == F.col("cmplnt_fr_dt")) & F.when(ended, parse.seconds_of_day("cmplnt_to_tm") < parse.seconds_of_day("cmplnt_fr_tm"))
    pair = F.split(F.translate("lat_lon", "()", ""), ",")
    number = lambda i: parse.parse_decimal(F.get(pair, F.lit(i)))
    broken = {
        "ends_before_start": (F.col("cmplnt_to_dt") < F.col("cmplnt_fr_dt")) | earlier,
        "reported_before_start": F.col("rpt_dt") < F.col("cmplnt_fr_dt"),
        "places_differ": (number(0) != F.col("latitude")) | (number(1) != F.col("longitude")),
    }
    return F.array_compact(F.array(*(F.when(rule, F.lit(name)) for name, rule in broken.items())))


def contradictory_complaints(typed: DataFrame) -> DataFrame:
    """Cleaned complaints whose cells contradict each other, unchanged, with the ``contradictions``."""
    return typed.withColumn("contradictions", contradictions()).filter(F.size("contradictions") > 0)

"""One standard spelling for labels that are written in several ways."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.joins import join_small
from blotter.sources import sinks

LABEL_COLUMNS = ("ofns_desc", "pd_desc", "juris_desc", "prem_typ_desc", "parks_nm", "hadevelopt")
APOSTROPHES = "'’"


def spelling_key(label: str) -> str:
    """What all spellings of a name share: capitals, no accents or apostrophes, one blank for anything but letters and digits."""
    plain = "".join(c for c in unicodedata.normalize("NFD", label.upper()) if c not in APOSTROPHES and unicodedata.category(c)[0] != "M")
    return " ".join("".join(c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in plain).split())


def standard_labels(typed: DataFrame, columns: Sequence[str] = LABEL_COLUMNS) -> DataFrame:
    """Every label with the most frequent spelling of its name: (column_name, label, n, standard).

    Labels of a column are one name if their ``spelling_key`` is equal; of several equally frequent spellings the first in code point
    order wins. A label without letters and digits stands for itself. Null and empty cells are ignored.

    Labels are counted first, so keys are made once for each distinct label and not for each row.
    """
    cells = typed.select(F.inline(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("label")) for c in columns))))
    counts = cells.filter("label <> ''").groupBy("column_name", "label").agg(F.count("*").alias("n"))

    @F.pandas_udf("string")
    def key(labels: pd.Series) -> pd.Series:
        return labels.map(spelling_key)

    # Spark moves filters on a deterministic key below the count, which would make a key for each cell.
    keyed = counts.withColumn("key", key.asNondeterministic()("label"))
    own = keyed.filter("key = ''").select("column_name", "label", "n", F.col("label").alias("standard"))
    named = keyed.filter("key <> ''")
    standards = named.groupBy("column_name", "key").agg(F.min(F.struct(-F.col("n"), "label"))["label"].alias("standard"))
    return named.join(standards, ["column_name", "key"]).select("column_name", "label", "n", "standard").union(own)


def with_standard_labels(typed: DataFrame, standards: DataFrame) -> DataFrame:
    """``typed`` with each label replaced by its standard; rows and other columns stay as they are."""
    changed = standards.filter("label <> standard")
    for (column,) in sorted(standards.select("column_name").distinct().collect()):
        own = changed.filter(F.col("column_name") == column).select(F.col("label").alias(column), F.col("standard").alias("_standard"))
        typed = join_small(typed, own, [column], "left").select(*(F.coalesce("_standard", column).alias(c) if c == column else F.col(c) for c in typed.columns))
    return typed


def write_standard_labels(typed: DataFrame, path: str) -> DataFrame:
    """Write the labels (``path``/labels) and the complaints in standard spelling (``path``/complaints); returns the labels."""
    sinks.write_table(standard_labels(typed), f"{path}/labels")
    labels = typed.sparkSession.read.parquet(f"{path}/labels")
    sinks.write_table(with_standard_labels(typed, labels), f"{path}/complaints")
    return labels

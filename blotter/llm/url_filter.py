"""URL filters: judge each capture by the block lists as they stood when it was fetched.

A list entry names a host, or a host and the start of a path, and holds from one time until
another. It covers the host's subdomains, and everything below the path. Each capture looks up every
address above its own, and an as-of join keeps the entries in force at the time of its fetch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ADD, REMOVE = "add", "remove"


def _bare(url: str | Column) -> Column:
    """A URL in small letters, without blanks at the edges and ``http://`` or ``https://``."""
    return F.regexp_replace(F.lower(F.trim(F.col(url) if isinstance(url, str) else url)), "^https?://", "")


def host(url: str | Column) -> Column:
    """The host of a URL in small letters, without user, port or closing dot; null if there is none."""
    found = F.regexp_extract(_bare(url), "^[^/?#]*", 0)
    found = F.regexp_replace(F.regexp_replace(F.regexp_replace(found, "^.*@", ""), ":.*$", ""), r"\.$", "")
    return F.when(found != "", found)


def steps(url: str | Column) -> Column:
    """What follows the host, as an array: a new step begins at each ``/``, ``?`` and ``#``."""
    return F.regexp_extract_all(F.regexp_replace(_bare(url), "^[^/?#]*", ""), F.lit("[/?#][^/?#]*"), 0)


def validity(events: DataFrame) -> DataFrame:
    """Dated changes (category, pattern, action, since) as entries: category, pattern, added_on, removed_on.

    An entry holds from its time until the next change of that pattern on that list; ``removed_on`` is
    the time of that one, or null. If several changes have the very same time, the pattern is on the list
    if any of them adds it. Changes with a null or an unknown action are left out.
    """
    known = events.filter(F.col("action").isin(ADD, REMOVE)).select(
        "category", F.lower("pattern").alias("pattern"), F.col("since").alias("added_on"), (F.col("action") == ADD).alias("listed"))
    times = known.dropna().groupBy("category", "pattern", "added_on").agg(F.max("listed").alias("listed"))
    later = Window.partitionBy("category", "pattern").orderBy("added_on")
    return times.withColumn("removed_on", F.lead("added_on").over(later)).filter("listed").drop("listed")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """The verdict on every capture: capture_id, url, fetch_date, blocked, categories.

    Needs capture_id, url and fetch_date of captures, and category, pattern, added_on and removed_on of entries. An
    entry is in force from ``added_on`` until before ``removed_on`` (null: without end); times may be dates or
    timestamps. ``categories`` names the lists that held the address then, in order. A capture without a host
    or a time is on no list, an entry without a host, category or start matches nothing. Each input row
    gives one output row.
    """
    # A closing slash of a pattern is a last step without text.
    path = steps("pattern")
    path = F.when(F.try_element_at(path, F.lit(-1)) == "/", F.slice(path, 1, F.size(path) - 1)).otherwise(path)
    listed = entries.select(host("pattern").alias("host"), path.alias("path"), "category", "added_on", "removed_on").dropna(
        subset=["host", "path", "category", "added_on"]).filter(F.col("removed_on").isNull() | (F.col("removed_on") > F.col("added_on")))
    # No capture needs to look up longer addresses than the longest listed.
    labels, depth = listed.agg(F.max(F.size(F.split("host", r"\."))), F.max(F.size("path"))).first()
    listed = listed.select(F.concat("host", F.array_join("path", "")).alias("address"), "category", "added_on", "removed_on").distinct()

    seen = captures.select("capture_id", "url", "fetch_date", F.struct("capture_id", "url", "fetch_date").alias("capture"))
    parts = F.split(host("url"), r"\.")
    above = F.transform(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels or 1))),
                        lambda n: F.array_join(F.slice(parts, -n, n), "."))
    way = steps("url")
    below = F.transform(F.sequence(F.lit(0), F.least(F.size(way), F.lit(depth or 0))), lambda n: F.array_join(F.slice(way, 1, n), ""))
    addresses = F.flatten(F.transform(above, lambda a: F.transform(below, lambda b: F.concat(a, b))))
    looked_up = seen.dropna(subset=["url", "fetch_date"]).filter(host("url").isNotNull()).select("capture", "fetch_date", F.explode(addresses).alias("address"))
    in_force = (F.col("fetch_date") >= F.col("added_on")) & (F.col("removed_on").isNull() | (F.col("fetch_date") < F.col("removed_on")))
    found = looked_up.join(listed, "address").filter(in_force).groupBy("capture").agg(F.array_sort(F.collect_set("category")).alias("categories"))
    none = F.array().cast("array<string>")
    return seen.join(found.withColumnRenamed("capture", "judged"), F.col("capture").eqNullSafe(F.col("judged")), "left").select(
        "capture_id", "url", "fetch_date", F.col("categories").isNotNull().alias("blocked"), F.coalesce("categories", none).alias("categories"))

"""How offenses change: steady trends over the years, and holidays against ordinary days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.aggregate import count_by, count_by_scope
from blotter.operators.joins import join_small

# Distance in days of the ordinary days that a holiday is compared with: the same weekday, up to four weeks away.
ORDINARY_DAYS = (-28, -21, -14, -7, 7, 14, 21, 28)


def _median(values: Column) -> Column:
    """The middle of an array of numbers, or the mean of the middle two; null if it is empty."""
    ordered, n = F.sort_array(values), F.size(values)
    at = lambda i: F.get(ordered, F.floor(i).cast("int"))
    return (at((n - 1) / 2) + at(n / 2)) / 2


def offense_trends(typed: DataFrame) -> DataFrame:
    """Which offenses rise or fall over the years: (scope, ofns_desc, n, slope, agreement).

    Each calendar month is compared with the same month of every other year, so seasons don't matter. ``slope`` is the median
    yearly change in monthly complaints (the Theil-Sen estimate), which a few odd months don't move. ``agreement`` is the share of
    pairs that rise less the share that fall. Months without complaints count as 0, rows without a date take no part, and a null
    ``ofns_desc`` stands for all offenses together.

    Rows are counted per month first. A group then fits into one row: an array with a count for each month of the data.
    """
    month = (F.year("cmplnt_fr_dt") * 12 + F.month("cmplnt_fr_dt")).alias("month")
    by_offense = count_by_scope(typed.filter("cmplnt_fr_dt is not null").select("boro_nm", "ofns_desc", month), ["ofns_desc", "month"])
    together = by_offense.groupBy("scope", "month").agg(F.sum("n").alias("n")).select(
        "scope", F.lit(None).cast("string").alias("ofns_desc"), "month", "n")
    span = typed.agg(*(f("cmplnt_fr_dt").alias(f.__name__) for f in (F.min, F.max))).first()
    first, last = (d.year * 12 + d.month if d else 0 for d in span)

    groups = by_offense.unionByName(together).groupBy("scope", "ofns_desc").agg(
        F.sum("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("seen"))
    months = F.transform(F.sequence(F.lit(first), F.lit(last)), lambda m: F.coalesce(F.try_element_at("seen", m), F.lit(0).cast("long")))
    counts = groups.select("scope", "ofns_desc", "n", months.alias("months"))

    def changes(years: int) -> Column:
        """Yearly change between all months that lie ``years`` apart."""
        n = last - first + 1 - 12 * years
        earlier, later = F.slice("months", 1, n), F.slice("months", 12 * years + 1, n)
        return F.zip_with(earlier, later, lambda a, b: (b - a) / F.lit(float(years)))

    apart = [changes(years) for years in range(1, (last - first) // 12 + 1)]
    pairs = counts.select("scope", "ofns_desc", "n", F.concat(F.array().cast("array<double>"), *apart).alias("changes"))
    rising, falling = (F.size(F.filter("changes", test)) for test in (lambda c: c > 0, lambda c: c < 0))
    return pairs.select("scope", "ofns_desc", "n", _median(F.col("changes")).alias("slope"),
                        F.try_divide(rising - falling, F.size("changes")).alias("agreement"))


def holiday_effect(typed: DataFrame, calendar: DataFrame, ordinary: tuple[int, ...] = ORDINARY_DAYS) -> DataFrame:
    """Complaints on holidays against ordinary days around them: (holiday, ofns_desc, n_dates, n, expected, change_pct).

    The ordinary days of a date lie ``ordinary`` days from it, within the data's dates, and are in ``calendar`` under no name.
    ``expected`` adds up their mean daily complaints over the holiday's dates; days without complaints count as 0. Dates outside the
    data or without an ordinary day are left out. A null ``ofns_desc`` stands for all offenses together.

    Only the counts per offense and day meet the calendar, which is broadcast if it is small.
    """
    first, last = typed.agg(F.min("cmplnt_fr_dt"), F.max("cmplnt_fr_dt")).first()
    inside = lambda c: F.col(c).between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    held = calendar.select("holiday", "date").distinct()
    around = (held.filter(inside("date")).select("*", F.explode(F.array(*map(F.lit, ordinary))).alias("away"))
              .select("holiday", "date", F.date_add("date", F.col("away")).alias("day")).filter(inside("day"))
              .join(held.select(F.col("date").alias("day")), "day", "left_anti")
              .withColumn("share", 1 / F.count("*").over(Window.partitionBy("holiday", "date"))))
    dates = around.select("holiday", "date").distinct()
    days = around.select("holiday", "day", "share", F.lit(0).alias("own")).union(
        dates.select("holiday", "date", F.lit(0.0), F.lit(1))).groupBy("holiday", "day").agg(F.sum("share").alias("share"), F.sum("own").alias("own"))

    daily = count_by(typed.filter("cmplnt_fr_dt is not null"), ["ofns_desc", "cmplnt_fr_dt"]).withColumnRenamed("cmplnt_fr_dt", "day")
    together = daily.groupBy("day").agg(F.sum("n").alias("n")).select(F.lit(None).cast("string").alias("ofns_desc"), "day", "n")
    daily = daily.unionByName(together)
    near = join_small(daily, days, ["day"]).select(
        "holiday", "ofns_desc", (F.col("n") * F.col("own")).alias("n"), (F.col("n") * F.col("share")).alias("expected"))
    # Offenses unseen around a holiday have a row, too; a calendar names few holidays, so they fit into one cell.
    names = dates.select("holiday").distinct().agg(F.collect_list("holiday")).scalar()
    unseen = daily.select("ofns_desc").distinct().select(F.explode(names).alias("holiday"), "ofns_desc", F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("expected"))
    sums = near.unionByName(unseen).groupBy("holiday", "ofns_desc").agg(F.sum("n").alias("n"), F.sum("expected").alias("expected"))
    return join_small(sums, count_by(dates, ["holiday"], "n_dates"), ["holiday"]).select(
        "holiday", "ofns_desc", "n_dates", "n", "expected", (F.try_divide(F.col("n") - F.col("expected"), F.col("expected")) * 100).alias("change_pct"))

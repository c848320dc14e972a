"""When complaints happen: hours of the week, surges, forecasts, comparisons with a year before, and employment."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import rules
from blotter.functions.parse import seconds_of_day
from blotter.operators.aggregate import count_by, count_by_scope
from blotter.operators.joins import join_small

HOUR, DAY, WEEK = 3_600, 86_400, 604_800
SURGE_DAYS, SURGE_DEVIATIONS = 28, 3
FORECAST_YEARS = (1, 2, 3)


def incident_hours(typed: DataFrame) -> DataFrame:
    """Complaints per hour of the week, each spread evenly from its start to its end: (scope, weekday, hour, weight).

    A complaint has weight 1. Without a valid end after its start, all of it goes to the hour of its start.

    Only the place in the week and the length matter, so complaints that share both are counted first. Whole weeks give every hour
    the same, which is added up without listing them; what remains of a stretch is shorter than a week.
    """
    start = F.weekday("cmplnt_fr_dt") * DAY + seconds_of_day("cmplnt_fr_tm")
    ended = rules.TIME.passes("cmplnt_to_tm")
    length = (F.datediff("cmplnt_to_dt", "cmplnt_fr_dt").cast("long") * DAY + F.when(ended, seconds_of_day("cmplnt_to_tm")) - seconds_of_day("cmplnt_fr_tm"))
    rows = typed.filter("cmplnt_fr_dt is not null").select(
        "boro_nm", start.cast("long").alias("start"), F.greatest(F.coalesce(length, F.lit(0)), F.lit(0)).alias("length"))
    stretches = count_by(rows, ["boro_nm", "start", "length"])

    first, rest = F.floor(F.col("start") / HOUR), F.col("length") % WEEK
    until = F.col("start") + rest
    hours = F.sequence(first, F.when(rest > 0, F.ceil(until / HOUR) - 1).otherwise(first))
    share = F.when(F.col("length") == 0, 1.0).otherwise(
        (F.least(until, (F.col("h") + 1) * HOUR) - F.greatest("start", F.col("h") * HOUR)) / F.col("length"))
    parts = stretches.filter((F.col("length") == 0) | (rest > 0)).select("*", F.explode(hours).alias("h")).select(
        "boro_nm", (F.col("h") % (WEEK // HOUR)).alias("slot"), (F.col("n") * share).alias("weight"))
    weeks = stretches.filter(F.col("length") >= WEEK).groupBy("boro_nm").agg(
        F.sum(F.col("n") * F.floor(F.col("length") / WEEK) * HOUR / F.col("length")).alias("weight"))
    even = weeks.select("boro_nm", F.explode(F.sequence(F.lit(0), F.lit(WEEK // HOUR - 1)).cast("array<bigint>")).alias("slot"), "weight")
    found = count_by_scope(parts.union(even), ["slot"], weight="weight")
    return found.select("scope", F.floor(F.col("slot") / 24).cast("int").alias("weekday"), (F.col("slot") % 24).cast("int").alias("hour"), F.col("n").alias("weight"))


def precinct_surges(typed: DataFrame, days: int = SURGE_DAYS, deviations: int = SURGE_DEVIATIONS) -> DataFrame:
    """Days on which a precinct had far more complaints than before: (addr_pct_cd, date, n, mean_before, sd_before).

    A day is a surge if its count lies more than ``deviations`` standard deviations above the mean of the ``days`` days before,
    days without complaints included. The first ``days`` days of the data are not judged. The comparison is made in whole numbers, so a
    count that equals the limit is never a surge.
    """
    daily = count_by(typed.filter("cmplnt_fr_dt is not null"), ["addr_pct_cd", "cmplnt_fr_dt"])
    first, last = (daily.agg(f("cmplnt_fr_dt")).scalar() for f in (F.min, F.max))
    calendar = daily.select("addr_pct_cd").distinct().withColumn("date", F.explode(F.sequence(first, last)))
    filled = calendar.join(daily.withColumnRenamed("cmplnt_fr_dt", "date"), ["addr_pct_cd", "date"], "left").select(
        "addr_pct_cd", "date", F.coalesce("n", F.lit(0).cast("long")).alias("n"))
    # One row for each precinct and day: a window is as long as the calendar, however many complaints there are.
    before = Window.partitionBy("addr_pct_cd").orderBy("date").rowsBetween(-days, -1)
    exact = F.col("n").cast("decimal(18, 0)")
    seen = filled.select("*", F.count("*").over(before).alias("judged"), F.sum(exact).over(before).alias("total"),
                         F.sum(exact * exact).over(before).alias("squares")).filter(F.col("judged") == days)
    total, above = F.col("total"), exact * days - F.col("total")
    spread = F.col("squares") * days - total * total
    return seen.filter((above > 0) & (above * above > spread * deviations ** 2)).select(
        "addr_pct_cd", "date", "n", (total.cast("double") / days).alias("mean_before"), (F.sqrt(spread.cast("double")) / days).alias("sd_before"))


def _year_before(day: datetime.date) -> datetime.date:
    """The same date a year earlier; 29 February becomes 28 February."""
    return day.replace(year=day.year - 1, day=28 if (day.month, day.day) == (2, 29) else day.day)


def precinct_period_comparison(typed: DataFrame) -> DataFrame:
    """Recent complaints beside those of the same dates a year earlier: (addr_pct_cd, ofns_desc, period, n_now, n_before, change_pct).

    The periods end on the latest start date: ``week``, ``four_weeks`` and ``year_to_date``. Periods overlap, so each
    row is read once and counted in all that hold it.
    """
    latest = typed.agg(F.max("cmplnt_fr_dt")).first()[0] or datetime.date(1970, 1, 1)
    starts = {"week": latest - datetime.timedelta(6), "four_weeks": latest - datetime.timedelta(27), "year_to_date": latest.replace(month=1, day=1)}
    date = F.col("cmplnt_fr_dt")
    earliest = _year_before(min(starts.values()))
    spans = {name: {"n_now": date.between(start, latest), "n_before": date.between(_year_before(start), _year_before(latest))}
             for name, start in starts.items()}
    counted = typed.filter(date >= earliest).groupBy("addr_pct_cd", "ofns_desc").agg(
        *(F.struct(F.lit(name).alias("period"), *(F.count_if(inside).alias(c) for c, inside in span.items())).alias(name) for name, span in spans.items()))
    rows = counted.select("addr_pct_cd", "ofns_desc", F.inline(F.array(*spans))).filter("n_now + n_before > 0")
    return rows.withColumn("change_pct", F.try_divide(F.col("n_now") - F.col("n_before"), F.col("n_before")) * 100)


def precinct_forecast(typed: DataFrame, spans: tuple[int, ...] = FORECAST_YEARS) -> DataFrame:
    """Complaints expected in each month of the latest year: (addr_pct_cd, month, n, n_year_before, forecast).

    The forecast is learned from earlier years alone. It is a precinct's yearly mean over the last few years, dealt to the months as the whole city's
    complaints fell on them. How many years to take is chosen by forecasting the year before the latest in the same way. A
    precinct without earlier complaints is expected to have none. All of it works on monthly counts.
    """
    date = F.col("cmplnt_fr_dt")
    monthly = typed.filter("cmplnt_fr_dt is not null").groupBy("addr_pct_cd", F.year(date).alias("year"), F.month(date).alias("m")).agg(F.count("*").alias("n"))
    latest = monthly.agg(F.max(F.struct("year", "m"))).scalar()
    oldest = monthly.agg(F.min("year")).scalar()
    targets = monthly.select("addr_pct_cd").distinct().select(
        "addr_pct_cd", F.explode(F.array(latest["year"] - 1, latest["year"])).alias("target"), F.explode(F.sequence(F.lit(1), F.lit(12))).alias("m"))

    past = monthly.withColumn("target", F.explode(F.array(latest["year"] - 1, latest["year"]))).filter("year < target")
    age = F.col("target") - F.col("year")
    years = lambda k: F.least(F.lit(k), F.col("target") - oldest)
    levels = past.groupBy("addr_pct_cd", "target").agg(*(F.coalesce(F.sum(F.when(age <= k, F.col("n"))), F.lit(0)).alias(f"total_{k}") for k in spans))
    season = past.groupBy("target", "m").agg(F.sum("n").alias("month_n")).select(
        "target", "m", (F.col("month_n") / F.sum("month_n").over(Window.partitionBy("target"))).alias("share"))
    actual = monthly.withColumnRenamed("year", "target")
    before = monthly.select("addr_pct_cd", (F.col("year") + 1).alias("target"), "m", F.col("n").alias("n_year_before"))
    rows = (targets.join(levels, ["addr_pct_cd", "target"], "left").join(season, ["target", "m"], "left")
            .join(actual, ["addr_pct_cd", "target", "m"], "left").join(before, ["addr_pct_cd", "target", "m"], "left")
            .fillna(0, ["n", "n_year_before", "share", *(f"total_{k}" for k in spans)])
            .withColumns({f"forecast_{k}": F.coalesce(F.try_divide(F.col(f"total_{k}") * F.col("share"), years(k)), F.lit(0.0)) for k in spans}))
    errors = rows.filter(F.col("target") < latest["year"]).agg(*(F.sum(F.pow(F.col(f"forecast_{k}") - F.col("n"), 2)).alias(f"e{k}") for k in spans))
    best = errors.select(F.array_min(F.array(*(F.struct(F.col(f"e{k}").alias("error"), F.lit(k).alias("years")) for k in spans)))["years"]).scalar()
    forecast = F.coalesce(*(F.when(best == k, F.col(f"forecast_{k}")) for k in spans))
    return rows.filter((F.col("target") == latest["year"]) & (F.col("m") <= latest["m"])).select(
        "addr_pct_cd", F.make_date("target", "m", F.lit(1)).alias("month"), "n", "n_year_before", forecast.alias("forecast"))


def employment_correlation(typed: DataFrame, employment: DataFrame) -> DataFrame:
    """How complaints go along with employment: (scope, ofns_desc, n_months, n, correlation).

    Pearson's correlation between the monthly employment figures and a group's complaints in those months; months without
    complaints count as 0. A null ``ofns_desc`` stands for all offenses together. The correlation is null if there are fewer than two
    months or one side never varies.
    """
    pairs = employment.dropna(subset=["month", "employment"]).select(F.trunc("month", "month").alias("month"), "employment")
    side = pairs.agg(F.count("*").alias("n"), F.avg("employment").alias("mean"), F.min("employment").alias("low"), F.max("employment").alias("high")).first()
    off = F.col("employment") - F.lit(side["mean"] or 0.0)
    squares = pairs.agg(F.coalesce(F.sum(off * off), F.lit(0.0))).first()[0]
    # Months without complaints add nothing to these sums, so no group is filled up with them.
    months = pairs.groupBy("month").agg(F.sum(off).alias("off"), F.count("*").alias("times"))

    rows = typed.select("boro_nm", "ofns_desc", F.trunc("cmplnt_fr_dt", "month").alias("month"))
    by_offense = count_by_scope(rows, ["ofns_desc", "month"])
    together = by_offense.groupBy("scope", "month").agg(F.sum("n").alias("n")).select("scope", F.lit(None).cast("string").alias("ofns_desc"), "month", "n")
    counted = join_small(by_offense.unionByName(together), months, ["month"], "left")
    sums = counted.groupBy("scope", "ofns_desc").agg(
        F.coalesce(F.sum(F.col("n") * F.col("times")), F.lit(0)).alias("n"), F.sum(F.col("n") * F.col("off")).alias("product"),
        F.sum(F.col("n").cast("decimal(18, 0)") * F.col("n") * F.col("times")).alias("squares"))
    spread = F.col("squares") * side["n"] - F.col("n").cast("decimal(18, 0)") * F.col("n")  # times the number of months, exact
    varies = (spread > 0) & F.lit(side["n"] > 1 and side["low"] < side["high"])
    return sums.select("scope", "ofns_desc", F.lit(side["n"]).cast("long").alias("n_months"), "n", F.when(
        varies, F.col("product") / F.sqrt(F.lit(squares) * spread.cast("double") / side["n"])).alias("correlation"))

"""Entry points: every job as a function of ``(spark, data_dir)``.

``data_dir`` is a folder holding the tables as Parquet files
(``complaints_raw.parquet``, ``census_estimates.parquet``,
``employment_raw.parquet``, ``holiday_dates_raw.parquet``). Each function
reads what it needs and returns the result DataFrame lazily, except the
jobs whose purpose is to write (bundle, streams), which write under a new
folder in the session's shared checkpoint folder and return what they wrote.
Reports over the typed view read it from a table stored once per version of
the raw input (see ``stored_typed``); the first such report writes it.
"""

from __future__ import annotations

import hashlib
import inspect

from pyspark.sql import DataFrame, SparkSession

from blotter import profile, schema
from blotter.functions import parse, rules
from blotter.operators import clean as cleaning
from blotter.operators import quality
from blotter.operators import reshape
from blotter.plans import bundle, crosstabs, explore, integrity, places, rankings, repair, reports, spellings, timing, trends
from blotter.session import run_folder
from blotter.sources import sinks, store, tables
from blotter.streaming import jobs as streams


def raw_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw extract of ``data_dir``: 24 text columns, header lines included."""
    return tables.read_complaints(spark, tables.table_path(data_dir, tables.COMPLAINTS_RAW))


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned complaints of ``data_dir`` (computed from the raw extract)."""
    return cleaning.clean_complaints(raw_complaints(spark, data_dir))


# Version of the stored typed table: a digest of the code that cleans and types, so that it
# changes whenever a rule does.
TYPED_VERSION = hashlib.sha256(
    "".join(map(inspect.getsource, (cleaning, parse, rules, profile, schema))).encode()).hexdigest()[:16]


def stored_typed(spark: SparkSession, raw_path: str, fmt: str = "parquet") -> DataFrame:
    """The typed view of the cleaned complaints of ``raw_path``, written once per input version."""
    def build() -> DataFrame:
        raw = tables.read_complaints(spark, raw_path, fmt)
        return cleaning.typed_complaints(cleaning.clean_complaints(raw))

    return store.stored(spark, f"typed-complaints-{fmt}", [raw_path], TYPED_VERSION, build)


def typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed view of the cleaned complaints in ``data_dir``, written once and reused."""
    return stored_typed(spark, tables.table_path(data_dir, tables.COMPLAINTS_RAW))


# Cleaning and profiling.

def clean_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header lines out, rows with an invalid gate cell out, six blank columns filled."""
    return cleaned(spark, data_dir)


def typed_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned complaints with dates, codes and coordinates parsed."""
    return typed(spark, data_dir)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of every cell of every column."""
    return quality.quality_report(raw_complaints(spark, data_dir))


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict counts per column."""
    return quality.quality_summary(raw_complaints(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each gate of the cleaning job, and failing any gate."""
    return cleaning.cleaning_funnel(raw_complaints(spark, data_dir))


def rejected_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows cleaning drops, with the gates each one fails."""
    return cleaning.rejected_complaints(raw_complaints(spark, data_dir))


def rejections_by_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows per combination of failed gates."""
    return cleaning.rejections_by_gates(raw_complaints(spark, data_dir))


def _validate(rule_name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return quality.validate_columns(raw_complaints(spark, data_dir), rule_name)

    job.__name__ = rule_name
    job.__doc__ = f"Per-cell verdicts of {rule_name} over the raw complaints."
    return job


validate_complaint_id = _validate("validate_complaint_id")
validate_dates = _validate("validate_dates")
validate_times = _validate("validate_times")
validate_codes = _validate("validate_codes")
validate_descriptions = _validate("validate_descriptions")
validate_attempt_status = _validate("validate_attempt_status")
validate_law_category = _validate("validate_law_category")
validate_borough = _validate("validate_borough")
validate_precinct = _validate("validate_precinct")
validate_occurrence_location = _validate("validate_occurrence_location")
validate_x_coord = _validate("validate_x_coord")
validate_y_coord = _validate("validate_y_coord")
validate_latitude = _validate("validate_latitude")
validate_longitude = _validate("validate_longitude")
validate_lat_lon = _validate("validate_lat_lon")


# Count reports.

def _report(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(typed(spark, data_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


offense_counts = _report(reports.offense_counts)
detailed_offense_counts = _report(reports.detailed_offense_counts)
year_counts = _report(reports.year_counts)
year_offense_counts = _report(reports.year_offense_counts)
month_counts = _report(reports.month_counts)
month_offense_counts = _report(reports.month_offense_counts)
date_offense_counts = _report(reports.date_offense_counts)
day_counts = _report(reports.day_counts)
day_offense_counts = _report(reports.day_offense_counts)
weekday_counts = _report(reports.weekday_counts)
time_offense_counts = _report(reports.time_offense_counts)
precinct_counts = _report(reports.precinct_counts)
precinct_offense_counts = _report(reports.precinct_offense_counts)
housing_counts = _report(reports.housing_counts)
housing_offense_counts = _report(reports.housing_offense_counts)
park_offense_counts = _report(reports.park_offense_counts)
offense_points = _report(reports.offense_points)
location_counts = _report(reports.location_counts)
offense_counts_plain_labels = _report(reports.offense_counts_plain_labels)

# Rankings.
top_offenses = _report(rankings.top_offenses)
bottom_offenses = _report(rankings.bottom_offenses)
top_detailed_offenses = _report(rankings.top_detailed_offenses)
bottom_detailed_offenses = _report(rankings.bottom_detailed_offenses)
top_precincts = _report(rankings.top_precincts)
bottom_precincts = _report(rankings.bottom_precincts)
top_precinct_offenses = _report(rankings.top_precinct_offenses)
bottom_precinct_offenses = _report(rankings.bottom_precinct_offenses)
top_housing = _report(rankings.top_housing)
bottom_housing = _report(rankings.bottom_housing)
top_housing_offenses = _report(rankings.top_housing_offenses)
bottom_housing_offenses = _report(rankings.bottom_housing_offenses)
top_park_offenses = _report(rankings.top_park_offenses)
bottom_park_offenses = _report(rankings.bottom_park_offenses)
top_times = _report(rankings.top_times)
bottom_times = _report(rankings.bottom_times)
top_times_by_half_day = _report(rankings.top_times_by_half_day)
bottom_times_by_half_day = _report(rankings.bottom_times_by_half_day)
bottom_day_offenses = _report(rankings.bottom_day_offenses)
ranked_years = _report(rankings.ranked_years)
ranked_months = _report(rankings.ranked_months)
ranked_days = _report(rankings.ranked_days)
ranked_weekdays = _report(rankings.ranked_weekdays)
watchlist_by_year = _report(rankings.watchlist_by_year)
watchlist_by_month = _report(rankings.watchlist_by_month)
watchlist_by_day = _report(rankings.watchlist_by_day)
hotspots = _report(rankings.hotspots)
approx_hotspots = _report(rankings.approx_hotspots)

# Places and times.
near_repeats = _report(places.near_repeats)
significant_hotspots = _report(places.significant_hotspots)
place_concentration = _report(places.place_concentration)
offense_trends = _report(trends.offense_trends)
incident_hours = _report(timing.incident_hours)
precinct_surges = _report(timing.precinct_surges)
precinct_period_comparison = _report(timing.precinct_period_comparison)
precinct_forecast = _report(timing.precinct_forecast)


# Cross-tabs.

def _watchlist_pivot(period: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return rankings.watchlist_trend(typed(spark, data_dir), period)

    job.__name__ = f"watchlist_{period}_pivot"
    job.__doc__ = f"One row per scope and {period}, one count column per watchlist offense."
    return job


watchlist_year_pivot = _watchlist_pivot("year")
watchlist_month_pivot = _watchlist_pivot("month")
watchlist_day_pivot = _watchlist_pivot("day")


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back, for jobs that read a result more than once."""
    path = run_folder(df.sparkSession, name)
    sinks.write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pivot_ranked_by_offense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top (offense, development) pairs as a cross-tab: one row per scope and development,
    one column per offense that reached the ranking."""
    ranked = kept(rankings.top_housing_offenses(typed(spark, data_dir)), "ranked-housing-offenses")
    return reshape.pivot_ranked_by_offense(ranked, "hadevelopt")


def pivot_ranked_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top offenses as a cross-tab: one row per scope and label, one column per offense code."""
    ranked = kept(rankings.top_offenses(typed(spark, data_dir)), "ranked-offenses")
    return reshape.pivot_ranked_by_code(ranked, "ofns_desc", "ky_cd")


def ranking_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cross-tabs of all offense rankings, written as wide tables and returned cell by cell."""
    return crosstabs.write_crosstabs(typed(spark, data_dir), run_folder(spark, "ranking-crosstabs"))


# Exploration.

def _census(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_census(spark, tables.table_path(data_dir, tables.CENSUS))


def holiday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.holiday_counts(typed(spark, data_dir), explore.holiday_calendar(spark),
                                  bounded=True)


def holiday_counts_user_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    wide = tables.read_holiday_dates(spark, tables.table_path(data_dir, tables.HOLIDAY_DATES_RAW))
    return explore.holiday_counts(typed(spark, data_dir), explore.calendar_from_table(wide))


def holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints on each holiday against those of ordinary days around it."""
    return trends.holiday_effect(typed(spark, data_dir), explore.holiday_calendar(spark))


def rate_per_100k(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.rate_per_100k(typed(spark, data_dir), _census(spark, data_dir))


def rates_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.rates_pivot(rate_per_100k(spark, data_dir))


def single_month_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.single_month_by_year(typed(spark, data_dir), month=2)


def report_delay_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per scope and days between the start and the report, bucketed."""
    return explore.report_delay_counts(typed(spark, data_dir))


def employment_series(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.read_employment_raw(spark, tables.table_path(data_dir, tables.EMPLOYMENT_RAW))
    return explore.employment_series(raw)


def employment_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The correlation of each offense's monthly complaints with the city's employment."""
    return timing.employment_correlation(typed(spark, data_dir), employment_series(spark, data_dir))


def exploration_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole exploration from CSV files: every report in a folder of its own, and all their figures in one table.

    The cleaned complaints and the side tables are written as CSV first, the form in which users keep them.
    """
    run = run_folder(spark, "exploration")
    sinks.write_cleaned(cleaned(spark, data_dir), f"{run}/cleaned")
    for name in (tables.HOLIDAY_DATES_RAW, tables.CENSUS, tables.EMPLOYMENT_RAW):
        sinks.write_cleaned(spark.read.parquet(tables.table_path(data_dir, name)), tables.table_path(run, name, "csv"))
    typed_csv = kept(cleaning.typed_complaints(tables.read_columns(spark, f"{run}/cleaned")), "exploration-typed")
    return write_exploration(typed_csv, run, f"{run}/reports", "csv", employment_header=True)


def write_exploration(typed: DataFrame, side_dir: str, out_dir: str, side_format: str = "parquet", employment_header: bool = False) -> DataFrame:
    """Write the exploration reports to ``out_dir/<report>`` and return all their figures; ``side_dir`` holds the side tables."""
    spark = typed.sparkSession
    path = lambda name: tables.table_path(side_dir, name, side_format)
    reports_by_name = explore.reports_on(
        typed, tables.read_holiday_dates(spark, path(tables.HOLIDAY_DATES_RAW), side_format), tables.read_census(spark, path(tables.CENSUS), side_format),
        tables.read_employment_raw(spark, path(tables.EMPLOYMENT_RAW), side_format, employment_header))
    written = {}
    for name, report in reports_by_name.items():
        sinks.write_table(report, f"{out_dir}/{name}")
        written[name] = spark.read.schema(report.schema).parquet(f"{out_dir}/{name}")
    return explore.figures(written)


# Integrity reports.

def duplicate_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaint numbers that occur on more than one cleaned row."""
    return integrity.duplicate_complaints(cleaned(spark, data_dir))


def latest_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned complaints with one row per complaint number, the latest report."""
    return integrity.latest_complaints(cleaned(spark, data_dir))


def precinct_borough_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precincts recorded under more than one borough."""
    return integrity.precinct_borough_mismatch(typed(spark, data_dir))


def contradictory_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned complaints whose cells contradict each other, written as a quarantine table."""
    return kept(integrity.contradictory_complaints(typed(spark, data_dir)), "contradictory-complaints")


def repaired_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected complaints repaired from other evidence, written apart from the cleaned table."""
    evidence = kept(repair.evidence_counts(cleaned(spark, data_dir)), "repair-evidence")
    return kept(repair.repaired_complaints(rejected_complaints(spark, data_dir), evidence), "repaired-complaints")


def standard_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard spelling of every label; the complaints are written in it, too."""
    return spellings.write_standard_labels(typed(spark, data_dir), run_folder(spark, "standard-labels"))


# Whole-run jobs.

def report_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return bundle.report_totals_check(typed(spark, data_dir))


def count_reports_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    return bundle.count_reports_bundle(typed(spark, data_dir), run_folder(spark, "count-reports"))


# Streams: the raw table's file is the stream source.

def _complaints_source(data_dir: str) -> str:
    return tables.table_path(data_dir, tables.COMPLAINTS_RAW)


def stream_clean_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_folder(spark, "stream-clean")
    streams.run_to_end(streams.start_clean_stream(
        spark, _complaints_source(data_dir), f"{run}/out", f"{run}/checkpoint"))
    return spark.read.schema(schema.RAW_SCHEMA).parquet(f"{run}/out")


def stream_offense_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_folder(spark, "stream-offense-counts")
    streams.run_to_end(streams.start_offense_count_stream(
        spark, _complaints_source(data_dir), f"{run}/out", f"{run}/checkpoint"))
    return streams.latest_result(spark, f"{run}/out").select("scope", "ky_cd", "ofns_desc", "n")


def stream_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_folder(spark, "stream-quality-summary")
    streams.run_to_end(streams.start_quality_summary_stream(
        spark, _complaints_source(data_dir), f"{run}/out", f"{run}/checkpoint"))
    return streams.latest_result(spark, f"{run}/out").select("column_name", "status", "value_type", "n")

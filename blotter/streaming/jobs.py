"""Streaming jobs over complaint extracts that arrive as files.

Each job reads the raw 24-column text schema as a file stream, applies the
same operators as the batch jobs, and keeps its progress in a checkpoint
folder, so a stop and restart resumes without losing or repeating a row.
Nothing is dropped as late: there is no event-time watermark, because every
complaint counts however old its dates are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter import profile, schema
from blotter.functions import rules as R
from blotter.operators.clean import clean_complaints, drop_header_rows, typed_complaints
from blotter.operators.quality import summary_from_counts, verdict_counts


def read_complaint_stream(spark: SparkSession, source: str, files_per_batch: int = 100,
                          fmt: str = "parquet") -> DataFrame:
    """Raw complaint files under ``source`` as a stream, ``files_per_batch`` files at a time.

    ``source`` is a folder that extracts are dropped into, or a single file. Files
    count however old they are beside the newest one, so the checkpoint remembers
    every file for good.
    """
    reader = (spark.readStream.schema(schema.RAW_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .option("maxFileAge", "36500d"))
    if not _is_folder(spark, source):
        # A one-name glob: the file source then lists the parent folder and
        # picks the file, instead of taking the file itself as the base folder.
        parent, name = source.rstrip("/").rsplit("/", 1)
        source = f"{parent}/{{{name}}}"
    if fmt == "csv":
        return reader.option("header", False).option("escape", '"').csv(source)
    return reader.parquet(source)


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a folder, asked of the cluster's file system (or, where the
    session cannot reach it, judged by a file extension on the last path element)."""
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
    except Exception:
        return "." not in path.rstrip("/").rsplit("/", 1)[-1]


def _trigger(writer, until_caught_up: bool):
    return writer.trigger(availableNow=True) if until_caught_up else writer


def start_clean_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                       files_per_batch: int = 100, until_caught_up: bool = True,
                       fmt: str = "parquet") -> StreamingQuery:
    """Append cleaned rows to the Parquet table at ``out_dir`` as extracts arrive.

    The file sink commits each batch in its own log, so readers of ``out_dir``
    see every row exactly once even across restarts.
    """
    cleaned = clean_complaints(read_complaint_stream(spark, source, files_per_batch, fmt))
    writer = (
        cleaned.writeStream.format("parquet").outputMode("append")
        .option("path", out_dir).option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, until_caught_up).start()


def _keep_latest(out_dir: str, shape=None):
    """Write each batch's complete result, which must be small, for ``latest_result`` to read.

    Batches take two folders in turn, so the result before stays whole while one is
    written, and a batch that is run again only replaces itself. A result is one file,
    which appears complete or not at all.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        result = shape(batch) if shape else batch
        (result.withColumn("batch_id", F.lit(batch_id).cast("long")).repartition(1)
         .write.mode("overwrite").parquet(f"{out_dir}/slot={batch_id % 2}"))

    return write


def latest_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest complete result of a stream that keeps a table current in ``out_dir``."""
    results = spark.read.parquet(out_dir)
    newest = results.agg(F.max("batch_id")).first()[0]
    return results.filter(F.col("batch_id") == F.lit(newest)).drop("batch_id", "slot")


def start_offense_count_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                               files_per_batch: int = 100,
                               until_caught_up: bool = True,
                               fmt: str = "parquet") -> StreamingQuery:
    """Keep (scope, ky_cd, ofns_desc, n) current in ``out_dir`` as extracts arrive.

    The running counts live in the state store (one row per scope and
    offense, so state stays small); each batch writes the complete table, which
    makes a replayed batch harmless. Read it with ``latest_result``.
    """
    typed = typed_complaints(clean_complaints(
        read_complaint_stream(spark, source, files_per_batch, fmt)))
    rows = typed.select(
        F.explode(F.array(F.lit(profile.ALL_SCOPE), F.col("boro_nm"))).alias("scope"),
        "ky_cd", "ofns_desc",
    )
    counts = rows.groupBy("scope", "ky_cd", "ofns_desc").agg(F.count(F.lit(1)).alias("n"))
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_keep_latest(out_dir))
    )
    return _trigger(writer, until_caught_up).start()


def start_quality_summary_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                                 files_per_batch: int = 100,
                                 until_caught_up: bool = True,
                                 fmt: str = "parquet") -> StreamingQuery:
    """Keep the per-column verdict counts current in ``out_dir`` as extracts arrive.

    The state is a single row of three counters per column. Read the table with
    ``latest_result``.
    """
    columns = list(schema.COLUMNS)
    raw = drop_header_rows(read_complaint_stream(spark, source, files_per_batch, fmt))
    counts = raw.agg(*verdict_counts(columns, R.COLUMN_RULES))
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_keep_latest(out_dir, lambda b: summary_from_counts(b, columns)))
    )
    return _trigger(writer, until_caught_up).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))

"""Streaming jobs: batches in any split, and a stop and restart, give the batch result."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from blotter.operators import clean, quality
from blotter.plans import jobs, reports
from blotter.streaming import jobs as streams


def _split_input(spark, data_dir, folder, parts):
    """Write the raw table as ``parts`` files (a test-made split of the real rows)."""
    raw = jobs.raw_complaints(spark, data_dir).withColumn("_part", F.abs(F.hash("cmplnt_num",
                                                                               "rpt_dt")) % parts)
    for p in range(parts):
        raw.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/p{p}")
    return [f"{folder}/p{p}" for p in range(parts)]


def _bag(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_clean_stream_restart_gives_batch_result(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    parts = _split_input(spark, data_dir, f"{scratch}/parts", 4)
    source = f"{scratch}/incoming"
    os.makedirs(source)
    for p in parts[:2]:
        os.rename(p, f"{source}/{os.path.basename(p)}")
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    streams.run_to_end(streams.start_clean_stream(spark, source + "/*", out, ckpt,
                                                  files_per_batch=1))
    for p in parts[2:]:
        os.rename(p, f"{source}/{os.path.basename(p)}")
    streams.run_to_end(streams.start_clean_stream(spark, source + "/*", out, ckpt,
                                                  files_per_batch=1))
    streams.run_to_end(streams.start_clean_stream(spark, source + "/*", out, ckpt))
    got = spark.read.parquet(out)
    want = clean.clean_complaints(jobs.raw_complaints(spark, data_dir))
    assert _bag(got) == _bag(want)


def test_count_and_profile_streams_restart(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    parts = _split_input(spark, data_dir, f"{scratch}/parts", 3)
    source = f"{scratch}/incoming"
    os.makedirs(source)
    os.rename(parts[0], f"{source}/p0")
    counts_out, counts_ckpt = f"{scratch}/counts", f"{scratch}/counts-ckpt"
    prof_out, prof_ckpt = f"{scratch}/profile", f"{scratch}/profile-ckpt"
    streams.run_to_end(streams.start_offense_count_stream(spark, source + "/*", counts_out,
                                                          counts_ckpt))
    streams.run_to_end(streams.start_quality_summary_stream(spark, source + "/*", prof_out,
                                                            prof_ckpt))
    for p in parts[1:]:
        os.rename(p, f"{source}/{os.path.basename(p)}")
    streams.run_to_end(streams.start_offense_count_stream(spark, source + "/*", counts_out,
                                                          counts_ckpt))
    streams.run_to_end(streams.start_quality_summary_stream(spark, source + "/*", prof_out,
                                                            prof_ckpt))
    raw = jobs.raw_complaints(spark, data_dir)
    typed = clean.typed_complaints(clean.clean_complaints(raw))
    assert _bag(streams.latest_result(spark, counts_out).select("scope", "ky_cd", "ofns_desc", "n")) == _bag(
        reports.offense_counts(typed))
    assert _bag(streams.latest_result(spark, prof_out)) == _bag(quality.quality_summary(raw))


def test_a_write_that_fails_halfway_leaves_the_last_result(spark, scratch):
    out = f"{scratch}/current"
    write = streams._keep_latest(out)
    for batch_id in range(3):
        write(spark.range(batch_id + 1), batch_id)
    with pytest.raises(Exception):
        write(spark.range(9).select(F.raise_error(F.lit("lost")).alias("id")), 3)
    assert streams.latest_result(spark, out).count() == 3
    write(spark.range(4), 3)
    assert _bag(streams.latest_result(spark, out)) == [(0,), (1,), (2,), (3,)]


def test_clean_stream_reads_csv_drops_with_header_lines(spark, scratch):
    from blotter.sources import tables
    from tests.rows import header, odd_rows

    def encode(cells):
        return ",".join("" if c is None else '"' + c.replace('"', '""') + '"' for c in cells)

    source = f"{scratch}/drops"
    os.makedirs(source)
    rows = odd_rows()
    # Two made-up extract files, each starting with its own header line.
    for i, chunk in enumerate((rows[:7], rows[7:])):
        with open(f"{source}/extract-{i}.csv", "w") as f:
            f.write("\n".join(encode(r) for r in [header()] + chunk) + "\n")
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    streams.run_to_end(streams.start_clean_stream(spark, source, out, ckpt, files_per_batch=1,
                                                  fmt="csv"))
    want = clean.clean_complaints(tables.read_complaints(spark, source, fmt="csv"))
    assert _bag(spark.read.parquet(out)) == _bag(want)
    assert want.count() == 10


def test_a_file_much_older_than_the_newest_still_counts(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    parts = _split_input(spark, data_dir, f"{scratch}/parts", 2)
    source = f"{scratch}/incoming"
    os.makedirs(source)
    for n, part in enumerate(parts):
        target = f"{source}/{os.path.basename(part)}"
        os.rename(part, target)
        at = os.path.getmtime(target) - n * 30 * 86_400
        for name in os.listdir(target):
            os.utime(f"{target}/{name}", (at, at))
        streams.run_to_end(streams.start_clean_stream(spark, source + "/*", f"{scratch}/out", f"{scratch}/ckpt"))
    assert _bag(spark.read.parquet(f"{scratch}/out")) == _bag(clean.clean_complaints(jobs.raw_complaints(spark, data_dir)))

"""The stored intermediate table: reused while its input is unchanged, rebuilt when it changes."""

from __future__ import annotations

import os

from blotter.sources import store


def test_store_reuses_and_rebuilds(spark, scratch):
    source = f"{scratch}/input"
    spark.range(10).write.parquet(source)
    builds = []

    def build():
        builds.append(1)
        return spark.read.parquet(source).selectExpr("id * 2 AS doubled")

    first = store.stored(spark, "doubled", [source], "v1", build)
    again = store.stored(spark, "doubled", [source], "v1", build)
    assert sorted(r.doubled for r in again.collect()) == list(range(0, 20, 2))
    assert len(builds) == 1 and first.inputFiles() == again.inputFiles()

    spark.range(10, 12).write.mode("append").parquet(source)
    changed = store.stored(spark, "doubled", [source], "v1", build)
    assert len(builds) == 2 and changed.count() == 12
    other_version = store.stored(spark, "doubled", [source], "v2", build)
    assert len(builds) == 3 and other_version.count() == 12


def test_fingerprint_reads_metadata_only(spark, scratch):
    path = f"{scratch}/one.parquet"
    spark.range(3).coalesce(1).write.parquet(path)
    a = store.fingerprint(spark, [path])
    assert a == store.fingerprint(spark, [path])
    os.makedirs(f"{scratch}/other")
    spark.range(4).coalesce(1).write.parquet(f"{scratch}/other/two.parquet")
    assert a != store.fingerprint(spark, [f"{scratch}/other/two.parquet"])


def test_a_replaced_file_of_equal_size_in_a_subfolder_changes_the_fingerprint(spark, scratch):
    folder = f"{scratch}/nested/day=1"
    os.makedirs(folder)
    for at, text in ((1_600_000_000, "old"), (1_600_000_100, "new")):
        with open(f"{folder}/a.txt", "w") as f:
            f.write(text)
        os.utime(f"{folder}/a.txt", (at, at))
        os.utime(folder, (1_600_000_000, 1_600_000_000))
        found = store.fingerprint(spark, [f"{scratch}/nested"])
        if text == "old":
            before = found
    assert found != before

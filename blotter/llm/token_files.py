"""Token-id files: all documents' ids end to end, with Elias-Fano coded document boundaries.

A set of files holds the ids in ascending doc_id order. It is a Parquet folder,
so Spark commits it as a whole on any file system and a lost task is simply run
again. A row is a block of up to ``BLOCK_IDS`` ids:

* shard, block: their order gives the order of the ids
* before: ids of the shard before this block
* n_ids, id_bytes, ids: the concatenated ids, 2 or 4 bytes each, little-endian
* doc_ids: the documents in the block
* ends: where each of them ends in ``ids`` (see ``elias_fano``)
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.elias_fano import EliasFano
from blotter.llm.tokens import vocabulary, worker_encoder
from blotter.session import run_folder

BLOCK_IDS = 1 << 18
END_ID = 0
BLOCK = pa.schema([("shard", pa.int64()), ("block", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()),
                   ("id_bytes", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("ends", pa.binary()), ("ids", pa.binary())])
BLOCK_DDL = ("shard long, block int, before long, n_ids long, id_bytes int, doc_ids array<bigint>, "
             "ends binary, ids binary")


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = END_ID) -> None:
    """Encode every text (null: empty), append ``end_id`` to each, and write them to a new folder.

    Needs doc_id and text; other columns are ignored. Rows that share a doc_id are
    all kept, side by side; rows without one come first.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_json)
        width = 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else 4
        shard, block, before = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int] = []
        parts: list[np.ndarray] = []
        size = 0

        def flush() -> pa.RecordBatch:
            ends = EliasFano.of(np.cumsum([len(p) for p in parts]))
            row = (shard, block, before, size, width, doc_ids, ends.to_bytes(),
                   np.concatenate(parts).astype(f"<u{width}").tobytes())
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, BLOCK)], schema=BLOCK)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(np.frombuffer(encoder.encode(text.as_py()), "<u4"), np.uint32(end_id))
                if parts and size + len(ids) > BLOCK_IDS:
                    yield flush()
                    block, before = block + 1, before + size
                    doc_ids, parts, size = [], [], 0
                doc_ids.append(doc_id)
                parts.append(ids)
                size += len(ids)
        if parts:
            yield flush()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, BLOCK_DDL).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a folder of token-id files: doc_id, start, n_tokens, ids.

    ``start`` counts the ids of all documents before it, ``ids`` are little-endian
    unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCK_DDL).parquet(path)
    # One row a shard, and a shard is a write task's whole output: small enough for one window and every executor.
    sizes = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shard_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("doc_ids", "ends", "ids", "id_bytes", "start")
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, ends, ids, width, start = (batch.column(n)[row].as_py() for n in names)
                bounds, ids = EliasFano.from_bytes(ends), np.frombuffer(ids, f"<u{width}").astype("<u4")
                edges = [0, *map(bounds.select, range(bounds.n))]
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc_ids, pa.int64()), pa.array([start + a for a in edges[:-1]], pa.int64()),
                    pa.array(np.diff(edges), pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()),
                ], names=["doc_id", "start", "n_tokens", "ids"])

    placed = blocks.join(F.broadcast(starts), "shard").select(
        "doc_ids", "ends", "ids", "id_bytes", (F.col("shard_start") + F.col("before")).alias("start"))
    return placed.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def token_files_digest(docs: DataFrame, tokenizer_json: str | None = None) -> DataFrame:
    """Write all documents to token-id files, read them back, and sum up each: its place, length and checksum.

    Columns: doc_id, start, n_tokens, ids_crc32.
    """
    spark = docs.sparkSession
    path = run_folder(spark, "token-files")
    write_token_files(docs, path, tokenizer_json or vocabulary())

    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

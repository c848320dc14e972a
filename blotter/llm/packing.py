"""Best-fit packing of tokenised documents into sequences of a fixed length.

Longest pieces first, each piece goes to the sequence with the smallest gap that
still holds it, or opens a new one. The work is done in bulk:

1. Range-sort the pieces by length across the cluster; a piece's place in that
   order is its rank among pieces of its length.
2. Sweep the lengths from long to short over the gaps, sorted by size. Pieces of
   one length are alike, and so are sequences with one gap, so the sweep matches
   whole runs: the successor of a length is the smallest gap that holds it, and
   ranks decide which piece goes to which sequence of the run. Then the gaps are
   updated and the next length follows.
3. Every task looks up the moves for its own pieces.

The runs number a few thousand at most, by the sequence length and not by the
corpus, so the sweep needs no shuffle and equals the one-by-one algorithm.
"""

from __future__ import annotations

import bisect
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.common import stored, unused
from blotter.llm.tokens import vocabulary, worker_encoder

CAPACITY = 1024
END_ID = 2


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Documents as token ids with an end id, cut into pieces of at most ``capacity``.

    Columns: doc_id, piece (from 0), start (the document's ids before it), length,
    ids (little-endian unsigned 32-bit). Only documents longer than ``capacity`` are
    cut; their first piece takes the remainder. A null text is empty and still has
    its end id. A repeated row is packed as often as it occurs.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_json)
        end = np.asarray([end_id], "<u4").tobytes()
        for batch in batches:
            rows: list[tuple] = []
            size = 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                n = len(ids) // 4
                first = n % capacity or capacity
                edges = [0, *range(first, n + 1, capacity)]
                rows += [(doc_id, k, a, b - a, ids[4 * a:4 * b]) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
                size += len(ids)
                if size > 16 << 20:
                    yield _batch(rows)
                    rows, size = [], 0
            yield _batch(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
    names = ("doc_id", "piece", "start", "length", "ids")
    return pa.RecordBatch.from_arrays(
        [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names=list(names))


def sweep(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best fit for ``counts`` pieces of each length, longest first.

    Returns moves (length, rank, pieces, sequence, offset): the pieces of that length
    with ranks from ``rank`` on go to the sequences from ``sequence`` on, one each, at
    ``offset``.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: runs of (first sequence, how many)
    sizes: list[int] = []  # gaps that have runs, sorted
    moves: list[tuple[int, int, int, int, int]] = []
    opened = 0

    def fill(length: int, rank: int, first: int, many: int, gap: int, each: int) -> None:
        for k in range(each):
            moves.append((length, rank + k * many, many, first, capacity - gap + k * length))
        if left := gap - each * length:
            if not gaps[left]:
                bisect.insort(sizes, left)
            gaps[left].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, many = gaps[gap].pop()
                if not gaps[gap]:
                    sizes.pop(at)
            else:
                gap, first, many = capacity, opened, -(-left // (capacity // length))
                opened += many
            each = gap // length
            full = min(many, left // each)
            if full:
                fill(length, rank, first, full, gap, each)
                rank, left = rank + full * each, left - full * each
            if full < many and left:  # fewer than ``each`` are left: they share one sequence
                fill(length, rank, first + full, 1, gap, left)
                rank, left, full = rank + left, 0, full + 1
            if full < many:
                if not gaps[gap]:
                    bisect.insort(sizes, gap)
                gaps[gap].append((first + full, many - full))
    return moves


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with two more columns: sequence_id and offset (their place in that sequence).

    ``pieces`` has a whole-number column ``length`` from 1 to ``capacity`` and any other
    columns, which are kept; existing columns named sequence_id and offset are replaced.
    Offsets in a sequence leave no gap, and no sequence exceeds ``capacity``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    ties = [c for c in ("doc_id", "piece") if c in pieces.columns]
    part, nth = unused(pieces.columns, "_part"), unused(pieces.columns, "_nth")
    ordered = pieces.repartitionByRange(F.desc("length"), *ties).sortWithinPartitions(F.desc("length"))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, seen = TaskContext.get().partitionId(), 0
        for b in batches:
            n = b.num_rows
            yield pa.RecordBatch.from_arrays(
                [*b.columns, pa.array(np.full(n, here, np.int64)), pa.array(np.arange(seen, seen + n))],
                names=[*b.schema.names, part, nth])
            seen += n

    # Stored, because the places must not change once they are counted.
    schema = T.StructType([*pieces.schema.fields, T.StructField(part, T.LongType()), T.StructField(nth, T.LongType())])
    placed = stored(ordered.mapInArrow(number, schema), "packing-order")
    # In sorted order a length spans few parts: at most one row a part and one a length.
    runs = sorted((r for r in placed.groupBy("length", part).agg(F.min(nth).alias("at"), F.count("*").alias("n")).collect()),
                  key=lambda r: (-r["length"], r[part]))
    counts: dict[int, int] = defaultdict(int)
    for r in runs:
        counts[r["length"]] += r["n"]
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    table = _moves_by_part(runs, sweep(counts, capacity), part)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            parts, at = (b.column(b.schema.get_field_index(c)).to_numpy() for c in (part, nth))
            sequence, offset = np.empty(len(at), np.int64), np.empty(len(at), np.int64)
            for p in np.unique(parts):
                rows, moves = parts == p, table[int(p)]
                k = np.searchsorted(moves[:, 0], at[rows], "right") - 1
                sequence[rows] = moves[k, 1] + at[rows] - moves[k, 0]
                offset[rows] = moves[k, 2]
            keep = [c for c in b.schema.names if c not in (part, nth)]
            yield pa.RecordBatch.from_arrays([*(b.column(b.schema.get_field_index(c)) for c in keep),
                                              pa.array(sequence), pa.array(offset)], names=[*keep, "sequence_id", "offset"])

    return placed.mapInArrow(place, T.StructType([
        *pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]))


def _moves_by_part(runs: list, moves: list[tuple], part: str) -> dict[int, np.ndarray]:
    """For each part, rows of (first place, its sequence, offset), sorted by place."""
    by_length: dict[int, list[tuple]] = defaultdict(list)
    for length, rank, many, sequence, offset in moves:
        by_length[length].append((rank, many, sequence, offset))
    out: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    before: dict[int, int] = defaultdict(int)
    for r in runs:
        length, low = r["length"], before[r["length"]]
        high = before[length] = low + r["n"]
        ranked = by_length[length]
        k = max(0, bisect.bisect_right(ranked, low, key=lambda m: m[0]) - 1)
        while k < len(ranked) and ranked[k][0] < high:
            rank, many, sequence, offset = ranked[k]
            start = max(rank, low)
            out[r[part]].append((r["at"] + start - low, sequence + start - rank, offset))
            k += 1
    return {p: np.asarray(sorted(rows), np.int64) for p, rows in out.items()}


def packed_documents(docs: DataFrame, tokenizer_json: str | None = None) -> DataFrame:
    """Whole documents packed for training: every piece with its ids, sequence_id and offset."""
    return pack(stored(token_pieces(docs, tokenizer_json or vocabulary()), "packing-pieces"))


def packing_digest(docs: DataFrame, tokenizer_json: str | None = None) -> DataFrame:
    """Where every piece went, with a checksum of its ids instead of the ids themselves.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    """
    pieces = token_pieces(docs, tokenizer_json or vocabulary())
    return pack(stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "packing-pieces"))

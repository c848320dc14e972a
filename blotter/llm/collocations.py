"""Phrase collocations: word runs of two to four words that occur together more than their parts suggest.

Texts become blocks of word numbers. For each length in turn, every block counts its phrases
in a counting quotient filter (see ``quotient_filter``; single words in plain lists). Each filter is cut by the keys' top
bits, and equal ranges of all blocks are merged. The merged range knows which phrases are frequent, and
sends each block one number for each of its entries. A longer phrase is counted only where
both shorter ones inside it are frequent. A key is always one 64-bit number: the frequent phrase that it
begins with, and its last word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm import quotient_filter as qf
from blotter.llm.common import stored

LEAST_COUNT = 30
LONGEST = 4
TOP = 2000
#: A candidate goes if a longer one around it has at least this share of its count.
COVERED_PERCENT = 80
SCORE_SCALE = 2_000_000
UNKNOWN_LANGUAGE = "und"

BLOCK_WORDS, HELD_WORDS = 1 << 18, 1 << 21
PART_WORDS = 1 << 20
#: Blocks in one stored file; each has up to 3 MB.
FILE_BLOCKS = 8
SLICE_BYTES = 1 << 21
#: Bits of a key for its last word; the others number the frequent phrase before it.
WORD_BITS = 28

BREAK = b"\xff"  # never part of UTF-8
SEPARATORS = b".,;:!?\n\x0b\x0c\r"
FOLD = bytes.maketrans(bytes(range(65, 91)) + SEPARATORS, bytes(range(97, 123)) + BREAK * len(SEPARATORS))


def _slices(folded: bytes) -> Iterator[bytes]:
    """A text in parts that end between pieces."""
    start = 0
    while len(folded) - start > SLICE_BYTES and (stop := folded.find(BREAK, start + SLICE_BYTES)) >= 0:
        yield folded[start:stop]
        start = stop
    yield folded[start:]


def word_blocks(docs: DataFrame) -> DataFrame:
    """Texts as blocks of word numbers, each of one language.

    Columns: block, lang, n_words; its distinct words in the order of their checksums, as packed arrays
    hashes, lengths, words and counts; and codes: 32-bit numbers in reading order, 0 between pieces and otherwise the
    place of the word in that list, from 1.
    """
    schema = pa.schema([("block", pa.int64()), ("lang", pa.string()), ("n_words", pa.int64())]
                       + [(c, pa.binary()) for c in ("hashes", "lengths", "words", "counts", "codes")])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = count(TaskContext.get().partitionId() << 32)

        class Held:
            """A block in the making."""

            def __init__(self):
                self.codes: dict[bytes, int] = defaultdict(count().__next__)
                self.codes[BREAK]
                self.parts: list[np.ndarray] = []
                self.size = 0

        held: dict[str, Held] = defaultdict(Held)

        def finish(lang: str) -> pa.RecordBatch:
            block = held.pop(lang)
            words = list(block.codes)[1:]
            hashes = np.fromiter(map(crc32, words), np.uint32, len(words))
            order = np.argsort(hashes, kind="stable")
            numbers = np.concatenate(block.parts)
            place = np.zeros(len(words) + 1, np.int32)
            place[order + 1] = np.arange(1, len(words) + 1)
            counts = np.bincount(numbers, minlength=len(words) + 1)[1:]
            words = [words[i] for i in order.tolist()]
            row = (next(number), lang, int(counts.sum()), hashes[order].tobytes(), np.fromiter(map(len, words), np.int32, len(words)).tobytes(),
                   b"".join(words), counts[order].tobytes(), place[numbers].tobytes())
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for part in _slices(text.as_py().translate(FOLD)):
                    found = part.replace(BREAK, b" \xff ").split()
                    found.append(BREAK)
                    block = held[lang]
                    block.parts.append(np.fromiter(map(block.codes.__getitem__, found), np.int32, len(found)))
                    block.size += len(found)
                    if block.size >= BLOCK_WORDS:
                        yield finish(lang)
                    elif sum(b.size for b in held.values()) >= HELD_WORDS:  # very many languages
                        yield finish(max(held, key=lambda k: held[k].size))
        for lang in list(held):
            yield finish(lang)

    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)), F.col("text").cast("binary")).dropna()
    return texts.mapInArrow(code, "block long, lang string, n_words long, hashes binary, lengths binary, words binary, counts binary, codes binary")


def _words(lengths: bytes, words: bytes) -> pa.Array:
    """Packed words as an array."""
    offsets = np.append(np.int64(0), np.cumsum(np.frombuffer(lengths, np.int32), dtype=np.int64))
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(words)])


def _packed(words: pa.Array) -> tuple[bytes, bytes]:
    """``_words`` backwards."""
    return pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int32).tobytes(), b"".join(words.to_pylist())


WORD_SECTION = "lang string, part long, block long, lengths binary, words binary, counts binary"
MERGED_WORDS = "lang string, part long, block long, n long, ids binary, lengths binary, words binary, counts binary"


def _word_sections(blocks: DataFrame, bits: int) -> DataFrame:
    """Each block's words and counts, cut into 2^bits ranges of their checksums."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block, lang, hashes, lengths, words, counts = (c[row].as_py() for c in batch.columns)
                parts = (np.frombuffer(hashes, np.uint32).astype(np.int64) << bits) >> 32
                starts = np.flatnonzero(np.append(len(parts) > 0, parts[1:] != parts[:-1])[:len(parts)])
                ends = np.append(starts[1:], len(parts)).astype(np.int64)
                edges = np.append(0, np.cumsum(np.frombuffer(lengths, np.int32), dtype=np.int64))
                rows = [(lang, int(parts[a]), block, lengths[4 * a:4 * b], words[edges[a]:edges[b]], counts[8 * a:8 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                kinds = {"lang": pa.string(), "part": pa.int64(), "block": pa.int64(), "lengths": pa.binary(), "words": pa.binary(), "counts": pa.binary()}
                yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds.values())], names=list(kinds))

    return blocks.select("block", "lang", "hashes", "lengths", "words", "counts").mapInArrow(send, WORD_SECTION)


def _merged_words(sections: DataFrame, least: int) -> DataFrame:
    """Each language's ranges of words merged over all blocks, in the form of ``_merged``."""
    def merge(group: pd.DataFrame) -> pd.DataFrame:
        lang, part = group["lang"].iloc[0], int(group["part"].iloc[0])
        coded = pa.concat_arrays([_words(*r) for r in zip(group["lengths"], group["words"])]).dictionary_encode()
        place = coded.indices.to_numpy()
        # Sums of counts are exact as floats up to 2^53.
        totals = np.bincount(place, np.frombuffer(b"".join(group["counts"]), np.int64), len(coded.dictionary)).astype(np.int64)
        frequent = totals >= least
        ids = np.where(frequent, np.cumsum(frequent), 0).astype(np.int32)[place]
        ends = np.cumsum(group["lengths"].map(len).to_numpy()) // 4
        rows = [(lang, part, block, int(stop - start), ids[start:stop].tobytes(), None, None, None)
                for block, start, stop in zip(group["block"], [0, *ends[:-1]], ends)]
        rows.append((lang, part, None, int(frequent.sum()), None, *_packed(coded.dictionary.filter(pa.array(frequent))), totals[frequent].tobytes()))
        return pd.DataFrame(rows, columns=["lang", "part", "block", "n", "ids", "lengths", "words", "counts"]).astype({"block": "Int64"})

    return sections.groupBy("lang", "part").applyInPandas(merge, MERGED_WORDS)


def _frequent_words(merged: DataFrame) -> DataFrame:
    """The frequent words of merged ranges as rows: id, lang, word, n."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, lang, lengths, words, counts = (c[row].as_py() for c in batch.columns)
                words = _words(lengths, words).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(start + np.arange(1, len(words) + 1)), pa.array([lang] * len(words), pa.string()), words,
                                                  pa.array(np.frombuffer(counts, np.int64))], names=["id", "lang", "word", "n"])

    return merged.filter("block is null").select("start", "lang", "lengths", "words", "counts").mapInArrow(
        rows, "id long, lang string, word binary, n long")


def _with_starts(merged: DataFrame, *ranges: str) -> DataFrame:
    """Merged ranges with ``start``, how many frequent entries the ranges before hold."""
    earlier = Window.orderBy(*ranges).rowsBetween(Window.unboundedPreceding, -1)
    starts = merged.filter("block is null").select(*ranges, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    return merged.join(starts, list(ranges))


def _replies(merged: DataFrame) -> DataFrame:
    """What merged ranges answer each block: block, replies (part, start, ids), in the order of its entries."""
    return merged.filter("block is not null").groupBy("block").agg(
        F.array_sort(F.collect_list(F.struct("part", "start", "ids"))).alias("replies"))


def _answered(replies: list[dict]) -> np.ndarray:
    """The number of each entry of a block, 0 where it is not frequent."""
    found = [np.frombuffer(r["ids"], np.int32).astype(np.int64) for r in replies]
    return np.concatenate([np.where(ids > 0, ids + r["start"], 0) for ids, r in zip(found, replies)])


def _ids(column: pa.Array, row: int, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(column[row].as_py(), kind)


def _keys(words: np.ndarray, grams: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases of ``n`` words may start, and their permuted keys; ``grams`` numbers the frequent ones of n - 1 words."""
    at = np.flatnonzero((grams[:-1] > 0) & (grams[1:] > 0))
    keys = (grams[at] << WORD_BITS) | words[at + n - 1]
    return at, qf.permute(keys.astype(np.uint64))


def _state_row(block: pa.Array, words: np.ndarray, grams: np.ndarray, needed: np.ndarray) -> pa.RecordBatch:
    """A block without what is no longer needed; one place of each gap stays, to keep its sides apart."""
    needed = needed | np.append(False, needed[:-1])
    return pa.RecordBatch.from_arrays([block, pa.array([words[needed].astype(np.int32).tobytes()]), pa.array([grams[needed].astype(np.int64).tobytes()])],
                                      names=["block", "words", "grams"])


STATE = "block long, words binary, grams binary"
SECTION = "part long, block long, n long, occupied binary, run_ends binary, remainders binary, counts binary"
MERGED = "part long, block long, n long, ids binary, keys binary, counts binary"


def _sections(state: DataFrame, n: int, bits: int) -> DataFrame:
    """The filter of each block's phrases of ``n`` words, cut into 2^bits ranges of keys."""
    names = [c.split()[0] for c in SECTION.split(", ")]
    kinds = [pa.int64()] * 3 + [pa.binary()] * 4

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                keys, counts = np.unique(_keys(_ids(batch.column(1), row, np.int32), _ids(batch.column(2), row), n)[1], return_counts=True)
                parts = (keys >> np.uint64(64 - bits)).astype(np.int64)
                starts = np.flatnonzero(np.append(True, parts[1:] != parts[:-1])) if len(keys) else []
                rows = [(int(parts[a]), batch.column(0)[row].as_py(), *qf.pack(keys[a:b], counts[a:b], bits))
                        for a, b in zip(starts, [*starts[1:], len(keys)])]
                yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], names=names)

    return state.mapInArrow(send, SECTION)


def _merged(sections: DataFrame, bits: int, least: int) -> DataFrame:
    """Each range of keys merged over all blocks.

    The row without a block lists the ``n`` frequent phrases of the range: keys and counts. The
    others tell a block the place of each of its entries in that list, from 1 (0: not frequent).
    """
    def merge(group: pd.DataFrame) -> pd.DataFrame:
        part = int(group["part"].iloc[0])
        filters = [qf.Filter(*r) for r in group[["n", "occupied", "run_ends", "remainders", "counts"]].itertuples(index=False)]
        keys, totals, place = qf.merge(filters, bits, part)
        frequent = totals >= least
        ids = np.where(frequent, np.cumsum(frequent), 0).astype(np.int32)[place]
        ends = np.cumsum(group["n"].to_numpy())
        rows = [(part, block, int(stop - start), ids[start:stop].tobytes(), None, None)
                for block, start, stop in zip(group["block"], [0, *ends[:-1]], ends)]
        rows.append((part, None, int(frequent.sum()), None, qf.restore(keys[frequent]).tobytes(), totals[frequent].tobytes()))
        return pd.DataFrame(rows, columns=["part", "block", "n", "ids", "keys", "counts"]).astype({"block": "Int64"})

    return sections.groupBy("part").applyInPandas(merge, MERGED)


def _with_replies(state: DataFrame, replies: DataFrame, n: int) -> DataFrame:
    """Blocks whose ``grams`` number the frequent phrases of ``n`` words."""
    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                words, grams = _ids(batch.column(1), row, np.int32), _ids(batch.column(2), row)
                at, keys = _keys(words, grams, n)
                longer = np.zeros_like(grams)
                longer[at] = _answered(batch.column(3)[row].as_py())[np.unique(keys, return_inverse=True)[1]]
                # Only what lies inside frequent phrases is needed further.
                inside = longer > 0
                for _ in range(n - 1):
                    inside = inside | np.append(False, inside[:-1])
                yield _state_row(batch.column(0).slice(row, 1), np.where(inside, words, 0), longer, inside)

    return state.join(replies, "block").select("block", "words", "grams", "replies").mapInArrow(update, STATE)


def _frequent(merged: DataFrame) -> DataFrame:
    """The frequent phrases of merged ranges as rows: id, prefix, word, n."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                keys, counts = _ids(batch.column(1), row), _ids(batch.column(2), row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(batch.column(0)[row].as_py() + np.arange(1, len(keys) + 1)), pa.array(keys >> WORD_BITS),
                     pa.array(keys & ((1 << WORD_BITS) - 1)), pa.array(counts)], names=["id", "prefix", "word_id", "n"])

    return merged.filter("block is null").select("start", "keys", "counts").mapInArrow(
        rows, "id long, prefix long, word_id long, n long")


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """All phrases of one to ``longest`` words that occur ``least`` times or more in their language.

    Returns (phrases, languages): lang, words, n of each phrase; lang and its number of words.
    """
    blocks = stored(word_blocks(docs), "word-blocks", FILE_BLOCKS)
    languages = stored(blocks.groupBy("lang").agg(F.sum("n_words").alias("n_lang")), "language-words")
    total = languages.agg(F.sum("n_lang")).first()[0] or 0
    bits = max(1, int(total // PART_WORDS).bit_length())

    merged = _with_starts(stored(_merged_words(_word_sections(blocks, bits - 1), least), "phrases-1"), "lang", "part")
    words = stored(_frequent_words(merged).select("id", "lang", F.array(F.col("word").cast("string")).alias("words"), "n"), "frequent-1")
    if (words.agg(F.max("id")).first()[0] or 0) >> WORD_BITS:
        raise ValueError(f"more than 2^{WORD_BITS} frequent words; raise the least count")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids = np.append(0, _answered(batch.column(2)[row].as_py()))[np.frombuffer(batch.column(1)[row].as_py(), np.int32)]
                yield _state_row(batch.column(0).slice(row, 1), ids, ids, ids > 0)

    state = stored(blocks.select("block", "codes").join(_replies(merged), "block").mapInArrow(number, STATE), "numbered-blocks", FILE_BLOCKS)
    levels = [words]
    for n in range(2, longest + 1):
        merged = _with_starts(stored(_merged(_sections(state, n, bits), bits, least), f"phrases-{n}"), "part")
        last = words.select(F.col("id").alias("word_id"), F.col("words").alias("last"))
        before = levels[-1].select(F.col("id").alias("prefix"), "lang", "words")
        levels.append(stored(_frequent(merged).join(before, "prefix").join(last, "word_id")
                             .select("id", "lang", F.concat("words", "last").alias("words"), "n"), f"frequent-{n}"))
        if n < longest:
            state = stored(_with_replies(state, _replies(merged), n), f"blocks-{n}", FILE_BLOCKS)
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.union(level)
    return phrases.drop("id"), languages


def collocations(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """The ``top`` collocations of each language: lang, rank, phrase, a, l, r, n, score.

    Words are runs without blanks or tabs, with A-Z in small letters; punctuation and line breaks
    end a piece, and phrases lie within one. ``a`` counts a phrase of two to ``longest`` words that occurs
    ``least`` times or more. Cut in two, its parts occur ``l`` and ``r`` times; the cut with the lowest
    score, SCORE_SCALE * a / (l + r) rounded down, counts (the earliest, if several). ``n`` is the number
    of words in that language. Phrases mostly found inside one longer candidate are left out. Documents
    without a language form one of their own (``und``); a null text is empty, and repeated rows count each time.
    """
    phrases, languages = frequent_phrases(docs, least, longest)
    spelled = phrases.select("lang", "words", F.array_join("words", " ").alias("phrase"), "n")
    candidates = spelled.filter(F.size("words") > 1)

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    size, k = F.size("words"), F.col("k")
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", F.col("n").alias("a"), "k", part(F.lit(1), k).alias("first"), part(k + 1, size - k).alias("rest"))
    counts = spelled.select("lang", "phrase", "n")
    scored = (cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
              .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
              .withColumn("score", F.expr(f"(cast(a as decimal(20, 0)) * {SCORE_SCALE}) div (l + r)")))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # Every shorter run of two words or more inside each candidate.
    inside = candidates.filter(size > 2).select("lang", "words", "n", F.explode(F.sequence(F.lit(2), size - 1)).alias("length")).select(
        "lang", "words", "n", "length", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("start"))
    around = inside.groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("n").alias("around"))
    covered = F.col("around").cast("decimal(20, 0)") * 100 >= F.col("a").cast("decimal(20, 0)") * COVERED_PERCENT
    kept = best.join(around, ["lang", "phrase"], "left").filter(~F.coalesce(covered, F.lit(False)))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.select("*", F.row_number().over(order).alias("rank")).filter(F.col("rank") <= top)
    return ranked.join(languages, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("n_lang").alias("n"),
        F.col("cut.score").cast("long").alias("score"))

"""Language identification by compression.

Each language has a raw-content zstandard dictionary made of its commonest
words. A document is compressed against every dictionary, and the language whose
dictionary makes it smallest wins. Texts are compressed in pieces, each from a
fresh start, so that a long text keeps leaning on the dictionary instead of on
itself; the whole text always counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.common import hashed_share, held_out, unused

UNKNOWN = "und"
#: Documents per language, about, whose words fill the dictionary.
SAMPLE_DOCS = 400
DICTIONARY_BYTES = 16_000
PIECE_CHARS = 4_000
#: Lower levels miss many of the short matches that tell brief texts apart.
LEVEL = 12
#: A text is rejected when the runner-up is within this share of the winner's size.
NARROW_MARGIN = 0.02

WORDS = re.compile(r"[^\W\d_]+")


def _plain(text: str) -> str:
    """The text's words in small letters, one blank apart: what tells languages apart."""
    return " ".join(WORDS.findall(text.lower()))


def language_dictionaries(docs: DataFrame) -> dict[str, bytes]:
    """A dictionary for each value of ``lang``: the commonest words of a random sample of its documents.

    Rows without a language or text and held-out documents are never read. The words of
    about ``SAMPLE_DOCS`` whole documents a language are counted; only those that fit into
    a dictionary reach the driver, whatever the size of the corpus.
    """
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out()).select("doc_id", "lang", "text")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*(F.lit(x) for lang, n in sorted(counts.items()) for x in (lang, SAMPLE_DOCS / n)))
    words = (known.filter(hashed_share("doc_id", seed=5) < share[F.col("lang")])
             .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
             .groupBy("lang", "word").count())
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    common = words.withColumn("rank", rank).filter(F.col("rank") <= DICTIONARY_BYTES // 2).collect()
    ranked: dict[str, list[str]] = {}
    for row in sorted(common, key=lambda r: (r["lang"], r["rank"])):
        ranked.setdefault(row["lang"], []).append(row["word"])
    return {lang: _dictionary(chosen) for lang, chosen in ranked.items()}


def _dictionary(words: list[str]) -> bytes:
    """As many words as fit, the commonest last: matches close to the text are the cheapest. ``words`` starts with it."""
    ends = accumulate(len(word.encode()) + 1 for word in words)
    chosen = [word for word, end in zip(words, ends) if end < DICTIONARY_BYTES]
    return f" {' '.join(reversed(chosen))} ".encode()


class Classifier:
    """Sizes of a text under every language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.languages = sorted(dictionaries)
        self.compressors = []
        for lang in self.languages:
            content = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(
                level=LEVEL, dict_data=content, write_content_size=False, write_checksum=False, write_dict_id=False))

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score (0 to 1, by how much the runner-up is larger), and whether the margin suffices."""
        if not self.languages or text is None or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        plain = _plain(text)
        pieces = [plain[i:i + PIECE_CHARS].encode() for i in range(0, len(plain), PIECE_CHARS)]
        sizes = [sum(len(c.compress(p)) for p in pieces) for c in self.compressors]
        best = min(range(len(sizes)), key=sizes.__getitem__)
        second = min((s for i, s in enumerate(sizes) if i != best), default=2 * sizes[best])
        margin = (second - sizes[best]) / second
        return self.languages[best], min(1.0, margin), margin >= NARROW_MARGIN


def with_language(docs: DataFrame, dictionaries: dict[str, bytes]) -> tuple[DataFrame, str]:
    """``docs`` with one more column, a struct of ``lang``, ``score`` and ``accepted``, and its name.

    A null text, or one without a letter, is ``und`` with score 0 and not accepted;
    so is every text when there is no dictionary.
    """
    @F.pandas_udf("lang string, score double, accepted boolean")
    def language(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classifier = Classifier(dictionaries)
        for batch in texts:
            yield pd.DataFrame([classifier.classify(t) for t in batch], columns=["lang", "score", "accepted"])

    name = unused(docs.columns, "_language")
    return docs.withColumn(name, language("text")), name


def identify_languages(docs: DataFrame) -> DataFrame:
    """The language of every document: doc_id, held_out, lang_pred, score, accepted."""
    found, name = with_language(docs.select("doc_id", "text"), language_dictionaries(docs))
    v = F.col(name)
    return found.select("doc_id", held_out().alias("held_out"), v["lang"].alias("lang_pred"), v["score"].alias("score"),
                        v["accepted"].alias("accepted"))


def keep_identified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose language is clear, with their columns as they are."""
    found, name = with_language(docs, language_dictionaries(docs))
    return found.filter(F.col(name)["accepted"]).drop(name)

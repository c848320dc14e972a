"""Quality rules: a table of thresholds on ratios of a text, judged in Spark expressions only.

Words are runs of characters other than ASCII white space. Every number is
computed inside its row, so nothing is shuffled and no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.common import WORD, WORD_GAP

SYMBOLS = r"[#*$%&|<>]"
SMALL_LETTER, TWO_CAPITALS = r"\p{Ll}", r"\p{Lu}[^\p{Lu}]*\p{Lu}"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# The commonest function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "as", "was", "with", "be", "by", "on",
    "le", "la", "les", "de", "des", "du", "et", "en", "un", "une", "que", "qui", "dans", "pour", "par", "sur", "au",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "sich", "dem", "nicht", "ein", "eine", "ist", "auf",
    "el", "los", "las", "y", "del", "se", "con", "no", "su", "para", "es", "al", "lo", "como", "o",
)


@dataclass(frozen=True)
class Rule:
    """A ratio of a text and the range in which it is acceptable (ends included)."""

    name: str
    ratio: str
    least: float = float("-inf")
    most: float = float("inf")


# Each ratio divides two of the counts that ``text_statistics`` makes.
RULES = (
    Rule("word_length", "word_chars / n_words", 2.0, 14.0),
    Rule("symbols_per_word", "n_symbols / n_words", most=0.3),
    Rule("stop_words", "n_stop_words / n_words", least=0.04),
    Rule("shouting_words", "n_capital_words / n_words", most=0.4),
    Rule("repeated_lines", "n_dup_lines / n_lines", most=0.5),
    Rule("echoed_words", "n_echo_words / n_words", most=0.3),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it.

    Naming the value by a column instead would let Spark copy its expression into every
    use when it moves filters, and into every step of a loop over an array.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _windows(words: Column) -> Column:
    """A hash of each run of REPEAT_WINDOW words, in order."""
    return F.when(
        F.size(words) >= REPEAT_WINDOW,
        F.transform(F.sequence(F.lit(1), F.size(words) - (REPEAT_WINDOW - 1)),
                    lambda i: F.xxhash64(F.slice(words, i, REPEAT_WINDOW))),
    ).otherwise(F.array().cast("array<bigint>"))


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows that occur more than once.

    Sort the windows, keep those equal to a neighbour, and add up what they cover. Texts
    whose windows all differ skip that.
    """
    def covered(starts: Column) -> Column:
        own = F.transform(starts, lambda x, i: F.least(F.lit(REPEAT_WINDOW), F.coalesce(F.get(starts, i + 1) - x, F.lit(REPEAT_WINDOW))))
        return F.aggregate(own, F.lit(0), lambda total, x: total + x)

    def repeated_starts(ranked: Column) -> Column:
        twice = F.filter(ranked, lambda x, i: x["hash"].eqNullSafe(F.get(ranked, i - 1)["hash"])
                         | x["hash"].eqNullSafe(F.get(ranked, i + 1)["hash"]))
        return F.array_sort(F.transform(twice, lambda x: x["at"]))

    ranked = F.array_sort(F.transform(windows, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows),
                  _let(_let(ranked, repeated_starts), covered)).otherwise(0)


def text_statistics(text: str | Column = "text") -> Column:
    """A struct of counts of a whole text; null counts as an empty one.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (lines
    with a word), ``n_dup_lines`` (those equal to an earlier one), ``n_repeat_words``
    (words inside an 8-word window that occurs again in the text, its first occurrence
    included), ``n_stop_words``, ``n_echo_words`` (equal to the word before) and
    ``n_capital_words`` (two or more capitals and no small letter).
    """
    whole = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))

    def counts(words: Column, lines: Column) -> Column:
        return F.struct(*(value.cast("long").alias(name) for name, value in {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _let(_windows(words), _repeated_words),
            "n_stop_words": F.size(F.filter(words, lambda x: F.lower(x).isin(*STOP_WORDS))),
            "n_echo_words": F.size(F.filter(words, lambda x, i: x == F.get(words, i - 1))),
            "n_capital_words": F.size(F.filter(words, lambda x: x.rlike(TWO_CAPITALS) & ~x.rlike(SMALL_LETTER))),
        }.items()))

    return _let(F.array_remove(F.split(whole, WORD_GAP), ""), lambda words: _let(
        F.filter(F.split(whole, "\n"), lambda x: x.rlike(WORD)), lambda lines: counts(words, lines)))


def judge(text: str | Column = "text", rules: tuple[Rule, ...] = RULES) -> Column:
    """The counts of a text and the verdict on it, as one struct.

    To the counts it adds ``base_failed`` (under 20 words, or over 30 % of them in
    repeated passages), ``broken_rules`` (the names of the rules whose ratio lies
    outside its range) and ``kept`` (neither). A text without words fails the base.
    """
    def ratio(rule: Rule, counts: Column) -> Column:
        above, below = (x.strip() for x in rule.ratio.split("/"))
        return F.try_divide(counts[above].cast("double"), counts[below].cast("double"))

    def verdict(counts: Column) -> Column:
        failed = (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"])
        broken = F.filter(F.array(*(F.when(~ratio(r, counts).between(r.least, r.most), F.lit(r.name)) for r in rules)),
                          lambda x: x.isNotNull())
        return _let(broken, lambda names: F.struct(
            *(counts[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
            failed.alias("base_failed"), (~failed & (F.size(names) == 0)).alias("kept"), names.alias("broken_rules")))

    return _let(text_statistics(text), verdict)


def quality_rules(docs: DataFrame) -> DataFrame:
    """Counts and verdict of every document: one row per input row.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, broken_rules. Repeated rows give repeated results.
    """
    return docs.select("doc_id", judge().alias("verdict")).select("doc_id", "verdict.*")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text passes, with their columns as they are."""
    return docs.filter(judge()["kept"])

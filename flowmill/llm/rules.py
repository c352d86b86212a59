"""Quality rules: a table of thresholds compiled into one Spark projection.

Every measure is a native expression on one row, so the rules add neither a
shuffle nor Python to a scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmill.llm.batches import free_names

#: White space between words, and characters that count as symbols.
BLANK = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Words in a window whose repetition counts.
REPEAT_WORDS = 8

#: The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "and", "of", "to", "in", "is", "that", "for", "with", "are",
    "der", "die", "und", "das", "von", "ist", "mit", "ein", "zu", "für",
    "le", "la", "les", "et", "des", "un", "une", "du", "est", "que",
    "el", "los", "las", "de", "y", "en", "por", "con", "para", "se",
)

#: Measure, smallest and largest value of a text that is kept (None: no bound).
THRESHOLDS = (
    ("n_words", 20, None),
    ("repeat_share", None, 0.3),
    ("mean_word_chars", 2.0, 15.0),
    ("symbol_share", None, 0.1),
    ("stop_word_share", 0.02, None),
    ("dup_line_share", None, 0.5),
)
#: Columns that ``measures`` adds.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words",
            "repeat_share", "mean_word_chars", "symbol_share", "stop_word_share", "dup_line_share")
#: The first rules of the table, which a text fails before any other counts.
BASE_RULES = ("n_words", "repeat_share")


def word_array(text: Column) -> Column:
    """The words of a text; an empty array for a null or blank one."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), BLANK), lambda w: w != "")


def settled(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns that are computed once, however often later expressions and filters use them.

    The optimizer copies a projection into what refers to it; it does not copy a generator.
    """
    return df.select("*", F.inline(F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))))


def repeated_words(hashes: Column, width: int = REPEAT_WORDS) -> Column:
    """Words that lie in a window of ``width`` words found twice or more, from the words' hashes.

    Sorted with their positions, equal windows are neighbours; the positions
    found are sorted again, and each adds the words up to the next one, a
    window's width at most.  ``hashes`` must be a column, as each window reads
    it anew.
    """
    starts = F.sequence(F.lit(0), F.size(hashes) - width)
    windows = F.sort_array(F.transform(starts, lambda i: F.struct(
        F.xxhash64(F.slice(hashes, i + 1, width)).alias("h"), i.alias("i"))))

    def of_neighbours(ordered: Column) -> Column:
        later, earlier = F.slice(ordered, 2, F.size(ordered)), F.slice(ordered, 1, F.size(ordered) - 1)
        pairs = F.filter(F.arrays_zip(earlier.alias("x"), later.alias("y")), lambda p: p["x"]["h"] == p["y"]["h"])
        return F.sort_array(F.array_distinct(F.concat(F.transform(pairs, lambda p: p["x"]["i"]),
                                                      F.transform(pairs, lambda p: p["y"]["i"]))))

    found = F.when(F.size(hashes) > width, F.element_at(F.transform(F.array(windows), of_neighbours), 1)).otherwise(
        F.array().cast("array<int>"))
    return F.aggregate(found, F.struct(F.lit(0).alias("n"), F.lit(-width).alias("end")), lambda s, i: F.struct(
        (s["n"] + F.least(F.lit(width), i + width - s["end"])).alias("n"), (i + width).alias("end")),
        lambda s: s["n"]).cast("long")


def measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts and ratios that the rules look at; a null text has no word."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    with_word = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))
    words, lines, hashes = free_names(docs, "_words", "_lines", "_hashes")
    split = settled(docs.drop(*MEASURES), {words: word_array(F.col(text_col)), lines: with_word})
    hashed = settled(split, {hashes: F.transform(words, lambda w: F.xxhash64(w))})
    counted = settled(hashed, {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.aggregate(words, F.lit(0), lambda n, w: n + F.length(w)).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": repeated_words(F.col(hashes)),
        "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long"),
    })
    return counted.drop(words, lines, hashes).withColumns({
        "repeat_share": share("n_repeat_words", "n_words"), "mean_word_chars": share("word_chars", "n_words"),
        "symbol_share": share("n_symbols", "word_chars"), "stop_word_share": share("n_stop_words", "n_words"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
    })


def failed(thresholds: tuple) -> Column:
    """True where a measure lies outside its bounds."""
    found = F.lit(False)
    for name, least, most in thresholds:
        if least is not None:
            found = found | (F.col(name) < least)
        if most is not None:
            found = found | (F.col(name) > most)
    return found


def apply_rules(docs: DataFrame, text_col: str = "text", thresholds: tuple = THRESHOLDS) -> DataFrame:
    """Return ``docs`` with its measures, ``base_failed`` and ``kept``.

    ``base_failed`` says that a text fails one of the base rules: fewer words
    than asked for, or too many in repeated windows.  ``kept`` is false then
    and when any other rule fails.  Null, empty and blank texts have no word
    and fail.  Repeated rows are judged alike and an empty table stays empty.
    Columns of ``docs`` that bear the name of a measure are replaced.
    """
    if unknown := {name for name, _, _ in thresholds}.difference(MEASURES):
        raise ValueError(f"unknown measures: {sorted(unknown)}")
    base = tuple(t for t in thresholds if t[0] in BASE_RULES)
    rest = tuple(t for t in thresholds if t[0] not in BASE_RULES)
    return (measures(docs, text_col).withColumn("base_failed", failed(base))
            .withColumn("kept", ~F.col("base_failed") & ~failed(rest)))

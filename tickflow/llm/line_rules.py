"""Line-first cleaning of documents with built-in column functions only.

Every line is judged on its own by punctuation, navigation and boilerplate rules.
Failing lines go; a document that loses too much of its text that way goes as a
whole, and so does one that is too short or repeats itself too much.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Phrases of licence, consent and page-furniture lines, as a regular expression without case.
BOILERPLATE = (
    r"(?i)\b(all rights reserved|licensed under|copyright \(c\)|terms of (use|service)|privacy policy|cookies?\b.{0,40}\b(use|accept|consent|policy)|"
    r"(use|accept|consent)\b.{0,40}\bcookies?|enable javascript|subscribe to|sign up for|click here|read more|log ?in to|share this|powered by)\b"
)


def _count(text: Column, characters: str) -> Column:
    return F.char_length(text) - F.char_length(F.translate(text, characters, ""))


def _words(text: Column) -> Column:
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def line_fails(line: Column) -> Column:
    """True for a line that is symbol noise, shouting, a row of separators or boilerplate.

    A line without a word passes: it carries no text that could be lost.  Only short
    lines count as boilerplate, since a paragraph may well mention a licence.
    """
    length = F.char_length(line)
    # Letters of scripts without case are neither small nor capital; a few, as in "1º", don't make a line quiet.
    capitals, letters = (F.char_length(F.regexp_replace(line, others, "")) for others in (r"\P{Lu}+", r"\P{L}+"))
    rules = [
        _count(line, SYMBOLS + "!") * 12 > length,  # punctuation: over a twelfth of the line are symbols
        line.rlike(r"^\P{Ll}{12,}+$") & (capitals > 0) & (5 * capitals >= 4 * letters),  # capitals only
        line.rlike("[|•»›]") & (_count(line, "|•»›") >= 3),  # navigation: items between separators
        (length < 300) & line.rlike(BOILERPLATE),
    ]
    return reduce(lambda a, b: a | b, rules)


def _repeated_words(docs: DataFrame, words: str, into: str) -> DataFrame:
    """Add the number of words that lie in a three-word window found twice or more in the text.

    Each step is a column of its own, so that none is worked out again per element.
    """
    runs, order, places = f"{into}_runs", f"{into}_order", f"{into}_places"
    starts = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    docs = docs.withColumn(runs, F.transform(starts, lambda x, i: F.xxhash64(x, F.get(words, i + 1), F.get(words, i + 2))))
    repeats = F.size(F.array_distinct(runs)) < F.size(runs)
    docs = docs.withColumn(
        order, F.when(repeats, F.sort_array(F.transform(runs, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))).otherwise(F.array().cast("array<struct<x:bigint,i:int>>"))
    )
    same = lambda x, i: F.coalesce(x["x"] == F.get(order, i - 1)["x"], F.lit(False)) | F.coalesce(x["x"] == F.get(order, i + 1)["x"], F.lit(False))
    docs = docs.withColumn(places, F.sort_array(F.transform(F.filter(order, same), lambda x: x["i"])))
    reach = F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3))))
    return docs.withColumn(into, F.aggregate(reach, F.lit(0).cast("long"), lambda s, x: s + x)).drop(runs, order, places)


def apply_line_rules(docs: DataFrame, text_column: str = "text", most_lost: float = 0.3, least_words: int = 50) -> DataFrame:
    """Clean every text line by line and judge what is left.

    Adds ``clean_text`` (the passing lines), ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``lost`` (share of the word
    characters in failing lines), ``base_failed`` and ``kept``.  ``base_failed`` marks
    fewer than ``least_words`` words or more than half of them in repeated three-word
    windows; ``kept`` also asks that no more than ``most_lost`` of the text was lost.

    A null text counts as empty, which fails.  Columns of these names are replaced.
    """
    text, lines, words = (f"{text_column}_{x}" for x in ("given", "lines", "words"))
    docs = docs.withColumn(text, F.coalesce(F.col(text_column), F.lit("")))
    docs = docs.withColumn(lines, F.split(text, "\n")).withColumn(words, _words(F.col(text)))
    worded = F.filter(lines, lambda x: F.translate(x, WHITE, "") != "")
    docs = (
        docs.withColumn("n_words", F.size(words).cast("long"))
        .withColumn("word_chars", (F.char_length(text) - _count(F.col(text), WHITE)).cast("long"))
        .withColumn("n_symbols", _count(F.col(text), SYMBOLS).cast("long"))
        .withColumn("n_dup_lines", (F.size(worded) - F.size(F.array_distinct(worded))).cast("long"))
        .withColumn("clean_text", F.array_join(F.filter(lines, lambda x: ~line_fails(x)), "\n"))
    )
    docs = _repeated_words(docs, words, "n_repeat_words").drop(words, lines, text)
    left = F.char_length("clean_text") - _count(F.col("clean_text"), WHITE)
    return (
        docs.withColumn("lost", F.when(F.col("word_chars") > 0, 1 - left / F.col("word_chars")).otherwise(0.0))
        .withColumn("base_failed", (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= most_lost))
    )


def document_line_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Line rules and verdict for every document."""
    judged = apply_line_rules(spark.read.parquet(f"{folder}/documents.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost", "clean_text")

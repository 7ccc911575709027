"""Quality rules: repetition inside a document and boilerplate across the documents of a host.

Menus, cookie notices and footers stand in many documents of one host, while
each such document alone looks fine.  Lines are therefore normalised, hashed
and counted over all documents of their host; lines above the limit are removed,
and a document that loses most of its words with them is rejected.

Exact copies of a text count as one document: copying a document does not turn
its lines into boilerplate, and copies are a matter for de-duplication.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.functions.plans import computed_once
from railyard.session import written

_WHITE = " \t\n\x0b\x0c\r"
_SPACES = r"[\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"
#: Length, in words, of the windows that show repetition inside a document.
WINDOW = 8


@dataclass(frozen=True)
class Limits:
    """A line is boilerplate in over ``share`` of its host's documents, and at least ``documents`` of them."""

    share: float = 0.01
    documents: int = 10
    #: What a document must keep of the characters in its lines.
    kept_share: float = 0.5
    min_words: int = 20
    #: Per cent of the words that may stand in repeated windows.
    repeated_percent: int = 30


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(_WHITE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _SPACES))


def _hashed_lines(text: Column) -> Column:
    """Place, size and hash of each line with a word; the hash is blind to letter case, numbers and spacing."""
    line_id = lambda line: F.xxhash64(F.regexp_replace(F.lower(line), r"[\x20\x09-\x0D0-9]+", ""))
    lines = F.transform(F.split(text, "\n"), lambda line, i: F.when(_has_word(line), F.struct(
        i.alias("place"), F.length(line).alias("size"), line_id(line).alias("line_id"))))
    return F.filter(lines, lambda line: line.isNotNull())


def _has_word(line: Column) -> Column:
    return F.btrim(line, F.lit(_WHITE)) != ""


def _repeated_words(windows: Column) -> Column:
    """Words in windows that stand twice or more; ``windows`` are hashes in text order."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # Passed through an array, the sorted windows are computed once.
    starts = F.flatten(F.transform(F.array(placed), lambda s: F.filter(F.transform(s, lambda w, k: F.when(
        (F.get(s, k - 1)["h"] == w["h"]) | (F.get(s, k + 1)["h"] == w["h"]), w["i"])), lambda i: i.isNotNull())))
    covered = F.aggregate(F.array_sort(starts), F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")), lambda so_far, i: F.struct(
        i.alias("last"), (so_far["n"] + F.least(F.lit(WINDOW), i - so_far["last"])).alias("n")), lambda end: end["n"])
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(covered)


def _identified(docs: DataFrame, host: str) -> DataFrame:
    """``docs`` with its host (documents without one share the host '') and the digest of its text."""
    return docs.withColumns({"_host": F.coalesce(F.col(host).cast("string"), F.lit("")),
                             "_text_id": F.unhex(F.md5(F.coalesce("text", F.lit(""))))})


def measured(docs: DataFrame, host: str = "source") -> DataFrame:
    """doc_id, host, text_id, each text's n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, and its hashed lines."""
    text, lines = F.coalesce("text", F.lit("")), F.col("lines")
    parts = computed_once(_identified(docs, host).select(
        "doc_id", F.col("_host").alias("host"), F.col("_text_id").alias("text_id"), _words(text).alias("words"),
        F.filter(F.split(text, "\n"), _has_word).alias("lines"), _hashed_lines(text).alias("hashed_lines"),
        F.regexp_count(text, F.lit(f"[{_SYMBOLS}]")).alias("n_symbols")))
    counted = computed_once(parts.select(
        "doc_id", "host", "text_id", F.size("words").alias("n_words"), F.length(F.array_join("words", "")).alias("word_chars"),
        "n_symbols", (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("words"), "hashed_lines"))
    windows = F.when(F.col("n_words") < WINDOW, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(1), F.col("n_words") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("words", i, WINDOW))))
    whole = computed_once(counted.withColumn("windows", windows).drop("words"))
    return whole.withColumn("n_repeat_words", _repeated_words(F.col("windows"))).select("doc_id", "host", "text_id", *[
        F.col(c).cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")], "hashed_lines")


def boilerplate(rows: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """(host, text_id, places, size): in each text of a host, which lines (from 0) are above the limit, and their characters.

    ``rows`` has ``host``, ``text_id`` and ``hashed_lines``.
    """
    texts = rows.select("host", "text_id", "hashed_lines").dropDuplicates(["host", "text_id"])
    sizes = texts.groupBy("host").agg(F.count("*").alias("texts"))
    found = (texts.select("host", F.explode(F.array_distinct("hashed_lines.line_id")).alias("line_id"))
             .groupBy("host", "line_id").agg(F.count("*").alias("found")).where(F.col("found") >= limits.documents))
    common = found.join(sizes, "host").where(F.col("found") > limits.share * F.col("texts")).select("host", "line_id")
    return (texts.select("host", "text_id", F.inline("hashed_lines")).join(common, ["host", "line_id"], "left_semi")
            .groupBy("host", "text_id").agg(F.collect_list("place").alias("places"), F.sum("size").alias("size")))


def verdicts(docs: DataFrame, host: str = "source", limits: Limits = Limits()) -> DataFrame:
    """What the rules say of each document, one row for each.

    Columns: doc_id, the measures, removed_chars (in lines above the limit),
    base_failed (too short, or too much repetition) and kept.  Null texts count
    as empty; they fail.
    """
    rows = written(measured(docs, host).withColumn("chars", F.aggregate(
        "hashed_lines", F.lit(0).cast("long"), lambda n, line: n + line["size"])), "quality_rules")
    n, removed = F.col("n_words"), F.coalesce("size", F.lit(0))
    failed = (n < limits.min_words) | (100 * F.col("n_repeat_words") > limits.repeated_percent * n)
    return rows.drop("hashed_lines").join(boilerplate(rows, limits), ["host", "text_id"], "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", removed.alias("removed_chars"),
        failed.alias("base_failed"), (~failed & (F.col("chars") - removed >= limits.kept_share * F.col("chars"))).alias("kept"))


def without_boilerplate(docs: DataFrame, host: str = "source", limits: Limits = Limits()) -> DataFrame:
    """``docs``, all columns, with the lines above the limit removed from ``text``; texts without such lines stay as they are."""
    rows = _identified(docs, host)
    marks = boilerplate(written(rows.select(F.col("_host").alias("host"), F.col("_text_id").alias("text_id"), _hashed_lines(
        F.coalesce("text", F.lit(""))).alias("hashed_lines")), "quality_rules"), limits)
    lines = F.split(rows["text"], "\n")
    others = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), marks["places"])
    # Passed through an array, the lines are split once.
    cut = F.flatten(F.transform(F.array(lines), lambda split: F.transform(others, lambda i: F.get(split, i))))
    text = F.when(marks["places"].isNull(), rows["text"]).otherwise(F.array_join(cut, "\n"))
    return (rows.join(marks, (rows["_host"] == marks["host"]) & (rows["_text_id"] == marks["text_id"]), "left")
            .select(*[text.alias(c) if c == "text" else rows[c] for c in docs.columns]))

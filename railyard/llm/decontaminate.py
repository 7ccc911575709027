"""Find benchmark questions in a corpus, also with other numbers and names.

Texts become *templates*: numbers, units of measure and names (capitalised
words) turn into typed placeholders, other words are lower-cased.  A capitalised
word that opens a sentence may be a name or not, so windows with such words are
read both ways.  Windows of eight template words are hash-joined between
benchmark and corpus.  Windows that match at one distance between the two
texts belong together.  Where they hold other values than the question, these
must translate consistently: one value of the question always meets the same
value of the document.  A document is contaminated if such windows cover 13
words of a question, or nearly all words of a shorter one.  If the values do
not translate, so many words in a row with the question's own values still
count.

A filter of fixed size, made from the benchmark's hashes, keeps most corpus
windows from the join; what it lets through by chance, the join removes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.llm import sequences as seq
from railyard.session import written

WINDOW_WORDS = 8
LEAST_WORDS = 13
#: Windows with fewer words that are no placeholders match only with the same values.
LEAST_LITERALS = 4
#: A question with fewer words, such as "True", is only found where it is the whole text.
LEAST_QUESTION = 4
_TOKEN = re.compile(r"\d+(?:[.,:/]\d+)*|[^\W\d_]+(?:['’][^\W\d_]+)*|[.!?\n]")
_UNITS = frozenset("mm cm m km in ft yd mi g kg mg lb oz t l ml cl s ms min h hr hrs sec secs hz khz mhz ghz w kw kwh v a j kj "
                   "pa kpa bar mph kmh px kb mb gb tb eur usd gbp percent metres meters kilometres kilometers miles feet inches "
                   "grams kilograms pounds litres liters seconds minutes hours days weeks months years dollars euros".split())
_STOP, _NUMBER, _UNIT, _NAME, _WORD = range(5)
_KINDS = np.uint64(7)
_FILTER_BITS = 24
_REST_BITS = 64 - _FILTER_BITS


class _Codes(dict):
    """Token -> hash of its lower case, with its kind in the lowest bits."""

    def __missing__(self, token: str) -> int:
        low = token.lower()
        kind = (_STOP if token in ".!?\n" else _NUMBER if token[0].isdigit() else _UNIT if low in _UNITS
                else _NAME if token[0].isupper() and not token.isupper() else _WORD)
        if len(self) >= 200_000:
            self.clear()
        code = self[token] = xxhash.xxh64_intdigest(low) & ~7 | kind
        return code


def _read(text: str | None, codes: _Codes) -> np.ndarray:
    tokens = _TOKEN.findall(text or "")
    return np.fromiter(map(codes.__getitem__, tokens), np.uint64, len(tokens))


def _template(found: np.ndarray, names_open: bool) -> tuple[np.ndarray, np.ndarray]:
    kind = found & _KINDS
    if not names_open:
        opens = np.ones(found.size, bool)
        opens[1:] = kind[:-1] == _STOP
        kind[(kind == _NAME) & opens] = _WORD
    # The unit "in" or "a" is an ordinary word away from a number.
    counted = np.zeros(found.size, bool)
    counted[1:] = kind[:-1] == _NUMBER
    kind[(kind == _UNIT) & ~counted] = _WORD
    value = found & ~_KINDS
    words, value, kind = value[kind != _STOP], value[kind != _STOP], kind[kind != _STOP]
    return np.where(kind == _WORD, seq.mixed(words), kind), np.where(kind == _WORD, np.uint64(0), value)


def template(text: str | None, codes: _Codes, names_open: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(template words, the values that they stand for; 0 for ordinary words).

    ``names_open``: whether capitalised words that open a sentence are names.
    """
    return _template(_read(text, codes), names_open)


def _windows(text: str | None, codes: _Codes, lengths: list[int]):
    """(length, first words, hashes, values, plain) of the template windows.

    Hashes of windows with few ordinary words include their values.  Windows with a capitalised sentence opening come twice, the second time
    with it as a name; only the first are ``plain``.
    """
    found = _read(text, codes)
    _, ordinary = _template(found, False)
    for plain in (True, False):
        words, values = _template(found, not plain)
        exact = np.where(values == 0, words, values)
        literal = np.append(0, np.cumsum(values == 0))
        other = np.append(0, np.cumsum(values != ordinary))
        if not plain and not other[-1]:
            return
        for length in lengths:
            if length < LEAST_QUESTION and words.size != length:
                continue
            for low in range(0, words.size - length + 1, seq.PIECE):
                upto = low + seq.PIECE + length - 1
                at = np.arange(min(upto, words.size) - low - length + 1)
                rich = literal[low + at + length] - literal[low + at] >= min(LEAST_LITERALS, length)
                hashes = seq.stretch_hash(seq.prefix_hashes(words[low:upto]), at, at + length)
                if not rich.all():
                    hashes[~rich] = seq.stretch_hash(seq.prefix_hashes(exact[low:upto]), at[~rich], at[~rich] + length)
                hashes = seq.mixed(hashes) + np.uint64(length)
                kept = np.full(at.size, plain) | (other[low + at + length] > other[low + at])
                yield length, low + at[kept], hashes[kept], values, plain


def _emit(id_name: str, lengths: list[int], filter_: np.ndarray | None):
    """Rows of template windows, with a filter only of those that pass it."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = _Codes()
        for batch in batches:
            rows, hashes, places, sizes, slots, totals, plains = [], [], [], [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                for length, at, h, values, plain in _windows(text, codes, lengths):
                    if filter_ is not None:
                        bit = h >> np.uint64(_REST_BITS)
                        hit = (filter_[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
                        at, h = at[hit], h[hit]
                    rows += [row] * at.size
                    hashes.append(h)
                    places.append(at)
                    sizes += [length] * at.size
                    totals += [values.size] * at.size
                    plains += [plain] * at.size
                    slots += [values[a: a + length].view(np.int64) for a in at]
            if rows:
                keys = batch.select([id_name, "tag"]).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [*keys.columns, pa.array(np.concatenate(hashes).view(np.int64)), pa.array(np.concatenate(places)),
                     pa.array(sizes, pa.int32()), pa.array(totals, pa.int64()), pa.array(slots, pa.list_(pa.int64())),
                     pa.array(plains, pa.bool_())],
                    names=[id_name, "tag", "hash", "place", "size", "words", "slots", "plain"])
    return emit


def _schema(df: DataFrame, id_name: str) -> str:
    return (f"{id_name} {df.schema[id_name].dataType.simpleString()}, tag long, hash long, place long, size int, words long, "
            "slots array<long>, plain boolean")


def _filter(windows: DataFrame) -> np.ndarray:
    """One bit for each value of the hashes' first bits; its size does not depend on the benchmark's."""
    byte = F.shiftrightunsigned("hash", _REST_BITS + 3)
    bit = F.shiftrightunsigned("hash", _REST_BITS).bitwiseAND(7).cast("int")
    table = (windows.select(byte.alias("byte"), F.pow(F.lit(2), bit).cast("int").alias("part"))
             .groupBy("byte").agg(F.bit_or("part").alias("bits")).toPandas())
    out = np.zeros(1 << (_FILTER_BITS - 3), np.uint8)
    out[table["byte"].to_numpy(np.int64)] = table["bits"].to_numpy(np.uint8)
    return out


def _covered(places: Column, size: Column) -> Column:
    """How many words windows of ``size`` words at the sorted ``places`` cover."""
    steps = F.transform(places, lambda p, i: F.least(size.cast("long"), F.coalesce(F.get(places, i + 1) - p, size.cast("long"))))
    return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)


def _longest(places: Column, size: Column) -> Column:
    """How many words in a row windows of ``size`` words at the sorted ``places`` cover at most."""
    start = F.struct(F.lit(0).cast("long").alias("first"), F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("best"))

    def add(run: Column, place: Column) -> Column:
        first = F.when(place <= run["end"], run["first"]).otherwise(place)
        end = place + size
        return F.struct(first.alias("first"), end.alias("end"), F.greatest(run["best"], end - first).alias("best"))

    return F.aggregate(places, start, add, lambda run: run["best"])


def _consistent(pairs: Column) -> Column:
    """Whether every value asked for meets one value only in the distinct ``pairs``."""
    return F.size(pairs) == F.size(F.array_distinct(F.transform(pairs, lambda p: p["asked"])))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, tag, item_id, covered_words, item_words, changed) for each question that a document holds.

    ``benchmark`` has ``item_id`` and ``text``.  ``covered_words`` of the
    question's ``item_words`` are in the document, and ``changed`` tells
    whether a placeholder has another value there.  Null and empty texts match
    nothing, and questions of fewer than ``LEAST_QUESTION`` words only texts of
    just these words; ``tag`` is a hash of the document's text, which tells rows of one
    ``doc_id`` apart; repeated rows count once.
    """
    items = benchmark.select("item_id", "text", F.xxhash64("text").alias("tag")).distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = _Codes()
        for batch in batches:
            n = [template(t, codes)[0].size for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(n, pa.int64())], names=["n"])

    short = items.select("text").mapInArrow(count, "n long").where(f"n > 0 and n < {WINDOW_WORDS}").distinct().collect()
    lengths = sorted({WINDOW_WORDS, *(r.n for r in short)})
    asked = written(items.mapInArrow(_emit("item_id", lengths, None), _schema(items, "item_id"))
                    .where(f"size = {WINDOW_WORDS} or size = words"), "decontaminate")
    rows = docs.select("doc_id", F.xxhash64("text").alias("tag"), "text")
    found = rows.mapInArrow(_emit("doc_id", lengths, _filter(asked)), _schema(rows, "doc_id"))
    question = asked.select("hash", "item_id", F.col("tag").alias("item_tag"), F.col("place").alias("item_place"),
                            F.col("words").alias("item_words"), F.col("slots").alias("item_slots"),
                            F.col("plain").alias("item_plain"))
    # Every word of the question's slots with the word that the document has there, as pairs.
    pairs = F.filter(F.arrays_zip(F.col("item_slots").alias("asked"), F.col("slots").alias("given")), lambda s: s["asked"] != 0)
    together = (found.join(question, "hash")
                .select("doc_id", "tag", "item_id", "item_tag", "item_words", "size", "item_place",
                        (F.col("place") - F.col("item_place")).alias("shift"), pairs.alias("pairs"),
                        (F.col("plain") & F.col("item_plain")).alias("plain"))
                .withColumn("altered", F.exists("pairs", lambda p: p["asked"] != p["given"]))
                .groupBy("doc_id", "tag", "item_id", "item_tag", "item_words", "size", "shift")
                .agg(F.sort_array(F.collect_set("item_place")).alias("places"),
                     F.sort_array(F.collect_set(F.when(~F.col("altered"), F.col("item_place")))).alias("own_places"),
                     F.sort_array(F.collect_set(F.when(F.col("plain") | ~F.col("altered"), F.col("item_place")))).alias("plain_places"),
                     F.array_distinct(F.flatten(F.collect_set(F.when(F.col("altered"), F.col("pairs"))))).alias("pairs"),
                     F.array_distinct(F.flatten(F.collect_set(F.when(F.col("plain") & F.col("altered"), F.col("pairs")))))
                     .alias("plain_pairs")))

    def match(words: Column, verbatim: Column) -> Column:
        return F.struct(words.alias("covered_words"), "item_words", verbatim.alias("verbatim"))

    # Other opening words, such as "This" for "The", must not spoil what matches without them.
    matches = F.array(
        match(_longest(F.col("own_places"), F.col("size")), F.lit(True)),
        F.when(_consistent(F.col("plain_pairs")),
               match(_covered(F.col("plain_places"), F.col("size")), F.size("plain_pairs") == 0)),
        F.when(_consistent(F.col("pairs")), match(_covered(F.col("places"), F.col("size")), F.size("pairs") == 0)))
    enough = F.least(F.lit(LEAST_WORDS), F.ceil(F.col("item_words") * 0.8))
    return (together.withColumn("match", F.array_max(matches))
            .where(F.col("match.covered_words") >= enough)
            .groupBy("doc_id", "tag", "item_id")
            .agg(F.max("match").alias("best"))
            .select("doc_id", "tag", "item_id", "best.covered_words", "best.item_words", (~F.col("best.verbatim")).alias("changed")))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark question; a null text holds none."""
    bad = written(contaminated(docs, benchmark).select(F.col("doc_id").alias("_bad_id"), F.col("tag").alias("_bad_tag")).distinct(),
                  "decontaminate")
    return docs.join(bad, F.col("doc_id").eqNullSafe(F.col("_bad_id")) & (F.xxhash64("text") == F.col("_bad_tag")), "left_anti")

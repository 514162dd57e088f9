"""Benchmark items that occur in documents, exactly or with small edits.

An item of m characters may differ from a passage by ``m // chars_per_error``
edits. It is split into one more piece than that, so at least one piece occurs
unchanged wherever the item does. An Aho-Corasick automaton finds all pieces in
one pass over a text; around each hit the item is verified with Myers'
bit-parallel edit distance.

The items are the query set: they are taken in blocks of at most
``block_chars`` characters, each compared with every document, so memory in a
task is bounded whatever the size of the benchmark.

Both sides are lower-cased and runs of white space count as one space; offsets
refer to that form. Defined cases: null and empty texts and items match nothing;
an item shorter than ``min_chars`` matches only unchanged and as whole words;
repeated items and repeated rows give repeated matches; a null id stays null.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relweave.sources.tables import read_table

MATCH_SCHEMA = "doc_id long, item_id long, errors int, start long, end long"


def normalise(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """``errors + 1`` consecutive pieces of about equal length, with their offsets."""
    cuts = [len(item) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def whole_words(text: str, start: int, end: int) -> bool:
    """Whether a passage neither begins nor ends inside a word."""
    return not any(0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum() for at in (start, end))


def closest_end(item: str, text: str) -> tuple[int, int]:
    """(fewest edits, end) of the passage of ``text`` closest to ``item``: Myers' algorithm."""
    equal: dict[str, int] = {}
    for i, c in enumerate(item):
        equal[c] = equal.get(c, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, errors = full, 0, len(item)
    best = (errors, 0)
    for at, c in enumerate(text, 1):
        eq = equal.get(c, 0)
        vertical = eq | down
        horizontal = (((eq & up) + up) ^ up) | eq
        more, less = down | ~(horizontal | up) & full, up & horizontal
        errors += bool(more & last) - bool(less & last)
        more, less = more << 1 & full, less << 1 & full
        up, down = less | ~(vertical | more) & full, more & vertical
        if errors < best[0]:
            best = (errors, at)
    return best


class Benchmark:
    """A block of items, ready to be searched for in texts."""

    def __init__(self, items: list[tuple[int, str]], chars_per_error: int, min_chars: int):
        self.items, self.min_chars = [], min_chars
        found: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            errors = len(text) // chars_per_error if len(text) >= min_chars else 0
            for at, piece in pieces(text, errors):
                found.setdefault(piece, []).append((len(self.items), at))
            self.items.append((item_id, text, errors))
        self.automaton = ahocorasick.Automaton()
        for piece, places in found.items():
            self.automaton.add_word(piece, (len(piece), places))
        if found:
            self.automaton.make_automaton()
        self.searchable = bool(found)

    def matches(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """(item id, errors, start, end) of the closest passage for each item within its error budget."""
        begins: dict[int, list[int]] = {}
        for end, (length, places) in self.automaton.iter(text) if self.searchable else ():
            for number, at in places:
                begins.setdefault(number, []).append(end + 1 - length - at)
        for number, all_begins in begins.items():
            item_id, item, budget = self.items[number]
            if len(item) < self.min_chars:
                for begin in (b for b in all_begins if whole_words(text, b, b + len(item))):
                    yield item_id, 0, begin, begin + len(item)
                    break
                continue
            best, done = (budget + 1, 0, 0), -1
            for begin in sorted(set(all_begins)):
                low, high = max(0, begin - budget), begin + len(item) + budget
                if high <= done or best[0] == 0:
                    continue
                low = max(low, done - len(item) - 2 * budget) if done > low else low
                errors, end = closest_end(item, text[low:high])
                done = high
                if errors < best[0]:
                    passage = text[low:low + end][::-1][:len(item) + errors]
                    best = errors, low + end - closest_end(item[::-1], passage)[1], low + end
            if best[0] <= budget:
                yield item_id, *best


_ready: tuple[list, Benchmark] | None = None


def _benchmark(shared, chars_per_error: int, min_chars: int) -> Benchmark:
    """The automaton of a broadcast block, built once in each worker."""
    global _ready
    if _ready is None or _ready[0] is not shared.value:
        _ready = shared.value, Benchmark(shared.value, chars_per_error, min_chars)
    return _ready[1]


def blocks(items: DataFrame, id_col: str, text_col: str, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of at most ``block_chars`` characters (or one longer item)."""
    block, size = [], 0
    for item_id, text in items.select(F.col(id_col).cast("long"), text_col).toLocalIterator():
        text = normalise(text)
        if not text:
            continue
        if block and size + len(text) > block_chars:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    if block:
        yield block


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text", chars_per_error: int = 16,
               min_chars: int = 32, block_chars: int = 1_000_000) -> DataFrame:
    """``doc_id, item_id, errors, start, end``: one row for each item in each document that holds it."""
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    found = spark.createDataFrame([], MATCH_SCHEMA)
    for block in blocks(items, item_id_col, item_text_col, block_chars):
        shared = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            benchmark = _benchmark(shared, chars_per_error, min_chars)
            names = ["doc_id", "item_id", "errors", "start", "end"]
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
            for batch in batches:
                hits = [(doc.as_py(), *match) for doc, text in zip(batch.column(0), batch.column(1), strict=True)
                        for match in benchmark.matches(normalise(text.as_py()))]
                columns = zip(*hits, strict=True) if hits else [[]] * 5
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        found = found.unionByName(rows.mapInArrow(search, MATCH_SCHEMA))
    return found


def _is_clean(shared, chars_per_error: int, min_chars: int):
    """A column function: whether a text holds none of the items of a broadcast block."""
    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        benchmark = _benchmark(shared, chars_per_error, min_chars)
        return pd.Series([next(benchmark.matches(normalise(t)), None) is None for t in texts], dtype=bool)

    return clean


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                      item_text_col: str = "text", chars_per_error: int = 16, min_chars: int = 32,
                      block_chars: int = 1_000_000) -> DataFrame:
    """The rows of ``docs`` that hold no item, columns unchanged; each row is decided where it lies."""
    for block in blocks(items, item_id_col, item_text_col, block_chars):
        shared = docs.sparkSession.sparkContext.broadcast(block)
        docs = docs.filter(_is_clean(shared, chars_per_error, min_chars)(F.col(text_col)))
    return docs


def find_items_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items occur in which documents, where, and with how many edits."""
    return find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))

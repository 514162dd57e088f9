"""A hierarchical Pitman-Yor language model and the probability it gives to texts.

Tokens are lower-cased words and one end per text. The context of a token is the
word before it. Each context is a restaurant: its customers are the tokens seen
there, its tables serve words, and every table is a customer of the one parent
restaurant that all contexts share. The parent's tables come from a uniform
distribution over the known words and one unknown. Contexts are addressed by 16
bits of the word's hash, so rare words share restaurants, and a word has at most
65,536 cells (pairs of word and context) however often it occurs.

Seating is sampled by Gibbs sweeps. At first the customers of a cell share one
table. A sweep seats all customers of each cell again, one after the other (large
crowds in groups). The sizes of the restaurants, the cell's own tables included,
are those after the sweep before, which lets all cells be seated in parallel.
After ``burn_in`` sweeps, predictive probabilities are averaged over ``samples``.

On the cluster the cells are spread by word. Sweeps need no shuffle of them and
store nothing: their random numbers are fixed by seed, and a later sweep replays
the earlier ones from the totals of each. Only those totals, one number a
context, pass through the driver. To score a text, its tokens are looked up in a
table of the most frequent cells that every task has. The others are sent to
where their word's cells are, and come back as one sum a text.

Defined cases: a null text counts as empty (one token, the end); a null id is not
learned from; with no training text every token is unknown; long texts are read
whole; equal texts score the same; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relweave.llm.sampling import held_out
from relweave.llm.words import mix, slices, text_groups
from relweave.session import materialize
from relweave.sources.tables import read_table

CONTEXT_BITS = 16
CONTEXTS = 1 << CONTEXT_BITS
END = np.uint64(0xE11D5A3C90B7F400)
SINGLE_SEATS = 32
#: Totals travel in pieces of this many numbers.
PIECE = 1 << 12
#: Bytes of text that a task counts, and looks up, at a time; and the most texts.
COUNT_BYTES, SCORE_BYTES, SCORE_ROWS = 8 << 20, 4 << 20, 1 << 15
CELLS = "part int, words array<long>, runs array<int>, contexts array<short>, counts array<long>"
#: What is asked of the parts, and answered: lists with one row a batch of texts.
LISTS = {"words": pa.int64(), "runs": pa.int32(), "contexts": pa.int16(), "owners": pa.int16(), "known": pa.int32(),
         "base": pa.float64(), "score": pa.float32(), "doc_id": pa.int64(), "held_out": pa.bool_(), "n_tokens": pa.int64()}
RECORDS = ("part int, batch long, words array<long>, runs array<int>, contexts array<short>, owners array<short>, known array<int>, "
           "base array<double>, score array<float>, doc_id array<long>, held_out array<boolean>, n_tokens array<long>")
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def names_of(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def tokens_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word of every token, its context, first token of each text and the end)."""
    parts, counts = [np.zeros(0, dtype=np.uint64)], [np.zeros(1, dtype=np.int64)]
    for first, last, words, _, begins in text_groups([t.lower() for t in texts]):
        parts.append(np.insert(words, begins[1:], END))
        counts.append(np.diff(begins) + 1)
    words = np.concatenate(parts)
    before = np.concatenate([[END], words[:-1]]) if len(words) else words
    return words, (mix(before) >> np.uint64(64 - CONTEXT_BITS)).astype(np.uint16), np.cumsum(np.concatenate(counts))


def add_up(words: np.ndarray, contexts: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Distinct words in order, how many cells each has, and the cells' contexts and summed counts."""
    names, ids = np.unique(words, return_inverse=True)
    keys = ids << CONTEXT_BITS | contexts
    if counts is None:
        keys, counts = np.unique(keys, return_counts=True)
    elif len(keys):
        order = np.argsort(keys)
        keys = keys[order]
        new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        keys, counts = keys[new], np.add.reduceat(counts[order], new)
    return names, np.bincount(keys >> CONTEXT_BITS, minlength=len(names)), (keys & (CONTEXTS - 1)).astype(np.uint16), counts


def by_part(bits: int, names: np.ndarray, runs: np.ndarray, columns: list[np.ndarray]) -> list[pa.Array]:
    """Lists of each of ``2**bits`` parts: its words, the length of each word's run, and the runs of the columns."""
    limits = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    at = np.concatenate([[0], np.searchsorted(names, limits), [len(names)]])
    within = np.concatenate([[0], np.cumsum(runs)])[at]
    pairs = [(at, names.view(np.int64)), (at, runs.astype(np.int32)), *((within, c) for c in columns)]
    return [pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values)) for bounds, values in pairs]


def flat(table: pa.Table, name: str) -> np.ndarray:
    return table[name].combine_chunks().flatten().to_numpy()


def _count(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 0, COUNT_BYTES)):
            words, contexts, _ = tokens_of([t or b"" for t in batch.column(0).to_pylist()])
            names, runs, contexts, counts = add_up(words, contexts)
            lists = by_part(bits, names, runs, [contexts.view(np.int16), counts])
            yield pa.record_batch([pa.array(np.arange(1 << bits, dtype=np.int32)), *lists], names_of(CELLS))
    return run


def _merge(table: pa.Table) -> pa.Table:
    """One row for a part: its cells in order, with all counts added up."""
    words = np.repeat(flat(table, "words"), flat(table, "runs")).view(np.uint64)
    names, runs, contexts, counts = add_up(words, flat(table, "contexts").view(np.uint16), flat(table, "counts"))
    lists = [pa.array([x]) for x in (names.view(np.int64), runs.astype(np.int32), contexts.view(np.int16), counts)]
    return pa.table([table["part"][:1], *lists], names=names_of(CELLS))


def seat(customers: np.ndarray, new_table: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables taken by groups of customers who want the same word.

    The first opens a table; with i seated at t tables the next opens one with
    odds ``new_table : i - discount * t``. Beyond ``SINGLE_SEATS``, customers come in
    groups of a quarter of those seated.
    """
    order = np.argsort(-customers, kind="stable")
    crowd, weight = customers[order], new_table[order]
    tables, seated = np.minimum(crowd, 1).astype(float), 1
    while n := int(np.searchsorted(-crowd, -seated, side="left")):
        coming = np.minimum(1 if seated < SINGLE_SEATS else seated // 4, crowd[:n] - seated)
        chance = weight[:n] / (weight[:n] + seated - discount * tables[:n])
        tables[:n] += rng.random(n) < chance if seated < SINGLE_SEATS else rng.binomial(coming, chance)
        seated += 1 if seated < SINGLE_SEATS else seated // 4
    out = np.empty(len(customers))
    out[order] = tables
    return out


@dataclass
class House:
    """What all restaurants share: the rules, the customers of each context, and the totals after each sweep.

    Totals are the tables of each context, then the parent's customers and tables.
    """

    customers: np.ndarray
    history: list[np.ndarray] = field(default_factory=list)
    discount: float = 0.75
    parent_discount: float = 0.7
    strength: float = 1.0
    seed: int = 23

    @property
    def uniform(self) -> float:
        """Chance of each known word, and of the unknown one, before any text is seen."""
        return 1 / (self.history[0][-1] + 1)

    def new_parent_table(self, totals: np.ndarray) -> float:
        return (self.strength + self.parent_discount * totals[-1]) * self.uniform

    def parent_chance(self, guests: np.ndarray, tables: np.ndarray, totals: np.ndarray) -> np.ndarray:
        return (guests - self.parent_discount * tables + self.new_parent_table(totals)) / (self.strength + totals[-2])

    def new_table(self, totals: np.ndarray) -> np.ndarray:
        return self.strength + self.discount * totals[:CONTEXTS]

    def backing(self, samples: int) -> np.ndarray:
        """By sample and context, the share of the next token that the parent decides."""
        return np.array([self.new_table(totals) / (self.strength + self.customers) for totals in self.history[-samples:]])


class Restaurants:
    """The cells of all words of one part."""

    def __init__(self, part: int, words: np.ndarray, runs: np.ndarray, contexts: np.ndarray, counts: np.ndarray):
        self.part, self.words, self.contexts, self.counts = part, words, contexts, counts
        self.word = np.repeat(np.arange(len(words)), runs)
        self.crowded = np.flatnonzero(counts > 1)

    def per_word(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.word, values, len(self.words)).astype(np.int64)

    def per_context(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.contexts, values, CONTEXTS)

    def seatings(self, house: House, sweeps: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """At first and after each sweep: (tables of each cell, tables and customers of each word in the parent)."""
        tables, parent_tables = np.ones(len(self.counts)), np.ones(len(self.words))
        guests = self.per_word(tables)
        yield tables, parent_tables, guests
        context, word = self.contexts[self.crowded], self.word[self.crowded]
        for number, totals in enumerate(house.history[:sweeps]):
            rng = np.random.default_rng([house.seed, number, self.part])
            parent = house.parent_chance(guests, parent_tables, totals)
            tables = np.ones(len(self.counts))
            tables[self.crowded] = seat(self.counts[self.crowded], house.new_table(totals)[context] * parent[word], house.discount, rng)
            guests = self.per_word(tables)
            parent_tables = seat(guests, np.full(len(guests), house.new_parent_table(totals)), house.parent_discount, rng)
            yield tables, parent_tables, guests

    def totals(self, house: House) -> np.ndarray:
        """This part's share of the totals after one more sweep than the house knows."""
        *_, (tables, parent_tables, guests) = self.seatings(house, len(house.history))
        return np.append(self.per_context(tables), [guests.sum(), parent_tables.sum()])


def restaurants(cells: pa.Table | pa.RecordBatch) -> Restaurants:
    """The restaurants of a row of ``CELLS``, or empty ones."""
    if not cells.num_rows:
        return Restaurants(0, *(np.zeros(0, dtype=t) for t in (np.uint64, np.int32, np.uint16, np.int64)))
    words, runs, contexts, counts = (cells[k][0].values.to_numpy() for k in names_of(CELLS)[1:])
    return Restaurants(cells["part"][0].as_py(), words.view(np.uint64), runs, contexts.view(np.uint16), counts)


class Predictions:
    """Predictive probabilities of one part's words, averaged over the last samples."""

    def __init__(self, rooms: Restaurants, house: House, backing: np.ndarray):
        self.words, self.backing = rooms.words, backing
        self.word_counts = np.append(rooms.per_word(rooms.counts), 0)
        self.keys = rooms.word << CONTEXT_BITS | rooms.contexts
        self.own, self.parent = np.zeros(len(rooms.counts)), np.zeros((len(backing), len(self.words) + 1))
        size = house.strength + house.customers[rooms.contexts]
        known = len(house.history)
        for k, (tables, parent_tables, guests) in enumerate(rooms.seatings(house, known - 1), len(backing) - known):
            if k >= 0:
                totals = house.history[k - len(backing)]
                self.parent[k] = house.parent_chance(np.append(guests, 0), np.append(parent_tables, 0), totals)
                self.own += (rooms.counts - house.discount * tables) / size / len(backing)

    def look_up(self, words: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(count of the word in training, probability of the token); unknown words count 0."""
        at = np.searchsorted(self.words, words)
        at[np.append(self.words, 0)[at] != words] = len(self.words)
        chance = sum(share[contexts] * parent[at] for share, parent in zip(self.backing, self.parent, strict=True)) / len(self.backing)
        keys = at << CONTEXT_BITS | contexts
        cell = np.searchsorted(self.keys, keys)
        seen = np.flatnonzero(np.append(self.keys, -1)[cell] == keys)
        chance[seen] += self.own[cell[seen]]
        return self.word_counts[at], chance


@dataclass
class Common:
    """The most frequent words with their counts, and their most frequent cells with the probabilities."""

    words: np.ndarray
    counts: np.ndarray
    keys: np.ndarray
    chance: np.ndarray

    def look_up(self, words: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(count of the word, probability of the token); 0 where this table doesn't say."""
        at = np.searchsorted(self.words, words)
        at[np.append(self.words, 0)[at] != words] = len(self.words)
        keys = at << CONTEXT_BITS | contexts
        cell = np.searchsorted(self.keys, keys)
        return np.append(self.counts, 0)[at], np.where(np.append(self.keys, -1)[cell] == keys, np.append(self.chance, 0)[cell], 0)


def most_frequent(counts: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` largest counts, in order of place."""
    return np.sort(np.argsort(-counts, kind="stable")[:n])


def records(part: np.ndarray, batch: np.ndarray, lists: dict[str, pa.Array]) -> pa.Table:
    """Rows of ``RECORDS``; lists that are not given are null."""
    columns = [lists[k].cast(pa.list_(t)) if k in lists else pa.nulls(len(part), pa.list_(t)) for k, t in LISTS.items()]
    return pa.table([pa.array(part, pa.int32()), pa.array(batch, pa.int64()), *columns], ["part", "batch", *LISTS])


def _add_pieces(table: pa.Table) -> pa.Table:
    return pa.table([table["piece"][:1], pa.array([flat(table, "totals").reshape(table.num_rows, -1).sum(axis=0)])], names=["piece", "totals"])


class Model:
    """Cells spread over the cluster, the totals of each sweep, and the most frequent cells' predictions."""

    def __init__(self, training: DataFrame, text_col: str = "text", burn_in: int = 3, samples: int = 3,
                 common_words: int = 1 << 17, common_cells: int = 1 << 19):
        self.spark = training.sparkSession
        self.bits = max(6, int(self.spark.conf.get("spark.sql.shuffle.partitions")).bit_length())
        self.cells = materialize(
            training.select(F.col(text_col).cast("binary")).mapInArrow(_count(self.bits), CELLS)
            .filter("size(words) > 0").groupBy("part").applyInArrow(_merge, CELLS))
        self.house = house = House(self._sum_over_parts(lambda rooms: rooms.per_context(rooms.counts), CONTEXTS))
        for _ in range(1 + burn_in + samples):
            house.history.append(self._sum_over_parts(lambda rooms: rooms.totals(house), CONTEXTS + 2))
        self.n_tokens, self.n_types = int(house.customers.sum()), int(house.history[0][-1])
        self.shared = self.spark.sparkContext.broadcast((house, house.backing(samples)))
        self.common = self.spark.sparkContext.broadcast(self._common(common_words >> self.bits, common_cells >> self.bits))

    def _over_parts(self, job: Callable[[Iterator[Restaurants]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
        """Run ``job`` in every task, on the restaurants of its parts."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return job(restaurants(batch.slice(i, 1)) for batch in batches for i in range(batch.num_rows))

        return self.cells.mapInArrow(run, schema)

    def _sum_over_parts(self, numbers: Callable[[Restaurants], np.ndarray], n: int) -> np.ndarray:
        """The sum of ``n`` numbers over all parts, added up in each task first."""
        def job(parts: Iterator[Restaurants]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(n)
            for rooms in parts:
                total += numbers(rooms)
            pieces = [total[at:at + PIECE] for at in range(0, n, PIECE)]
            yield pa.record_batch([pa.array(range(len(pieces)), pa.int32()), pa.array(pieces)], ["piece", "totals"])

        schema, out = "piece int, totals array<double>", np.zeros(n)
        for piece, totals in self._over_parts(job, schema).groupBy("piece").applyInArrow(_add_pieces, schema).collect():
            out[piece * PIECE:(piece + 1) * PIECE] = totals
        return out

    def _common(self, n_words: int, n_cells: int) -> Common:
        """At most ``n_words`` words and ``n_cells`` cells of every part."""
        shared = self.shared

        def job(parts: Iterator[Restaurants]) -> Iterator[pa.RecordBatch]:
            for rooms in parts:
                found = Predictions(rooms, *shared.value)
                words = most_frequent(found.word_counts[:-1], n_words)
                place = np.full(len(rooms.words), -1)
                place[words] = np.arange(len(words))
                cells = np.flatnonzero(place[rooms.word] >= 0)
                cells = cells[most_frequent(rooms.counts[cells], n_cells)]
                _, chance = found.look_up(rooms.words[rooms.word[cells]], rooms.contexts[cells])
                keys = place[rooms.word[cells]] << CONTEXT_BITS | rooms.contexts[cells]
                yield pa.record_batch([pa.array([rooms.part], pa.int32()), *(pa.array([x.tobytes()]) for x in (
                    rooms.words[words], found.word_counts[words], keys, chance))], ["part", "words", "counts", "keys", "chance"])

        columns, before = [[np.zeros(0, dtype=t)] for t in (np.uint64, np.int64, np.int64, np.float64)], 0
        rows = self._over_parts(job, "part int, words binary, counts binary, keys binary, chance binary").collect()
        for _, *values in sorted(rows, key=lambda row: row.part):
            words, counts, keys, chance = (np.frombuffer(v, dtype=c[0].dtype) for v, c in zip(values, columns, strict=True))
            for column, new in zip(columns, (words, counts, keys + (before << CONTEXT_BITS), chance), strict=True):
                column.append(new)
            before += len(words)
        return Common(*map(np.concatenate, columns))

    def score(self, docs: DataFrame, is_held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row."""
        common, shared, bits, n_tokens = self.common, self.shared, self.bits, self.n_tokens
        room = self.n_tokens + self.n_types + 1

        def sums(owner: np.ndarray, n: int, counted: np.ndarray, counts: np.ndarray, done: np.ndarray, chance: np.ndarray) -> dict:
            """By owner: known words and unigram log-probability of ``counted`` tokens, and the model's of those ``done``."""
            return {"known": np.bincount(owner[counted], counts[counted] > 0, n).astype(np.int32),
                    "base": np.bincount(owner[counted], np.log10((counts[counted] + 1) / room), n),
                    "score": np.bincount(owner[done], np.log10(chance[done]), n)}

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            number, parts = TaskContext.get().partitionId() << 32, np.arange(1 << bits)
            few = (whole.slice(at, SCORE_ROWS) for whole in batches for at in range(0, whole.num_rows, SCORE_ROWS))
            for batch in (part for rows in few for part in slices(rows, 2, SCORE_BYTES)):
                n = batch.num_rows
                words, contexts, begins = tokens_of([t or b"" for t in batch.column(2).to_pylist()])
                owner = np.repeat(np.arange(n), np.diff(begins))
                counts, chance = common.value.look_up(words, contexts)
                counted, done = counts > 0, chance > 0
                texts = {"doc_id": batch.column(0), "held_out": batch.column(1), "n_tokens": np.diff(begins), "owners": np.arange(n)}
                texts |= sums(owner, n, counted, counts, done, chance)
                yield from records([number % len(parts)], [number], {
                    k: pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), pa.array(v)) for k, v in texts.items()}).to_batches()
                rest = np.flatnonzero(~done)
                rest = rest[np.argsort(words[rest])]
                names, runs = np.unique(words[rest], return_counts=True)
                # an owner below zero says that the word itself is counted already
                owner = np.where(counted[rest], -1 - owner[rest], owner[rest]).astype(np.int16)
                lists = by_part(bits, names, runs, [contexts[rest].view(np.int16), owner])
                yield from records(parts, np.full(len(parts), number), dict(zip(LISTS, lists, strict=False))).to_batches()
                number += 1

        def answer(asked: pa.Table, cells: pa.Table) -> pa.Table:
            texts, asked = asked.filter(pa.compute.is_null(asked["words"])), asked.filter(pa.compute.is_valid(asked["words"]))
            if not asked.num_rows:
                return texts
            house, backing = shared.value
            found = Predictions(restaurants(cells), house, backing)
            words = np.repeat(flat(asked, "words"), flat(asked, "runs")).view(np.uint64)
            counts, chance = found.look_up(words, flat(asked, "contexts").view(np.uint16))
            marked = flat(asked, "owners").astype(np.int64)
            batch = np.repeat(np.arange(asked.num_rows), pa.compute.list_value_length(asked["owners"]).to_numpy())
            owners, at = np.unique(batch * SCORE_ROWS + np.where(marked < 0, -1 - marked, marked), return_inverse=True)
            bounds = pa.array(np.searchsorted(owners, np.arange(asked.num_rows + 1) * SCORE_ROWS), pa.int32())
            lists = {"owners": owners % SCORE_ROWS} | sums(at, len(owners), marked >= 0, counts, chance > 0, chance)
            return pa.concat_tables([texts, records(asked["part"].to_numpy(), asked["batch"].to_numpy(), {
                k: pa.ListArray.from_arrays(bounds, pa.array(v)) for k, v in lists.items()})])

        def total(table: pa.Table) -> pa.Table:
            ids, held, sizes = (table[k].combine_chunks().flatten() for k in ("doc_id", "held_out", "n_tokens"))
            owners, n = flat(table, "owners"), len(ids)
            known, base, score = (np.bincount(owners, flat(table, k), n) for k in ("known", "base", "score"))
            return pa.table([ids, held, sizes, pa.array(known.astype(np.int64)), pa.array(np.full(n, n_tokens)), pa.array(base),
                             pa.array(score)], names=names_of(SCORES))

        rows = docs.select(F.col(id_col).cast("long"), is_held_out, F.col(text_col).cast("binary"))
        asked = rows.mapInArrow(scan, RECORDS).filter("words is null or size(words) > 0")
        answered = asked.groupBy("part").cogroup(self.cells.groupBy("part")).applyInArrow(answer, RECORDS)
        return answered.groupBy("batch").applyInArrow(total, SCORES)


def score_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of the documents outside the held-out seventh, and a unigram baseline."""
    docs = read_table(spark, folder, "documents")
    kept_back = held_out("doc_id", 7, 2)
    return Model(docs.filter(~kept_back)).score(docs, kept_back)

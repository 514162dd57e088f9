"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. A line's score comes from its own features and those
of its neighbours; transition weights make neighbouring lines agree. Forward-
backward sums give each line's marginal probability of being good, and their
mean, weighted by line length, is the document's raw quality. A logistic curve
fitted on the training documents turns it into the probability of label 1.

Only documents are labelled, so in training each line carries its document's
label. The model is fitted on at most ``max_docs`` labelled documents of at most
``max_lines`` lines; only their line features reach the driver. Every text is
scored whole: the features of one with many lines are made block by block, and
its chain is summed over many stretches of lines at once, which are then joined.

Defined cases: a null text counts as empty; an empty text is one empty line and
gets a score like any other; without labelled documents every score is 0.5;
repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relweave.llm.sampling import held_out, spread_sample
from relweave.llm.words import text_groups
from relweave.sources.tables import read_table

THRESHOLD = 0.7
#: Texts with more lines are scored in blocks of about so many bytes, each read with a few lines around it.
MANY_LINES = 4096
BLOCK_BYTES = 1 << 18
AROUND = 4
OWN = ("upper", "digit", "shout", "symbol", "word_length", "repeated")
WIDTH = 3 * len(OWN) + 1
#: Characters and words of ordinary text that every line is taken to have besides its own, so that a few odd
#: characters don't decide over a short line; a feature of zero is ordinary.
USUAL_CHARS, USUAL_WORDS, USUAL_WORD_LENGTH = 30, 5, 6

_CLASSES = np.zeros((4, 256), dtype=np.float32)
_CLASSES[0, ord("A"):ord("Z") + 1] = 1
_CLASSES[1, ord("0"):ord("9") + 1] = 1
_CLASSES[2, [ord("!"), ord("?")]] = 1
_CLASSES[3, [ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~"]] = 1


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features of all lines, line lengths, first line of each text and the end)."""
    parts, lengths, counts = [], [], []
    for first, last, words, spans, begins in text_groups(texts):
        data = b"\n".join(texts[first:last])
        codes = np.frombuffer(data + b"\n", dtype=np.uint8)
        ends = np.flatnonzero(codes == 10)
        starts = np.concatenate([[0], ends[:-1] + 1])
        size = (ends - starts).astype(np.float32)
        shares = [np.diff(np.concatenate([[0], np.cumsum(row[codes] > 0)[ends]])) / (size + USUAL_CHARS)
                  for row in _CLASSES]
        at = np.searchsorted(spans[0], np.append(starts, len(codes)))
        n_words = np.diff(at)
        begins = begins[(begins > 0) & (begins < len(words))]
        same = np.zeros((2, len(words) + 2), dtype=bool)  # as the word before, and the one before that, in the same text
        same[0, 1:len(words)], same[1, 2:len(words)] = words[1:] == words[:-1], words[2:] == words[:-2]
        same[0, begins] = same[1, begins] = same[1, begins + 1] = False
        again = np.append(0, np.cumsum(same.any(axis=0)[:len(words)]))
        repeated = (again[at[1:]] - again[at[:-1]]) / (n_words + USUAL_WORDS)
        spread = (size - USUAL_WORD_LENGTH * n_words) / (size + USUAL_CHARS)
        own = np.stack([*shares, spread, repeated], axis=1) * 3
        lines = np.add.accumulate([0, *(t.count(b"\n") + 1 for t in texts[first:last])])
        before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
        before[lines[:-1]] = 0
        after[lines[1:] - 1] = 0
        parts.append(np.concatenate([own, before, after, np.ones((len(own), 1))], axis=1))
        lengths.append(size + 1)
        counts.append(np.diff(lines))
    bounds = np.concatenate([[0], np.cumsum(np.concatenate(counts))]) if counts else np.zeros(1, dtype=np.int64)
    if not parts:
        return np.empty((0, WIDTH)), np.empty(0), bounds
    return np.concatenate(parts), np.concatenate(lengths), bounds


def line_blocks(text: bytes) -> Iterator[tuple[bytes, int, int]]:
    """``text`` in blocks of whole lines: (lines, how many of the first are only there to be read along, how many count)."""
    breaks = np.flatnonzero(np.frombuffer(text, dtype=np.uint8) == 10)
    starts = np.append(0, breaks + 1)
    first = 0
    while first < len(starts):
        last = max(int(np.searchsorted(starts, starts[first] + BLOCK_BYTES)), first + 1)
        begin, end = max(first - AROUND, 0), min(last + AROUND, len(starts))
        yield text[starts[begin]:starts[end] - 1 if end < len(starts) else len(text)], first - begin, last - first
        first = last


class LineField:
    """Two-state chain: ``weights`` score a line as good against bad, ``bonds[a, b]`` a step from state a to b."""

    def __init__(self) -> None:
        self.weights = np.zeros(WIDTH)
        self.bonds = np.zeros((2, 2))
        self.curve = (1.0, 0.0)

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(probability that each line is good, expected number of each kind of step): forward-backward over all texts at once."""
        n_lines = np.diff(bounds)
        order = np.argsort(-n_lines, kind="stable")
        first, sizes = bounds[:-1][order], n_lines[order]
        going = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), side="left")
        score = np.clip(features @ self.weights, -30, 30)
        local = np.stack([np.ones(len(score)), np.exp(score)], axis=1)
        local /= local.sum(axis=1, keepdims=True)
        step = np.exp(self.bonds)
        ahead, back = np.empty_like(local), np.ones_like(local)
        for t, n in enumerate(going):
            at = first[:n] + t
            now = local[at] if t == 0 else (ahead[at - 1] @ step) * local[at]
            ahead[at] = now / now.sum(axis=1, keepdims=True)
        steps = np.zeros((2, 2))
        for t in range(len(going) - 1, 0, -1):
            at = first[:going[t]] + t
            weighted = local[at] * back[at]
            previous = weighted @ step.T
            both = ahead[at - 1][:, :, None] * step * weighted[:, None, :]
            steps += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            back[at - 1] = previous / previous.sum(axis=1, keepdims=True)
        good = ahead * back
        return good[:, 1] / good.sum(axis=1), steps

    def chain_marginals(self, score: np.ndarray) -> np.ndarray:
        """Probability that each line is good for one long text, from its lines' scores.

        The lines are cut into stretches of equal length. What a stretch does to
        the state before it is a 2 x 2 matrix; all are built at once, then joined,
        so the steps taken one by one grow with the square root of the lines.
        """
        n, width = len(score), int(len(score)**0.5) + 1
        rows = -(-n // width)
        odds = np.exp(np.append(np.clip(score, -30, 30), np.zeros(rows * width - n))).reshape(rows, width)
        inside = (np.arange(rows * width) < n).reshape(rows, width)
        step = np.exp(self.bonds)

        def move(at: int) -> np.ndarray:
            """Matrices of the lines at one place of all stretches; places past the end change nothing."""
            local = np.stack([np.ones(rows), odds[:, at]], axis=1) / (1 + odds[:, at, None])
            moves = step * local[:, None, :]
            if at == 0:
                moves[0] = local[0]
            return np.where(inside[:, at, None, None], moves, np.eye(2))

        whole = np.broadcast_to(np.eye(2), (rows, 2, 2))
        for at in range(width):
            whole = whole @ move(at)
            whole = whole / whole.sum(axis=(1, 2), keepdims=True)
        ahead, back = np.full((rows, 2), 0.5), np.ones((rows, 2))
        for row in range(1, rows):
            ahead[row] = ahead[row - 1] @ whole[row - 1]
            ahead[row] /= ahead[row].sum()
        for row in range(rows - 1, 0, -1):
            back[row - 1] = whole[row] @ back[row]
            back[row - 1] /= back[row - 1].sum()
        good = np.empty((rows, width))
        for at in range(width):
            ahead = (ahead[:, None, :] @ move(at))[:, 0]
            ahead /= ahead.sum(axis=1, keepdims=True)
            good[:, at] = ahead[:, 1]
        for at in range(width - 1, -1, -1):
            both = good[:, at] * back[:, 1]
            good[:, at] = both / (both + (1 - good[:, at]) * back[:, 0])
            back = (move(at) @ back[:, :, None])[:, :, 0]
            back /= back.sum(axis=1, keepdims=True)
        return good.ravel()[:n]

    def long_quality(self, text: bytes) -> float:
        """Length-weighted mean marginal of a text with many lines."""
        scores, lengths = [], []
        for block, skip, count in line_blocks(text):
            features, size, _ = line_features([block])
            scores.append(features[skip:skip + count] @ self.weights)
            lengths.append(size[skip:skip + count])
        length = np.concatenate(lengths)
        return float(self.chain_marginals(np.concatenate(scores)) @ length / length.sum())

    def raw_quality(self, features: np.ndarray, lengths: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Length-weighted mean marginal of each text."""
        good, _ = self.marginals(features, bounds)
        return np.add.reduceat(good * lengths, bounds[:-1]) / np.add.reduceat(lengths, bounds[:-1])

    def train(self, features: np.ndarray, lengths: np.ndarray, bounds: np.ndarray, labels: np.ndarray,
              rounds: int = 300, rate: float = 0.1, shrink: float = 1e-3) -> None:
        """Maximise the likelihood of the line labels (Adam on whole-sample gradients), then fit the curve."""
        n_lines = np.diff(bounds)
        target = np.repeat(labels, n_lines).astype(float)
        kept = np.array([[np.sum((n_lines - 1)[labels == 0]), 0], [0, np.sum((n_lines - 1)[labels == 1])]])
        mean = square = np.zeros(WIDTH + 4)
        for step in range(1, rounds + 1):
            good, steps = self.marginals(features, bounds)
            slope = np.concatenate([features.T @ (target - good), (kept - steps).ravel()]) / len(target)
            slope -= shrink * np.concatenate([self.weights, self.bonds.ravel()])
            mean, square = mean + 0.1 * (slope - mean), square + 0.01 * (slope**2 - square)
            change = rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
            self.weights = self.weights + change[:WIDTH]
            self.bonds = self.bonds + change[WIDTH:].reshape(2, 2)
        x, a, b = self.raw_quality(features, lengths, bounds) - 0.5, 1.0, 0.0
        for _ in range(50):  # Newton's method for the logistic curve
            p = 1 / (1 + np.exp(-(a * x + b)))
            v = np.maximum(p * (1 - p), 1e-6)
            hessian = np.array([[v @ (x * x) + 0.1, v @ x], [v @ x, v.sum() + 0.1]])
            move = np.linalg.solve(hessian, [(labels - p) @ x - 0.1 * a, (labels - p).sum() - 0.1 * b])
            a, b = a + move[0], b + move[1]
        self.curve = (a, b)

    def quality(self, texts: list[bytes]) -> np.ndarray:
        """Probability of label 1 for each text."""
        a, b = self.curve
        long = np.array([t.count(b"\n") >= MANY_LINES for t in texts], dtype=bool)
        raw = np.empty(len(texts))
        raw[long] = [self.long_quality(t) for t, many in zip(texts, long, strict=True) if many]
        if not long.all():
            raw[~long] = self.raw_quality(*line_features([t for t, many in zip(texts, long, strict=True) if not many]))
        return 1 / (1 + np.exp(-(a * (raw - 0.5) + b)))


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
        max_lines: int = 2000) -> LineField | None:
    """Train on the rows of ``labelled`` with at most ``max_lines`` lines; None if there are none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, lengths, bounds = line_features([t or b"" for t in batch.column(0).to_pylist()])
            rows = [(features[a:b].astype("<f4").tobytes(), lengths[a:b].astype("<f4").tobytes())
                    for a, b in zip(bounds, bounds[1:], strict=False)]
            columns = zip(*rows, strict=True) if rows else ([], [])
            yield pa.record_batch([*(pa.array(c, pa.binary()) for c in columns), batch.column(1)],
                                  ["features", "lengths", "label"])

    lines = F.length(F.regexp_replace(text_col, r"[^\n]+", "")) + 1
    sample = labelled.filter(F.coalesce(lines, F.lit(1)) <= max_lines).select(F.col(text_col).cast("binary"), F.col(label_col).cast("int"))
    rows = sample.mapInArrow(run, "features binary, lengths binary, label int").collect()
    if not rows:
        return None
    lengths = [np.frombuffer(r.lengths, dtype="<f4") for r in rows]
    features = np.concatenate([np.frombuffer(r.features, dtype="<f4").reshape(-1, WIDTH) for r in rows])
    model = LineField()
    model.train(features.astype(float), np.concatenate(lengths).astype(float),
                np.concatenate([[0], np.cumsum([len(x) for x in lengths])]), np.array([r.label for r in rows]))
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality",
                    max_docs: int = 4000) -> DataFrame:
    """At most ``max_docs`` documents with a label; the ids are chosen first, so only their texts move."""
    labels = labels.filter(F.col(label_col).isNotNull()).select(id_col, label_col)
    chosen = labels.join(F.broadcast(spread_sample(labels, id_col, max_docs)), id_col).groupBy(id_col).agg(
        F.min(label_col).alias(label_col))
    return docs.drop(label_col).join(F.broadcast(chosen), id_col)


def _score(model: LineField | None):
    """A column function: quality of each text."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if model is None:
            return pd.Series(np.full(len(texts), 0.5))
        return pd.Series(model.quality([t or b"" for t in texts]) if len(texts) else [], dtype=float)

    return score


def with_quality(docs: DataFrame, model: LineField | None, out: str = "score", text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``out``: the probability that a document is good."""
    return docs.withColumn(out, _score(model)(F.col(text_col).cast("binary")))


def learn(spark: SparkSession, folder: str) -> LineField | None:
    """The model of the labelled documents outside the held-out quarter."""
    labels = read_table(spark, folder, "labels").filter(~held_out("doc_id", 4, 2))
    return fit(labelled_sample(read_table(spark, folder, "documents"), labels))


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document as the labels mark it."""
    scored = with_quality(read_table(spark, folder, "documents"), learn(spark, folder))
    return scored.select(F.col("doc_id").cast("long"), held_out("doc_id", 4, 2).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

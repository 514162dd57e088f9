"""Language identification with a bidirectional gated recurrent network over bytes.

A text is read whole, in windows of ``WINDOW`` bytes. Two recurrent layers, one
from each side, give every position a distribution over the languages; the
document's distribution is the mean over its positions. Weights are trained
here, by backpropagation through time in numpy, on a bounded sample of labelled
rows: ``windows_per_doc`` windows, spread over the whole text, of ``max_docs`` texts.

Arrays are laid out features by windows, so that each step works on long rows.

Defined cases: a null text and one without a letter are ``und`` with score 0;
no labelled rows at all: every text is ``und``; a single language: everything
with a letter is that language; repeated rows get equal results; of languages that
tie, the first by name is given.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relweave.llm.sampling import held_out, spread_sample
from relweave.sources.tables import read_table

WINDOW = 32
HIDDEN = 8
UNKNOWN = "und"
BLOCK_WINDOWS = 4096


def cut_windows(text: bytes) -> np.ndarray:
    """All bytes of ``text`` as rows of ``WINDOW``; the last row is padded with zeros."""
    rows = -(-len(text) // WINDOW)
    return np.frombuffer(text.ljust(rows * WINDOW, b"\0"), dtype=np.uint8).reshape(rows, WINDOW)


class ByteTagger:
    """The network: per direction byte inputs ``E``, recurrent weights ``U``; output weights ``V`` and bias ``b``."""

    def __init__(self, languages: list[str], seed: int = 11):
        rng = np.random.default_rng(seed)
        self.languages = languages
        shapes = {"E": (2, 3 * HIDDEN, 256), "U": (2, 3 * HIDDEN, HIDDEN), "V": (len(languages), 2 * HIDDEN)}
        self.weights = {k: (rng.standard_normal(s) * 0.3).astype(np.float32) for k, s in shapes.items()}
        self.weights["b"] = np.zeros((len(languages), 1), dtype=np.float32)

    def states(self, windows: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Hidden states of both directions, (position, 2 * HIDDEN, window); ``keep`` collects what training needs."""
        n, h2 = len(windows), 2 * HIDDEN
        codes = windows.T.astype(np.intp)
        out = np.empty((WINDOW, h2, n), dtype=self.weights["E"].dtype)
        for side in (0, 1):
            inputs, recurrent = self.weights["E"][side], self.weights["U"][side]
            state = np.zeros((HIDDEN, n), dtype=out.dtype)
            for t in range(WINDOW) if side == 0 else range(WINDOW - 1, -1, -1):
                seen, recalled = np.take(inputs, codes[t], axis=1, mode="clip"), recurrent @ state
                gates = seen[:h2]
                gates += recalled[:h2]
                gates *= 0.5
                np.tanh(gates, out=gates)
                gates *= 0.5
                gates += 0.5
                update, reset, new = gates[:HIDDEN], gates[HIDDEN:], seen[h2:]
                new += reset * recalled[h2:]
                np.tanh(new, out=new)
                if keep is not None:
                    keep.append((side, t, state, update, reset, recalled[h2:], new))
                following = np.subtract(state, new, out=out[t, side * HIDDEN:(side + 1) * HIDDEN])
                following *= update
                following += new
                state = following
        return out

    def label(self, states: np.ndarray) -> np.ndarray:
        """Probability of each language at each position, (position, language, window)."""
        scores = np.matmul(self.weights["V"], states) + self.weights["b"]
        np.exp(scores - scores.max(axis=1, keepdims=True), out=scores)
        return scores / scores.sum(axis=1, keepdims=True)

    def gradients(self, windows: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
        """Cross-entropy gradients over all positions, backwards through time."""
        steps: list = []
        states = self.states(windows, steps)
        wrong = self.label(states)
        wrong[:, targets, np.arange(len(targets))] -= 1
        wrong *= (windows.T != 0)[:, None, :] / max(1, np.count_nonzero(windows))
        grads = {k: np.zeros_like(v) for k, v in self.weights.items()}
        grads["V"] = np.einsum("tln,thn->lh", wrong, states, optimize=True)
        grads["b"] = wrong.sum(axis=(0, 2))[:, None]
        from_output = np.matmul(self.weights["V"].T, wrong)
        h2, carried, last = 2 * HIDDEN, None, None
        for side, t, before, update, reset, recalled, new in reversed(steps):
            if side != last:
                carried, last = np.zeros_like(before), side
            recurrent = self.weights["U"][side]
            error = carried + from_output[t, side * HIDDEN:(side + 1) * HIDDEN]
            d_new = error * (1 - update) * (1 - new * new)
            d_update = error * (before - new) * update * (1 - update)
            d_reset = d_new * recalled * reset * (1 - reset)
            d_recalled = d_new * reset
            inner = np.concatenate([d_update, d_reset, d_recalled])
            carried = error * update + recurrent.T @ inner
            grads["U"][side] += inner @ before.T
            inner[h2:] = d_new
            np.add.at(grads["E"][side].T, windows[:, t], inner.T)
        return grads

    def train(self, windows: np.ndarray, targets: np.ndarray, steps: int = 700, batch: int = 256,
              rate: float = 0.01, seed: int = 12) -> None:
        """Adam on random batches, with a falling rate."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(windows), batch)
            for k, g in self.gradients(windows[rows], targets[rows]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                change = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
                self.weights[k] -= (rate * (1 - step / (steps + 1)) * change).astype(np.float32)

    def pool(self, texts: list[bytes]) -> np.ndarray:
        """Mean distribution over all positions of each text, (text, language)."""
        total = np.zeros((len(texts), len(self.languages)))
        pieces, owners, waiting = [], [], 0

        def flush() -> None:
            rows, owner = np.concatenate(pieces), np.concatenate(owners)
            for at in range(0, len(rows), BLOCK_WINDOWS):
                part = rows[at:at + BLOCK_WINDOWS]
                seen = np.einsum("tln,tn->nl", self.label(self.states(part)), (part.T != 0).astype(np.float32))
                np.add.at(total, owner[at:at + BLOCK_WINDOWS], seen)

        for i, text in enumerate(texts):
            for at in range(0, len(text), BLOCK_WINDOWS * WINDOW):
                pieces.append(cut_windows(text[at:at + BLOCK_WINDOWS * WINDOW]))
                owners.append(np.full(len(pieces[-1]), i))
                waiting += len(pieces[-1])
                if waiting >= BLOCK_WINDOWS:
                    flush()
                    pieces, owners, waiting = [], [], 0
        if waiting:
            flush()
        return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        max_docs: int = 4000, windows_per_doc: int = 16) -> ByteTagger | None:
    """Train on at most ``max_docs`` rows of ``labelled``; None if no row has a label and text."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text in batch.column(0):
                windows = cut_windows(text.as_py())
                texts.append(windows[np.linspace(0, len(windows) - 1, min(windows_per_doc, len(windows))).astype(int)].tobytes())
            yield pa.record_batch([pa.array(texts, pa.binary()), batch.column(1)], ["text", "lang"])

    labelled = labelled.filter(F.col(lang_col).isNotNull())
    sample = labelled.join(F.broadcast(spread_sample(labelled, id_col, max_docs)), id_col).filter(f"{text_col} <> ''")
    rows = sample.select(F.col(text_col).cast("binary"), lang_col).mapInArrow(choose, "text binary, lang string").limit(2 * max_docs).collect()
    if not rows:
        return None
    languages = sorted({lang for _, lang in rows})
    windows = [cut_windows(bytes(text)) for text, _ in rows]
    targets = np.repeat([languages.index(lang) for _, lang in rows], [len(w) for w in windows])
    model = ByteTagger(languages)
    if len(languages) > 1:
        model.train(np.concatenate(windows), targets)
    return model


def predict(docs: DataFrame, model: ByteTagger | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` for every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            spoken = np.array([any(map(str.isalpha, t)) for t in texts], dtype=bool)
            names, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
            if model is not None and spoken.any():
                shares = model.pool([t.encode() for t, s in zip(texts, spoken, strict=True) if s])
                names[spoken] = np.array(model.languages, dtype=object)[shares.argmax(axis=1)]
                scores[spoken] = np.minimum(shares.max(axis=1), 1.0)
            yield pa.record_batch([batch.column(0), pa.array(names, pa.string()), pa.array(scores)],
                                  ["doc_id", "lang_pred", "score"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        run, "doc_id long, lang_pred string, score double")


def predict_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled documents outside the held-out quarter."""
    docs = read_table(spark, folder, "documents")
    kept_back = held_out("doc_id", 4, 2)
    model = fit(docs.filter(~kept_back))
    return predict(docs, model).select("doc_id", kept_back.alias("held_out"), "lang_pred", "score")

"""Document fingerprints by winnowing.

Every run of ``gram`` code points has a rolling hash. From each window of
``window`` neighbouring hashes the smallest is chosen, the rightmost of equal
ones, and kept with its position. So texts that share ``gram + window - 1``
code points in a row always share an entry, matches shorter than ``gram`` never
count, and about two of ``window + 1`` hashes are kept.

A fingerprint is a string of 24 hex digits an entry, 16 for the hash and 8 for
its position in code points; ``entries`` reads it. Two fingerprints are alike to
the degree that their hashes have partners in the other, repeats included: 1 for
equal texts, about 0.75 for texts that differ in their last quarter.

Defined cases: a null text counts as empty; an empty text has no entries and is
like another empty text only; a text shorter than ``gram`` has the hash of the
whole text, one with fewer hashes than a window their smallest; equal texts have
equal fingerprints. Texts are read whole, in blocks, so that a long one takes
little more memory than its characters.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relweave.llm.words import hash_windows, mix, slices

GRAM = 24
WINDOW = 64
ENTRY = np.dtype([("hash", ">u8"), ("position", ">u4")])
#: Hashes looked at in one go. The lowest bits of a hash give way to its place among them, so that equal ones differ.
_BLOCK = 1 << 20
_PLACE = np.uint64(_BLOCK - 1)
#: Texts whose results leave a task together.
_BATCH_BYTES = 1 << 21


def _window_minima(keys: np.ndarray, window: int) -> np.ndarray:
    """The smallest key of each window, from minima over windows of doubling length."""
    width = 1
    while 2 * width <= window:
        keys = np.minimum(keys[:-width], keys[width:])
        width *= 2
    return np.minimum(keys[:len(keys) - (window - width)], keys[window - width:])


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> np.ndarray:
    """The chosen hashes of ``text`` and their positions, as an array of ``ENTRY``."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    if not len(codes):
        return np.empty(0, dtype=ENTRY)
    gram = min(gram, len(codes))
    window = min(window, len(codes) - gram + 1)
    chosen = []
    for start in range(0, len(codes) - gram - window + 2, _BLOCK - window + 1):
        values = mix(codes[start:start + _BLOCK + gram - 1].astype(np.uint64) + np.uint64(1))
        hashes = hash_windows(values, gram)
        keys = (hashes | _PLACE) - np.arange(len(hashes), dtype=np.uint64)
        at = _PLACE - (_window_minima(keys, window) & _PLACE)
        at = at[np.append(True, at[1:] != at[:-1])].astype(np.int64)
        found = np.empty(len(at), dtype=ENTRY)
        found["hash"], found["position"] = hashes[at], at + start
        chosen.append(found[1:] if chosen and found["position"][0] == chosen[-1]["position"][-1] else found)
    return np.concatenate(chosen, dtype=ENTRY)


def entries(mark: str) -> np.ndarray:
    """The hashes and positions that a fingerprint string holds."""
    return np.frombuffer(bytes.fromhex(mark), dtype=ENTRY)


def match_share(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the entries of two fingerprints that have a partner in the other."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    (left, n_left), (right, n_right) = (np.unique(x["hash"], return_counts=True) for x in (a, b))
    _, i, j = np.intersect1d(left, right, assume_unique=True, return_indices=True)
    return float(2 * np.minimum(n_left[i], n_right[j]).sum() / (len(a) + len(b)))


def fingerprint_texts(rows: DataFrame, text_col: str, compare_with: Sequence[str] = (), gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """``rows`` with ``fingerprint`` of ``text_col`` in its place.

    Each text column in ``compare_with`` gives way to ``<name>_fingerprint`` and
    ``near_<name>``, how alike it is to ``text_col``, from 0 to 1.
    """
    texts = [text_col, *compare_with]
    kept = [c for c in rows.columns if c not in texts]
    added = ["fingerprint", *(name for c in compare_with for name in (f"{c}_fingerprint", f"near_{c}"))]
    clashes = set(kept) & set(added)
    if clashes:
        raise ValueError(f"rename the columns {sorted(clashes)} first")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0, _BATCH_BYTES):
                columns: list[list] = [[] for _ in added]
                for row in zip(*part.columns[:len(texts)], strict=True):
                    own, *others = (winnow((t.as_py() or b"").decode(), gram, window) for t in row)
                    values = [own.tobytes().hex()]
                    for other in others:
                        values += [other.tobytes().hex(), match_share(own, other)]
                    for column, value in zip(columns, values, strict=True):
                        column.append(value)
                yield pa.record_batch([*part.columns[len(texts):], *map(pa.array, columns)], [*kept, *added])

    schema = T.StructType([*(rows.schema[c] for c in kept),
                           *(T.StructField(c, T.DoubleType() if c.startswith("near_") else T.StringType()) for c in added)])
    return rows.select(*[F.col(c).cast("binary") for c in texts], *kept).mapInArrow(run, schema)

"""Winnowing against a plain version that looks at every window. Texts are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from relweave.llm import fingerprints
from relweave.llm.words import hash_windows, mix


def plain(text, gram, window):
    codes = np.array([ord(c) + 1 for c in text], dtype=np.uint64)
    if not text:
        return []
    hashes = [int(h) for h in hash_windows(mix(codes), min(gram, len(text)))]
    window, chosen = min(window, len(hashes)), {}
    for start in range(len(hashes) - window + 1):
        at = min(range(start, start + window), key=lambda i: (hashes[i] >> 20, -i))
        chosen[at] = hashes[at]
    return sorted((position, value) for position, value in chosen.items())


def chosen(text, gram, window):
    return [(int(e["position"]), int(e["hash"])) for e in fingerprints.winnow(text, gram, window)]


@pytest.mark.parametrize(("gram", "window"), [(1, 1), (3, 4), (5, 7), (24, 64)])
def test_each_window_gives_its_smallest_hash(gram, window):
    rng = random.Random(gram)
    for n in [0, 1, 2, gram, gram + window - 1, gram + window, 300]:
        for letters in ("ab", "abcdé\U0001f40d \n"):
            text = "".join(rng.choice(letters) for _ in range(n))
            assert chosen(text, gram, window) == plain(text, gram, window)
    assert chosen("a" * 40, 3, 5) == plain("a" * 40, 3, 5)


def test_long_texts_are_read_in_blocks(monkeypatch):
    text = "".join(random.Random(4).choice("abc") for _ in range(5000))
    whole = chosen(text, 8, 16)
    monkeypatch.setattr(fingerprints, "_BLOCK", 256)
    assert chosen(text, 8, 16) == whole


def test_shared_passages_share_an_entry():
    rng = random.Random(5)
    for _ in range(200):
        passage, *others = ("".join(rng.choice("abcdefgh") for _ in range(n)) for n in (12, *(rng.randint(0, 40) for _ in range(4))))
        a, b = others[0] + passage + others[1], others[2] + passage + others[3]
        assert {h for _, h in chosen(a, 5, 8)} & {h for _, h in chosen(b, 5, 8)}


def test_columns(spark):
    text = " ".join(f"word{i * i}" for i in range(400))
    rows = [(1, text, text), (2, None, ""), (3, "", "x"), (4, text, text[:len(text) * 3 // 4]), (4, text, "other words" * 99), (None, "x", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, other string").withColumn("hash", F.lit(0))
    got = fingerprints.fingerprint_texts(table, "text", ["other"]).collect()
    assert [r.near_other for r in got] == [1, 1, 0, pytest.approx(0.86, abs=0.05), 0, 1]
    assert got[0].fingerprint == got[3].fingerprint == got[0].other_fingerprint and got[1].fingerprint == "" and got[0].hash == 0
    assert [int(p) for p in fingerprints.entries(got[0].fingerprint)["position"]] == [p for p, _ in chosen(text, 24, 64)]
    assert fingerprints.fingerprint_texts(table.limit(0), "text").columns == ["doc_id", "other", "hash", "fingerprint"]
    with pytest.raises(ValueError, match="fingerprint"):
        fingerprints.fingerprint_texts(table.withColumn("fingerprint", F.lit(1)), "text")

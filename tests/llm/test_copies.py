"""Near copies, repeated passages and benchmark matches against brute force, on small made-up texts."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from relweave.llm import decontaminate, repeats, simhash, words

SCHEMA = "doc_id long, text string, label string"


def made_up_texts(seed, n=60):
    """Random words with copies, near copies, shared passages, and odd rows (null, empty, one word, null id, a repeated row)."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(40)] + ["é", "ñandú", "x" * 50]
    passage = [rng.choice(vocabulary) for _ in range(40)]
    rows = []
    for i in range(n):
        text = [rng.choice(vocabulary) for _ in range(rng.randint(0, 90))]
        if i % 4 == 0:
            at = rng.randint(0, len(text))
            text[at:at] = passage[rng.randint(0, 9):]
        if i % 5 == 0 and rows:
            text = (rows[-1][1] or "").split()
            if text and i % 2:
                text[rng.randrange(len(text))] = "Changed"
        rows.append((i, rng.choice([" ", "\n", "\t "]).join(text), "x"))
    return [*rows, (n, None, None), (n + 1, "", "x"), (n + 2, "one", "x"), (None, rows[8][1], "x"), rows[3], rows[3], (5, "other text", "x")]


@pytest.mark.parametrize("window, seed", [(12, 1), (44, 2), (20, 3)])
def test_removed_words_match_brute_force(spark, monkeypatch, window, seed):
    monkeypatch.setattr(repeats, "levels", lambda w, real=repeats.levels: real(w, shortest=5))
    rows = made_up_texts(seed)
    first = {}
    numbered = [(repeats.LAST_ID if i is None else i, (t or "").encode().split()) for i, t, _ in rows]
    for i, text in numbered:
        for at in range(len(text) - window + 1):
            key = tuple(text[at:at + window])
            first[key] = min(first.get(key, i), i)
    expected = []
    for i, text in numbered:
        gone = [False] * len(text)
        for at in range(len(text) - window + 1):
            if first[tuple(text[at:at + window])] < i:
                gone[at:at + window] = [True] * window
        kept = b" ".join(w for w, g in zip(text, gone, strict=True) if not g)
        expected.append((i, len(text), sum(gone), hashlib.sha256(kept).hexdigest()))
    found = repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA), window=window)
    got = [(repeats.LAST_ID if r.id is None else r.id, r.n_words, r.n_removed, r.digest) for r in found.collect()]
    assert sorted(got) == sorted(expected)
    assert any(r[2] for r in expected)


def test_words_of_long_texts_are_hashed_whole(monkeypatch):
    text = b"aa bb  aa " + b"c" * 300 + b" bb"
    whole, spans = words.hash_words(text)
    monkeypatch.setattr(words, "BLOCK_BYTES", 16)
    cut, cut_spans = words.hash_words(text)
    assert (whole == cut).all() and (spans == cut_spans).all()
    assert whole[0] == whole[2] and whole[1] == whole[4] and len(set(whole.tolist())) == 3


def brute_fingerprint(text):
    parts = text.encode().lower().split()
    shingles = [b" ".join(parts[i:i + 3]) for i in range(max(1, len(parts) - 2))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(marks, max_bits=2):
    parts = {m: m for m in marks}

    def root(m):
        while parts[m] != m:
            m = parts[m]
        return m

    for a in parts:
        for b in parts:
            if (a ^ b).bit_count() <= max_bits:
                parts[root(a)] = root(b)
    return {m: root(m) for m in parts}


def test_near_copies_match_brute_force(spark):
    rows = made_up_texts(4)
    marks = [(i, brute_fingerprint(t or "")) for i, t, _ in rows]
    roots = brute_components({m for _, m in marks})
    smallest = {}
    for i, m in marks:
        if i is not None:
            smallest[roots[m]] = min(i, smallest.get(roots[m], i))
    got = simhash.near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    key = lambda r: tuple(-1 if v is None else v for v in r)
    assert sorted(((r.id, r.fingerprint % 2**64, r.component_id) for r in got), key=key) == sorted(
        ((i, m, smallest.get(roots[m])) for i, m in marks), key=key)


@pytest.mark.parametrize("crowd", [1, 4, 64])
@pytest.mark.parametrize("max_bits", [1, 2])
def test_links_connect_all_close_fingerprints(spark, crowd, max_bits):
    rng = random.Random(5)
    marks = {rng.getrandbits(64) for _ in range(40)}
    for _ in range(150):
        mark = rng.choice(sorted(marks))
        for _ in range(rng.randint(1, 3)):
            mark ^= 1 << rng.randrange(64)
        marks.add(mark)
    rows = spark.createDataFrame([(int(np.uint64(m).astype(np.int64)),) for m in marks], "fingerprint long")
    links = [(r.a % 2**64, r.b % 2**64) for r in simhash.links(rows, max_bits, crowd).collect()]
    assert all(0 < (a ^ b).bit_count() <= max_bits for a, b in links)
    parts = {m: {m} for m in marks}
    for a, b in links:
        if parts[a] is not parts[b]:
            parts[a] |= parts[b]
            for m in parts[b]:
                parts[m] = parts[a]
    roots = brute_components(marks, max_bits)
    assert len({id(p) for p in parts.values()}) == len(set(roots.values()))


def test_one_of_each_group_stays(spark):
    rows = made_up_texts(6)
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("fingerprint", F.lit("mine"))
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    roots = brute_components({brute_fingerprint(t or "") for _, t, _ in rows})
    stays = [roots[brute_fingerprint(r.text or "")] for r in kept.collect()]
    assert sorted(stays) == sorted(set(roots.values()))


def edit_distance_inside(item, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        last, row = row, [i]
        for j, d in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (c != d)))
    return min(row)


def test_closest_passage_matches_the_plain_distance():
    rng = random.Random(7)
    for _ in range(200):
        item, text = ("".join(rng.choice("abc ") for _ in range(rng.randint(1, n))) for n in (20, 60))
        assert decontaminate.closest_end(item, text)[0] == edit_distance_inside(item, text)


def test_items_are_found_within_their_budget(spark):
    rng = random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyz    "
    items = [(i, "".join(rng.choice(letters) for _ in range(rng.randint(40, 200)))) for i in range(12)]
    items += [(90, None), (91, ""), (92, "short item"), (93, items[0][1])]
    docs = [(1000, None), (1001, ""), (1002, "Short  ITEM"), (1003, "a short item in a text"), (1004, "a short itemised text"),
            (1005, "Short items, then a (short\nitem)."), (1006, "a short  iten")]
    for i in range(80):
        item = list(rng.choice(items[:12])[1])
        for _ in range(rng.randint(0, 16)):
            item[rng.randrange(len(item))] = rng.choice(["", "q", "zz"])
        docs.append((i, "Some words before " + "".join(item).upper() + "\nand after"))
    expected = set()
    for doc, text in docs:
        for number, item in items:
            item, plain = decontaminate.normalise(item), decontaminate.normalise(text)
            if item and (re.search(rf"\b{item}\b", plain) if len(item) < 32 else edit_distance_inside(item, plain) <= len(item) // 16):
                expected.add((doc, number))
    assert {doc for doc, number in expected if number == 92} == {1002, 1003, 1005}
    docs = spark.createDataFrame(docs, "doc_id long, text string").withColumn("item_id", F.lit("mine"))
    items = spark.createDataFrame(items, "item_id long, text string")
    for block_chars in (10**6, 300):
        found = decontaminate.find_items(docs, items, block_chars=block_chars).collect()
        assert {(r.doc_id, r.item_id) for r in found} == expected
        clean = decontaminate.drop_contaminated(docs, items, block_chars=block_chars)
        assert clean.columns == docs.columns
        assert {r.doc_id for r in clean.collect()} == {r.doc_id for r in docs.collect()} - {d for d, _ in expected}
    assert decontaminate.find_items(docs, items.limit(0)).count() == 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert simhash.near_copies(none).count() == repeats.remove_repeats(none).count() == simhash.keep_one(none).count() == 0

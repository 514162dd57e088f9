"""Learned models: exact sums where there are any, held-out accuracy elsewhere. All texts are made up."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from relweave.llm import language_id, language_model, quality

LANGUAGES = {"aa": "the and of ing tion er th", "bb": "der und ung sch ein keit ü", "cc": "que les eau oi é aux ment"}


def invented_prose(rng, parts, n):
    return " ".join("".join(rng.choice(parts.split()) for _ in range(rng.randint(1, 3))) for _ in range(n))


def test_network_gradients():
    rng = np.random.default_rng(0)
    model = language_id.ByteTagger(["a", "b", "c"])
    model.weights = {k: v.astype(float) for k, v in model.weights.items()}
    windows, targets = rng.integers(1, 255, (20, language_id.WINDOW)).astype(np.uint8), rng.integers(0, 3, 20)

    def loss():
        return -np.log(model.label(model.states(windows))[:, targets, np.arange(20)]).mean()

    for name, gradient in model.gradients(windows, targets).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        model.weights[name][at] += 1e-4
        above = loss()
        model.weights[name][at] -= 2e-4
        below = loss()
        model.weights[name][at] += 1e-4
        assert gradient[at] == pytest.approx((above - below) / 2e-4, rel=1e-3)


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, invented_prose(rng, LANGUAGES[lang], rng.randint(3, 200)), lang)
            for i, lang in enumerate(rng.choice(sorted(LANGUAGES)) for _ in range(400))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs.filter("doc_id < 300"))
    odd = spark.createDataFrame([(900, None, "aa"), (901, "", None), (902, "12 ?! _", "aa"), (None, "the and of", None)], docs.schema)
    found = {r.doc_id: r for r in language_id.predict(docs.filter("doc_id >= 300").unionByName(odd), model).collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, lang in rows[300:]]) > 0.95
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (900, 901, 902))
    assert len(found) == 104 and all(0 <= r.score <= 1 for r in found.values())
    assert language_id.fit(odd.limit(0)) is None
    assert {r.lang_pred for r in language_id.predict(docs, None).collect()} == {"und"}


def test_numerals_are_no_letters(spark):
    docs = spark.createDataFrame([(1, "½ ² Ⅷ 7_"), (2, "½ é"), (2, "½ é")], "doc_id long, text string").withColumn("score", F.lit("x"))
    found = language_id.predict(docs, language_id.ByteTagger(["aa", "bb"])).collect()
    assert [(r.doc_id, r.lang_pred == "und") for r in found] == [(1, True), (2, False), (2, False)] and found[1] == found[2]
    assert language_id.predict(docs.limit(0), None).count() == 0


def test_line_marginals_match_enumeration():
    rng = np.random.default_rng(2)
    field = quality.LineField()
    field.weights, field.bonds = rng.standard_normal(quality.WIDTH) * 0.3, rng.standard_normal((2, 2))
    features, bounds = rng.standard_normal((8, quality.WIDTH)), np.array([0, 4, 5, 8])
    expected, steps = [], np.zeros((2, 2))
    for a, b in itertools.pairwise(bounds):
        total, good, moves = 0, np.zeros(b - a), np.zeros((2, 2))
        for states in itertools.product((0, 1), repeat=int(b - a)):
            pairs = list(itertools.pairwise(states))
            weight = math.exp(features[a:b] @ field.weights @ np.array(states) + sum(field.bonds[p] for p in pairs))
            total += weight
            good += weight * np.array(states)
            for p in pairs:
                moves[p] += weight
        expected += list(good / total)
        steps += moves / total
    found, found_steps = field.marginals(features, bounds)
    assert np.allclose(found, expected) and np.allclose(found_steps, steps)


def test_quality_of_held_out_texts(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        lines = [invented_prose(rng, LANGUAGES["aa"], rng.randint(1, 30)).capitalize() + "." for _ in range(rng.randint(1, 8))]
        good = rng.random() < 0.7
        if not good:
            spoil = rng.choice([str.upper, lambda s: s.replace(" ", "### "), lambda s: " ".join(w + " " + w for w in s.split())])
            lines = [spoil(line) for line in lines]
        rows.append((i, "\n".join(lines), int(good)))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").withColumn("quality", F.lit("mine"))
    labels = spark.createDataFrame([(i, q) for i, _, q in rows[:300]] + [(0, 1), (None, 1), (9999, 0)], "doc_id long, quality int")
    model = quality.fit(quality.labelled_sample(docs, labels))
    odd = spark.createDataFrame([(900, None, "x"), (901, "", "x"), (902, "\n\n", "x"), (None, "The and.", "x")], docs.schema)
    scored = quality.with_quality(docs.filter("doc_id >= 300").unionByName(odd), model)
    found = {r.doc_id: r.score for r in scored.collect()}
    assert len(found) == 104 and all(0 <= s <= 1 for s in found.values())
    assert np.mean([(found[i] >= quality.THRESHOLD) == q for i, _, q in rows[300:]]) > 0.9
    assert quality.fit(quality.labelled_sample(docs, labels.limit(0))) is None
    assert {r.score for r in quality.with_quality(docs, None).collect()} == {0.5}


def test_language_model_counts_and_gain(spark):
    rng = random.Random(4)
    texts = [(i, invented_prose(rng, rng.choice(sorted(LANGUAGES.values())), rng.randint(0, 60)).title()) for i in range(200)]
    texts += [(500, None), (501, ""), (None, "The End"), texts[0], texts[0]]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    back = F.coalesce(F.col("doc_id") % 5 == 0, F.lit(True))
    tokens = [(i, i is None or i % 5 == 0, (t or "").encode().lower().split() + [None]) for i, t in texts]
    counts = Counter(w for _, held, ws in tokens if not held for w in ws)
    total, types = sum(counts.values()), len(counts)
    expected = Counter((i, held, len(ws), sum(counts[w] > 0 for w in ws), total,
                        round(sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in ws), 6)) for i, held, ws in tokens)
    earlier = None
    for common in (256, 1 << 17):
        model = language_model.Model(docs.filter(~back), common_words=common, common_cells=2 * common)
        found = model.score(docs.withColumn("score", F.lit("mine")), back).collect()
        assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
        scores = {(r.doc_id, r.n_tokens): r.score for r in found}
        assert scores == pytest.approx(earlier or scores, rel=1e-5)
        earlier, new = scores, [r for r in found if r.held_out]
        assert sum(r.score for r in new) > sum(r.base_score for r in new)
    empty = language_model.Model(docs.limit(0)).score(docs, back)
    assert empty.agg(F.sum("n_known"), F.count("*")).first() == (0, len(texts))


def test_predictive_probabilities_sum_to_one():
    words, contexts, begins = language_model.tokens_of([b"a b a c ab b", b"b A a", b""])
    assert begins.tolist() == [0, 7, 11, 12] and (words[begins[1:] - 1] == language_model.END).all()
    assert contexts[1] == contexts[3] and contexts[0] == contexts[7] == contexts[11] and words[0] == words[8]
    rooms = language_model.Restaurants(0, *language_model.add_up(words, contexts))
    house = language_model.House(rooms.per_context(rooms.counts))
    for _ in range(4):
        house.history.append(rooms.totals(house))
    predictions = language_model.Predictions(rooms, house, house.backing(2))
    every = np.append(rooms.words, np.uint64(0x123456789A00))
    for context in [*np.unique(contexts), 7]:
        assert predictions.look_up(every, np.full(len(every), context))[1].sum() == pytest.approx(1)


def test_seating_matches_one_customer_at_a_time():
    rng, runs, discount = np.random.default_rng(5), 3000, 0.75
    for customers, weight in ((1, 2.0), (5, 0.3), (30, 4.0), (400, 1.5)):
        plain = np.ones(runs)
        for seated in range(1, customers):
            plain += rng.random(runs) < weight / (weight + seated - discount * plain)
        found = language_model.seat(np.full(runs, customers), np.full(runs, weight), discount, rng)
        assert found.mean() == pytest.approx(plain.mean(), rel=0.06) and found.std() == pytest.approx(plain.std(), rel=0.12)


def test_previous_word_decides(spark):
    rng = random.Random(6)
    after = {a: b for a, b in zip("pqrstuvw", "qrstuvwp", strict=True)}
    texts = []
    for i in range(300):
        words = [rng.choice("pqrstuvw")]
        while len(words) < 40:
            words.append(after[words[-1]])
        texts.append((i, " ".join(w + "-word" for w in words)))
    docs = spark.createDataFrame([*texts, (1000, " ".join([texts[0][1]] * 20_000))], "doc_id long, text string")
    found = language_model.Model(docs.filter("doc_id < 250")).score(docs, F.col("doc_id") >= 250).collect()
    new = [r for r in found if r.held_out]
    assert len(new) == 51 and all(r.score / r.n_tokens > -0.15 for r in new) and max(r.n_tokens for r in new) == 800_001


def test_texts_with_many_lines_score_like_others(monkeypatch):
    rng = np.random.default_rng(8)
    field = quality.LineField()
    field.weights, field.bonds = rng.standard_normal(quality.WIDTH), rng.standard_normal((2, 2))
    features = rng.standard_normal((1000, quality.WIDTH))
    for n in (1, 2, 3, 10, 997, 1000):
        expected, _ = field.marginals(features[:n], np.array([0, n]))
        assert np.allclose(field.chain_marginals(features[:n] @ field.weights), expected)
    lines = [b" ".join(rng.choice([b"word", b"A", b"77", b"?!", b"longer"], 1 + rng.integers(9))) for _ in range(3000)]
    text = b"\n".join(lines)
    whole = field.quality([text, b"", text[:500]])
    monkeypatch.setattr(quality, "MANY_LINES", 10)
    monkeypatch.setattr(quality, "BLOCK_BYTES", 700)
    assert np.allclose(field.quality([text, b"", text[:500]]), whole)


def test_ten_megabytes_of_short_lines():
    field = quality.LineField()
    field.weights[:] = 0.1
    assert 0 < field.quality([b"ab\n" * 3_500_000])[0] < 1

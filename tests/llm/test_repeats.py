"""Repeated passages, periodic runs and vector codes against plain Python, on small rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tripgrid.llm import periodic_runs, repeated_passages, vector_codes
from tripgrid.llm.words import all_words


def words_of(text):
    return (text or "").encode().split()


def shared_passages(rng):
    """Texts that share stretches of words just below and above ten words, some of them within one text."""
    vocabulary = [f"w{i}" for i in range(400)]
    common = [rng.choices(vocabulary, k=n) for n in (9, 10, 11, 25, 25)]
    texts = [None, "", " \t\n ", "one", "é ß 中文 \x0b🙂"]
    for _ in range(60):
        words = rng.choices(vocabulary, k=rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(words))
            words[at:at] = rng.choice(common)
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    return [*texts, "same " * 40, texts[-1], texts[-1], " ".join(rng.choices(vocabulary, k=5000))]


@pytest.mark.parametrize("length", [1, 2, 7, 10])
def test_passages_that_occur_again_are_removed(spark, monkeypatch, length):
    monkeypatch.setattr(repeated_passages, "SLICE_BYTES", 700)  # many slices and buckets
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 9000)
    texts = shared_passages(random.Random(3))
    rows = [(i, t, "clash", 5) for i, t in enumerate(texts)] + [(None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, repeats string, slice long").repartition(3)
    windows = Counter(tuple(w[i : i + length]) for w in map(words_of, texts) for i in range(len(w) - length + 1))
    found = repeated_passages.remove_repeated_passages(docs, length).collect()
    assert len(found) == len(rows)
    for row in found:
        words = words_of(row.text)
        drop = set()
        for i in range(len(words) - length + 1):
            if windows[tuple(words[i : i + length])] > 1:
                drop.update(range(i, i + length))
        assert (row.n_words, row.n_removed) == (len(words), len(drop))
        assert row.kept_text == b" ".join(w for i, w in enumerate(words) if i not in drop).decode()
        assert {i for r in row.repeats for i in range(r.start, r.start + r.length)} == drop
        assert all(r.start - 1 not in drop and r.start + r.length not in drop for r in row.repeats)
        assert row.slice == (5 if row.doc_id is not None else None)
    assert repeated_passages.remove_repeated_passages(docs.limit(0), length).collect() == []


def runs_of(words, least):
    """All runs, by comparing every word with that one period later."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(least, 2 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted(((start, end - start, period) for (start, end), period in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_comparing_all_words(spark):
    rng = random.Random(8)
    texts = [None, "", " \n", "a", "a a", "a " * 500, "x y " * 30 + "x", "one two " * 3 + "end"]
    for _ in range(300):
        words = rng.choices("abcé"[: rng.randint(1, 4)], k=rng.randint(0, 60))
        if words and rng.random() < 0.5:
            period = rng.randint(1, len(words))
            words = [words[i % period] for i in range(len(words))]
            words[rng.randrange(len(words))] = rng.choice("ab")
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate([*texts, texts[-1]])], "doc_id long, text string, runs string")
    for least in (2, 5, 12):
        found = periodic_runs.find_periodic_runs(docs, least).collect()
        assert len(found) == len(texts) + 1
        for row in found:
            words = words_of(row.text)
            wanted = runs_of(words, least)
            assert [tuple(r) for r in row.runs] == wanted
            drop = {i for start, length, period in wanted for i in range(start + period, start + length)}
            assert row.collapsed_text == b" ".join(w for i, w in enumerate(words) if i not in drop).decode()
    assert periodic_runs.find_periodic_runs(docs.limit(0)).collect() == []


def test_longest_run_is_digested(spark):
    docs = spark.createDataFrame([(1, "a b " * 7 + "x " + "c d e " * 4 + "c d"), (2, "none"), (3, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in periodic_runs.run_digests(docs).collect()}
    assert tuple(rows[1])[1:6] == (2, 0, 14, 2, 7000)
    assert tuple(rows[2])[1:6] == tuple(rows[3])[1:6] == (0, None, None, None, None)
    assert None not in tuple(rows[3])[6:]


def test_grammar_measures_equal_stretches():
    rng = np.random.default_rng(1)
    text = " ".join(rng.choice(["a", "b", "b b b b", "a b a b"], 800)) + " z"
    codes = all_words(pa.array([f"y {text}"]), lower=False).code
    a, b = rng.integers(1, len(codes) - 1, (2, 3000))
    a, b = a[a != b], b[a != b]
    levels = periodic_runs.recompress(codes)
    for step in (1, -1):
        for x, y, length in zip(a, b, periodic_runs.common_length(levels, a, b, step), strict=True):
            n = 0
            while codes[x + step * n] == codes[y + step * n]:
                n += 1
            assert n == length


def lloyd(vectors, parts, entries, rounds, scale):
    """Codebooks, codes and errors in plain Python, vectors in order of their keys."""
    whole = [[int(np.floor(scale * x)) for x in v] for v in vectors]
    width = len(whole[0]) // parts
    cut = [[v[p * width : (p + 1) * width] for v in whole] for p in range(parts)]
    books = [[list(v) for v in cut[p][:entries]] for p in range(parts)]

    def nearest(part, book):
        distances = [sum((x - y) ** 2 for x, y in zip(part, entry, strict=True)) for entry in book]
        return distances.index(min(distances)), min(distances)

    for _ in range(rounds):
        for p in range(parts):
            owners = [nearest(part, books[p])[0] for part in cut[p]]
            for e in set(owners):
                own = [part for part, o in zip(cut[p], owners, strict=True) if o == e]
                books[p][e] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    found = [[nearest(cut[p][i], books[p]) for p in range(parts)] for i in range(len(whole))]
    return books, ["".join(f"{e:02x}" for e, _ in row) for row in found], [sum(d for _, d in row) for row in found]


@pytest.mark.parametrize("rounds", [1, 2, 4])
def test_vector_codes_equal_plain_rounds(spark, monkeypatch, rounds):
    monkeypatch.setattr(vector_codes, "MEMBERS", 40)  # several owners for each entry
    rng = np.random.default_rng(2)
    vectors = rng.normal(0, 0.4, (150, 8)).round(3)
    vectors[40:90] = vectors[3]  # copies
    bad = [None, [], [float("nan")] * 8, [float("inf")] + [0.0] * 7, [None] + [0.0] * 7, [1.0] * 4]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)] + [(1000 + i, v, "clash") for i, v in enumerate(bad)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string").repartition(4)
    coded, codebooks = vector_codes.encode_vectors(frame, parts=4, entries=6, rounds=rounds, scale=100)
    books, codes, errors = lloyd(vectors.tolist(), 4, 6, rounds, 100)
    assert codebooks.tolist() == books
    assert sorted((r.vec_id, r.code, r.error) for r in coded.collect()) == list(zip(range(150), codes, errors, strict=True))


def test_vector_codes_of_few_and_no_rows(spark):
    rows = [(None, [9e30, -9e30]), (None, [9e30, -9e30]), (4, [0.5, 0.25])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    coded, codebooks = vector_codes.encode_vectors(frame, parts=2, entries=8)
    assert codebooks.shape == (2, 3, 1) and [r.error for r in coded.collect()] == [0, 0, 0]
    assert vector_codes.encode_vectors(frame.limit(0))[0].collect() == []
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.encode_vectors(frame, parts=3)

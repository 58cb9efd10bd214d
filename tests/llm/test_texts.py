"""Corpus operators over texts, on small rows made up for the tests, against plain Python."""

from __future__ import annotations

import math
import re
import textwrap
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tripgrid.llm import bpe, language_model, licences, near_duplicates, quality_model, quality_rules
from tripgrid.llm.words import word_blocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size long, _row string, kept string"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def filler(n, start=0):
    return " ".join(f"w{(i * 37 + start * 101) % 997}x" for i in range(n))


@pytest.fixture(scope="module")
def texts():
    base = filler(120)
    near = base.replace("w37x", "other", 1)
    return [
        None, "", " \n\t ", "one", "One two", base, base.upper(), near, near + " tail", filler(120, 5), filler(3000, 9),
        "a b c a b c\nsame line\nsame line\n\n #$ |", "é ß 中文 🙂 don't\x0bstop", "x" * 5000, base,
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, "s", 7, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA)  # one row twice


@pytest.mark.parametrize("block", [1, 7, 64, 1 << 17])
def test_words_in_blocks(texts, block):
    found = [(row, code) for words in word_blocks(pa.array(texts), block=block) for row, code in zip(words.row, words.code, strict=True)]
    wanted = [(row, word) for row, text in enumerate(texts) for word in WORD.findall(lowered(text))]
    assert [row for row, _ in found] == [row for row, _ in wanted]
    codes = dict(zip([w for _, w in wanted], [c for _, c in found], strict=True))
    assert [codes[w] for _, w in wanted] == [c for _, c in found] and len(set(codes.values())) == len(codes)


def test_text_counts(docs, texts):
    for row in quality_rules.text_counts(docs).collect():
        text = texts[row.doc_id] or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row.n_lines, row.n_dup_lines, row.n_repeat_words) == (len(lines), len(lines) - len(set(lines)), len(covered))


def test_allowed_losses_are_exact(spark):
    groups = spark.createDataFrame([(n,) for n in (1, 50, 300, 2000)], "n long")
    found = {r.n: r.allowed for r in quality_rules.allowed_losses(groups, 0.02, F.lit(0.01)).collect()}
    for n, allowed in found.items():
        tails = [sum(math.comb(n, i) * 0.02**i * 0.98 ** (n - i) for i in range(k + 1)) for k in range(60)]
        assert allowed == max([k for k, p in enumerate(tails) if p <= 0.01], default=-1)


def test_rules_learn_cutoffs_and_spare_clean_documents(spark):
    rows = [(i, filler(80, i) + (" ### $$$" * 20 if i % 5 == 0 else ""), "en") for i in range(1500)]
    docs = spark.createDataFrame([*rows, (None, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(1500)], "doc_id long, quality int")
    judged = {r.doc_id: r for r in quality_rules.judge_documents(docs, labels).collect()}
    assert len(judged) == 1501 and judged[None].base_failed and not judged[None].kept
    assert all(judged[i].kept == (i % 5 > 0) for i in range(1500))
    without = quality_rules.judge_documents(docs, labels.limit(0))
    assert without.where("kept").count() == 1500


def test_classifier_on_held_out_documents(spark, docs):
    good = [(i, filler(60, i), 1) for i in range(0, 300)]
    bad = [(i, " | ".join(f"{w}" for w in filler(60, i).split()), 0) for i in range(300, 600)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    weights = quality_model.train(rows.select("doc_id", "text"), rows.where("doc_id % 3 > 0").select("doc_id", "quality"))
    scored = quality_model.score(rows.where("doc_id % 3 = 0"), weights).collect()
    assert all((r.score > 0.5) == (r.quality == 1) for r in scored)
    odd = quality_model.score(docs, weights).collect()
    assert len(odd) == docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert not quality_model.train(rows.select("doc_id", "text"), rows.select("doc_id", "quality").limit(0)).any()


def test_near_duplicates_match_all_pairs(docs, texts):
    for size in (2, 5):
        sets = []
        for text in texts:
            words = WORD.findall(lowered(text))
            width = min(size, len(words))
            sets.append({tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set())
        group = list(range(len(texts)))
        for _ in texts:
            for i, a in enumerate(sets):
                for j, b in enumerate(sets):
                    if a and b and 100 * len(a & b) >= 80 * len(a | b):
                        group[i] = group[j] = min(group[i], group[j])
        found = near_duplicates.near_duplicates(docs, size=size).collect()
        assert len(found) == len(texts) + 1
        assert all((r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), group[r.doc_id], group[r.doc_id] == r.doc_id) for r in found)
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_when_keys_repeat_or_are_null(spark):
    same, near = filler(60), filler(60) + " tail"
    rows = [(7, same), (7, same), (None, same), (9, near), *[(None, filler(50, 3))] * 5, (4, filler(50, 8)), (None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    docs = docs.select("*", F.lit("en").alias("lang"), F.lit("s").alias("source"))
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert Counter((r.doc_id, r.text) for r in left) == Counter([(7, same), (None, filler(50, 3)), (4, filler(50, 8)), (None, None), (None, "")])


def test_crowds_of_near_copies_lose_no_link(spark, monkeypatch):
    """Copies with three changed words each: bands far above the limit are compared in blocks."""
    monkeypatch.setattr(near_duplicates, "CROWD", 4)
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    words, rows = filler(90).split(), []
    for i in range(60):
        own = list(words)
        for k in range(5):
            own[(i * 7 + k * 17) % 90] = f"new{i}n{k}"
        rows.append((i, " ".join(own)))
    sets = [set(zip(t.split(), t.split()[1:], strict=False)) for _, t in rows]
    group = list(range(60))
    for _ in range(60):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size=2).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))


def test_language_model_beats_word_counts(spark, docs):
    """Two made-up languages whose words follow a cycle: what came before tells the next word."""
    rows = [(i, " ".join(f"{'ab'[i % 2]}{(i + k) % 12}{'qz'[i % 2]}" for k in range(200))) for i in range(80)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    scored = language_model.score_texts(frame, F.col("doc_id") >= 20).collect()
    counts = Counter(w for i, t in rows if i >= 20 for w in [*t.split(), None])
    total = sum(counts.values()) + 0.1 * (len(counts) + 1)
    for r in scored:
        base = sum(math.log10((counts[w] + 0.1) / total) for w in [*dict(rows)[r.doc_id].split(), None])
        assert r.base_score == pytest.approx(base) and r.score > 0.8 * base and r.n_known == r.n_tokens == 201
    odd = language_model.score_texts(docs, F.col("doc_id") % 2 == 0).collect()
    assert len(odd) == docs.count() and all(r.score < 0 and math.isfinite(r.score) for r in odd)
    unknown = language_model.score_texts(docs, F.lit(False)).collect()
    assert all(r.n_known == 0 and r.train_tokens == 0 and math.isfinite(r.score) for r in unknown)


def test_language_model_learns_a_large_vocabulary(spark):
    """A made-up language of 1,500 words in which each word fixes the next."""
    words = [f"{'abcdefgh'[i % 8]}{i * 7919 % 1500}{'xyzw'[i * 7 % 4]}" for i in range(1500)]
    rows = [(i, " ".join(words[(i * 613 + k) % 1500] for k in range(300))) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    scored = language_model.score_texts(frame, F.col("doc_id") % 10 > 0).where("doc_id % 10 = 0").collect()
    assert sum(r.score for r in scored) > -0.5 * sum(r.n_tokens for r in scored)
    assert sum(r.base_score for r in scored) < -3 * sum(r.n_tokens for r in scored)


@pytest.fixture
def made_up_model():
    """100 leaves of very different mass, weights at random, and 5,000 tokens in 40 texts."""
    rng = np.random.default_rng(3)
    mass = np.exp(rng.uniform(-3, 12, 100))
    tree = language_model.class_tree(mass)
    weights = rng.normal(0, 0.3, (256, language_model.BRANCHES)).astype(np.float32)
    none = np.zeros(0, np.int64)
    model = language_model.Model(1, 1, none.astype(np.uint64), none, none, none, none, tree, weights, np.zeros(256, np.float32))
    tokens = language_model.Tokens(np.sort(rng.integers(0, 40, 5000)), np.zeros(5000, np.uint64), np.zeros(5000, np.int32))
    return mass, model, tokens, rng.integers(0, 100, 5000)


def test_tree_gives_each_leaf_its_share(made_up_model):
    mass, model, tokens, _ = made_up_model
    every = language_model.Tokens(np.arange(100), tokens.code[:100], tokens.ending[:100])
    model.weights[:] = 0
    choices = model.choices(every, np.arange(100))
    assert np.allclose(np.bincount(choices.token, model.log_p(choices)), np.log(mass / mass.sum()), atol=1e-3)
    ways = {tuple(zip(n[n >= 0], b[n >= 0], strict=True)) for n, b in zip(model.tree.node, model.tree.branch, strict=True)}
    assert len(ways) == 100


def test_every_feature_learns_from_all_its_tokens(made_up_model):
    """Scores and weights after one block equal those of a loop over single choices."""
    _, model, tokens, leaves = made_up_model
    choices = model.choices(tokens, leaves)
    choices = language_model.Choices(choices.token[:4000], choices.node[:4000], choices.branch[:4000], choices.rows[:, :4000])
    before, gradient = model.weights.astype(float), np.zeros(model.weights.shape)
    for i in range(4000):
        scores = model.tree.bias[choices.node[i]] + sum(before[row] for row in choices.rows[:, i])
        p = np.exp(scores) / np.exp(scores).sum()
        assert i % 97 or model.log_p(choices)[i] == pytest.approx(np.log(p[choices.branch[i]]), abs=1e-3)
        for row in choices.rows[:, i]:
            gradient[row] += np.eye(language_model.BRANCHES)[choices.branch[i]] - p
    model.learn(choices)
    spent = (gradient**2).sum(axis=1)
    assert np.allclose(model.spent, spent, rtol=1e-2) and (spent > 0).all()
    assert np.allclose(model.weights, before + language_model.STEP * gradient / np.sqrt(language_model.CAUTION + spent)[:, None], atol=1e-3)


def test_bpe_equals_the_tokenizers_library(docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(bpe.default_vocabulary())
    codec = bpe.word_bpe(bpe.default_vocabulary())
    odd = ["ΑΣ ΣΑΣ İx", "a<|endoftext|>B", "a" * 3000, "!?" * 500, "we'll don'T\x1c x\x85y", "1234½²"]
    for text in [t or "" for t in texts] + odd:
        ids = codec.encode(text)
        wanted = library.encode(text, add_special_tokens=False).ids
        assert list(memoryview(ids).cast("I")) == wanted if ids else not wanted
        assert codec.decode(ids) == library.decode(wanted, skip_special_tokens=False)
    encoded = bpe.encode_documents(docs, bpe.default_vocabulary())
    for row in bpe.decode_documents(encoded, bpe.default_vocabulary()).collect():
        wanted = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.decoded == library.decode(wanted, skip_special_tokens=False) and row.token_ids == codec.encode(texts[row.doc_id] or "")
    apart = bpe.decode_documents(encoded, bpe.default_vocabulary()).select("doc_id", "token_ids", "decoded").collect()
    assert Counter(apart) == Counter(bpe.encode_and_decode(docs, bpe.default_vocabulary()).select("doc_id", "token_ids", "decoded").collect())
    damaged = encoded.where("length(token_ids) > 4").withColumn("token_ids", F.expr("substring(token_ids, 5)"))
    assert "" not in [r.decoded for r in bpe.decode_documents(damaged, bpe.default_vocabulary()).collect()]


def test_repeated_windows_are_compared_word_by_word(spark, monkeypatch):
    """Hashes that are all equal, as chance makes some in very long texts."""
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.lit(5).cast("long"))
    frame = spark.createDataFrame([("a b c d e f g a b c h",), ("a b c d",), (None,)], "text string")
    assert [r.n_repeat_words for r in quality_rules.text_counts(frame).collect()] == [6, 0, 0]


def test_classifier_weights_do_not_depend_on_the_order_of_rows(spark):
    rows = [(i, filler(40, i) + (" | |" if i % 2 else ""), i % 2, "clash") for i in range(200)]
    frame = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, label int, quality string")
    labels = frame.select("doc_id", F.col("label").alias("quality")).distinct()
    first, second = (quality_model.train(docs, labels) for docs in (frame, frame.orderBy("text").repartition(7)))
    assert first.any() and np.array_equal(first, second)


def test_licences(spark):
    assert all(any(word in text.lower() for word in licences.KEYWORDS) for text in licences.SENTENCES.values())
    bsd = "\n".join("# " + licences.SENTENCES[k] + "." for k in ("bsd-grant", "bsd-source", "bsd-binary"))
    rows = [
        (None, []), ("", []), ("No licence here.", []), ("Text.\nreleased under the MIT licence", []), ("Text.\nReleased under the MIT License.", ["MIT"]),
        (bsd, ["BSD-2-Clause"]), (bsd + "\n# " + licences.SENTENCES["bsd-names"], ["BSD-3-Clause"]),
        (licences.SENTENCES["mit-condition"] + ".\n" + licences.SENTENCES["mit-grant"], []),  # wrong order
        (licences.SENTENCES["apache-header"] + "\n" + licences.SENTENCES["apache-compliance"] + ". All rights reserved.", ["Apache-2.0", "all-rights-reserved"]),
    ]
    docs = spark.createDataFrame([(i, t, "clash") for i, (t, _) in enumerate(rows)], "doc_id long, text string, licences string")
    found = {r.doc_id: r.licences for r in licences.licences(docs).collect()}
    assert found == {i: wanted for i, (_, wanted) in enumerate(rows)}


@pytest.mark.parametrize("mark", ["", "# ", " * ", "// ", "-- ", ";; ", "% ", "> "])
def test_licences_in_comments_of_any_width(spark, mark):
    grant, condition = licences.SENTENCES["mit-grant"], licences.SENTENCES["mit-condition"] + "."
    rows = []
    for width in range(20, 100, 7):
        lines = ["Copyright (c) 2020 Somebody", "", *textwrap.wrap(grant, width), "", *textwrap.wrap(condition, width)]
        rows.append((width, "\n".join(mark + line for line in lines)))
    rows.append((0, mark + "Nothing here is\n" + mark + "released under the MIT License"))
    found = {r.width: r.licences for r in licences.licences(spark.createDataFrame(rows, "width long, text string")).collect()}
    assert found == {width: ["MIT"] if width else [] for width, _ in rows}


def test_stated_licences(spark):
    """Headings, plain statements, identifiers and standard notices, in wordings made up for the test."""
    free = "{} is free software; you can redistribute it and/or\nmodify it under the terms of the GNU {} General Public\nLicense as published by the Free Software Foundation; either\nversion {} of the License, or (at your option) any later version."
    rows = [
        ("This project is licensed under the MIT License", ["MIT"]), ("# MIT License\n\nCopyright (c) 2020 Somebody", ["MIT"]),
        ("Foo is licensed under the MIT License - see the [LICENSE.md](LICENSE.md) file for details.", ["MIT"]),
        ("License: MIT", ["MIT"]), ("Released under GPLv2+.", ["GPL-2.0-or-later"]), ("MIT", []), ("This is not licensed under the MIT License.", []),
        ("// SPDX-License-Identifier: MIT OR Apache-2.0", ["MIT", "Apache-2.0"]), ("SPDX-License-Identifier: LGPL-2.1-only", ["LGPL-2.1-only"]),
        (free.format("This library", "Lesser", "2.1"), ["LGPL-2.1-or-later"]), (free.format("Foo Bar", "Affero", "3"), ["AGPL-3.0-or-later"]),
        (free.format("This program", "", "2"), ["GPL-2.0-or-later"]), (free.format("This program", "", "3"), ["GPL-3.0-or-later"]),
        ("GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991", ["GPL-2.0-only"]), ("Text.\nCC0 1.0 Universal", ["CC0-1.0"]),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", ["CC-BY-SA-3.0"]),
        ("All content is available under CC BY-SA 4.0.", ["CC-BY-SA-4.0"]), ("Licensed under CC BY 2.0", ["CC-BY-2.0"]),
        ("This code is made available under the Eclipse Public License 2.0", ["EPL-2.0"]),
        ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy", ["MPL-2.0"]),
    ]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "doc_id long, text string")
    found = {r.doc_id: r.licences for r in licences.licences(docs).collect()}
    assert {rows[i][0]: v for i, v in found.items()} == dict(rows)
    after = spark.createDataFrame([("A short line.\nThis work is licensed under the GNU General Public License, version 3.",)], "text string")
    assert licences.licences(after).first().sentence_ids == ["gpl3-notice"]

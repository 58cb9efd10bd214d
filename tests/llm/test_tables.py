"""Shards, mixes, archives and vector search on small rows made up for the tests."""

from __future__ import annotations

import hashlib
from pathlib import Path
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripgrid.llm import mixing, nearest_vectors, sharding, web_archive
from tripgrid.llm.components import connected_components
from tripgrid.sources.tables import shared_work_dir


def test_jump_shards_move_only_into_the_new_one(spark):
    keys = spark.range(5000).withColumns({f"n{n}": sharding.jump_shard(F.col("id"), n) for n in (1, 2, 7, 8, 300)}).toPandas()
    assert (keys.n1 == 0).all() and ((keys.n7 == keys.n8) | (keys.n8 == 7)).all()
    assert keys.n7.value_counts().between(600, 830).all() and keys.n300.max() < 300 and keys.n300.nunique() == 300


def test_slots_have_no_gaps(spark):
    rows = [(i, None if i % 5 == 0 else "é" * i, 3) for i in range(200)] + [(7, "again", 3), (None, "x", 3), (None, "x", 3)]
    placed = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string, size int"), 4).collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert len(placed) == 203 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert next(r.size for r in placed if r.doc_id == 9) == 19


def test_water_filling_and_taken_words(spark):
    rows = [(i, s, n, "clash") for i, (s, n) in enumerate([("a", 10)] * 30 + [("b", 500)] * 3 + [(None, 4)] * 50 + [("c", 0)] * 2 + [("a", 900)])]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, source string, words long, target string")
    mixed = mixing.mix_sources(docs, F.col("words"), (5, 2, 1), 1.5, 2).toPandas()
    sizes = {"a": 1210, "b": 1500, "c": 0, None: 200}
    weights, goal, full = {"a": 5, "b": 2, "c": 1, None: 5}, 1.5 * 2910, set()
    while True:  # deal again what full sources cannot take
        rest = goal - sum(2 * sizes[s] for s in full)
        level = rest / sum(w for s, w in weights.items() if s not in full)
        more = {s for s, w in weights.items() if s not in full and level * w > 2 * sizes[s]}
        if not more:
            break
        full |= more
    for source, part in mixed.assign(source=mixed.source.where(mixed.source.notna(), "-")).groupby("source"):
        source = None if source == "-" else source
        wanted = 2 * sizes[source] if source in full else level * weights[source]
        assert part.target.iloc[0] == pytest.approx(wanted) and part.taken.sum() == round(wanted)
        assert (part.taken <= 2 * part["size"]).all()
    again = mixing.mix_sources(docs.repartition(5), F.col("words"), (5, 2, 1), 1.5, 2).toPandas()
    assert sorted(zip(again.doc_id, again.taken, strict=True)) == sorted(zip(mixed.doc_id, mixed.taken, strict=True))
    assert mixing.mix_sources(docs.limit(0), F.col("words"), (1,), 1, 1).count() == 0


def test_archive_round_trip(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "FRAME_BYTES", 2000)
    monkeypatch.setattr(web_archive, "BUNDLE_BYTES", 3000)
    long = "<p>é</p>\r\n\r\n" * 30
    pages = [(i, f"http://a/{i} b", long if i % 4 == 1 else f"{i} " * i * 9, 1) for i in range(60)] + [(60, None, None, 1), (61, "u", "", 1), (62, "u", "x", 1), (63, "u", "x", 1)]
    folder = shared_work_dir(spark)
    web_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string, digest int").repartition(3), folder)
    found = {r.record_id: r for r in web_archive.read_archive(spark, folder).collect()}
    assert len(found) == 64
    for i, _, html, _ in pages:
        data, record = (html or "").encode(), found[f"urn:page:{i}"]
        assert (record.payload_bytes, record.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        revisit = i % 4 == 1 and 1 < i < 60
        assert (record.record_type, record.refers_to) == (("revisit", "urn:page:1") if revisit else ("response", None))
        assert record.payload == (None if revisit else data)
    ids = spark.createDataFrame([("urn:page:44",), ("urn:page:3",), ("urn:page:99",)], "record_id string")
    holding = {r.file for r in spark.read.parquet(f"{folder}/index").join(ids, "record_id").select("file").collect()}
    others = [p for p in Path(folder, "bundles").glob("part-*") if p.name not in holding]
    assert len(holding) == 2 and others
    for path in others:
        path.write_bytes(b"not a bundle")  # a lookup must not open these
    assert sorted(r.record_id for r in web_archive.fetch_records(spark, folder, ids).collect()) == ["urn:page:3", "urn:page:44"]


def test_forest_finds_nearest_vectors(spark):
    rng = np.random.default_rng(5)
    points = rng.standard_normal((900, 16)) * rng.uniform(0.5, 2, (900, 1))
    points[100:160] = points[3]  # copies
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [float("inf")] + [1.0] * 15), (1004, [None] + [1.0] * 15), (1005, [1.0] * 3)]
    vectors = spark.createDataFrame([*rows, rows[0], *odd], "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0")).toPandas()
    hits = 0
    for query, part in found.groupby("query_id"):
        part = part.sort_values("rank")
        assert part["rank"].tolist() == list(range(1, 21)) and query not in set(part.vec_id)
        assert np.allclose(part.score, points[part.vec_id] @ points[query])
        scores = points @ points[query]
        best = [i for i in np.lexsort((np.arange(900), -scores.round(9))) if i != query][:20]
        hits += len(set(best) & set(part.vec_id))
    assert found.query_id.nunique() == 45 and hits >= 0.9 * 45 * 20
    assert nearest_vectors.nearest_vectors(vectors.limit(0), vectors).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (41, 100), (200, 201), (201, 200), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 41 for i in [41, *range(100, 130)]}, 200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0

"""The stages from documents to token ids, on small made-up tables with odd rows and clashing column names."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.test_texts import filler
from tripgrid.llm.tables import read_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, quality string, kept string, size long, _score string, first string, taken string, score string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    own = (7, "quality", "kept", 5, "_score", "first", "taken", "score")
    rows = [(i, filler(60 + i % 7, i), "en", "ab"[i % 2], *own) for i in range(40)]
    rows += [(100 + i, filler(60, 50 + i) + " ###" * 30, "en", "a", *own) for i in range(40)]  # bad ones
    rows += [rows[3], (200, rows[5][1], None, None, *own), (None, filler(70, 99), "en", "a", *own), (201, None, *[None] * 10), (202, "", "en", "a", *own)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1) for i in range(40)] + [(100 + i, 0) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_columns_and_take_odd_rows(spark, folder, name, stage):
    docs = read_table(spark, folder, "documents")
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    rows = set(map(tuple, docs.collect()))
    left = [tuple(r) for r in found.collect()]
    assert left and set(left) <= rows  # every value as it came
    assert stage(spark, docs.limit(0), folder).count() == 0
    times = Counter(r[0] for r in left)
    if name == "near-duplicates":
        assert times[3] == 1 and times[5] + times[200] == 1 and times[201] == times[202] == 1
    if name == "quality classifier":
        assert all(times[i] for i in range(40)) and not any(times[100 + i] for i in range(40))
    if name == "quality rules":
        assert all(times[i] for i in range(40)) and not times[201] and not times[202]


def test_run_gives_ids_of_clean_documents_once_or_more(spark, folder):
    tokens = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in tokens} <= {*range(40), 200, None} and len({r.doc_id for r in tokens}) > 30
    assert all(r.kept == "kept" and r.size == 5 and r.token_ids and r.decoded for r in tokens)

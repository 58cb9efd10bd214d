"""Quality classifier: logistic regression over hashed word n-grams, trained by follow-the-regularised-leader.

Words are runs of letters and digits or of punctuation, case kept. A text's features are its words and word pairs (a
word followed by itself is one feature, whatever the word), hashed into 2**18 bins, with the value count / sqrt(number of features). A score is the sparse dot product of these
with the weights, through the logistic function.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.llm.tables import read_table, saved
from tripgrid.llm.words import mix, word_blocks

BINS = 1 << 18
#: Labelled documents used for training; more are thinned to so many by a hash of their id.
MAX_TRAINING_DOCUMENTS = 16_000
#: The training sample is learned in so many parts at once, whose states are averaged after each round.
PARTS, ROUNDS = 6, 3
_REPEAT = np.uint64(1)
ALPHA, BETA, L1, L2 = 0.2, 1.0, 0.02, 0.1


def feature_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and bins of all features of a text column, in order of rows, a block at a time."""
    last_row, last_code = -1, np.uint64(0)
    for words in word_blocks(texts, lower=False, marks=True):
        before = np.concatenate([[last_code], words.code[:-1]])
        same = np.concatenate([[last_row], words.row[:-1]]) == words.row
        pairs = mix(np.where(before[same] == words.code[same], _REPEAT, before[same] * np.uint64(3) + words.code[same]))
        last_row, last_code = words.row[-1], words.code[-1]
        yield np.concatenate([words.row, words.row[same]]), (np.concatenate([words.code, pairs]) % np.uint64(BINS)).astype(np.int64)


@dataclass
class FtrlState:
    """Per-bin state of FTRL-Proximal: z, the sums of squared gradients n, and the same for the bias at the end."""

    z: np.ndarray
    n: np.ndarray

    @classmethod
    def empty(cls) -> FtrlState:
        return cls(np.zeros(BINS + 1), np.zeros(BINS + 1))

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.z[at]
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((BETA + np.sqrt(self.n[at])) / ALPHA + L2)

    def learn(self, bins: np.ndarray, values: np.ndarray, label: int) -> None:
        weights, n = self.weights(bins), self.n[bins]
        gradient = (logistic(weights @ values) - label) * values
        self.z[bins] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / ALPHA * weights
        self.n[bins] += gradient**2


def logistic(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", limit: int = MAX_TRAINING_DOCUMENTS) -> np.ndarray:
    """Learn weights from documents with a label: labels has key and quality (0 or 1; others are left out).

    At most limit labelled documents are used, chosen by a hash of their id. Returns the weights, bias last; without
    labelled documents all are 0, so that every score is 0.5.
    """
    order = F.xxhash64(F.lit("train"), "_key")
    labelled = labels.where(F.col("quality").isin(0, 1)).select(F.col(key).alias("_key"), F.col("quality").cast("int").alias("quality"))
    chosen = saved(labelled.orderBy(order, "_key", "quality").limit(limit))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                found = [bins for _, bins in feature_blocks(batch["text"].slice(i, 1))]
                bins, counts = np.unique(np.concatenate(found or [np.zeros(0, np.int64)]), return_counts=True)
                values = counts / np.sqrt(max(counts.sum(), 1))
                row = [batch["place"].slice(i, 1), batch["quality"].slice(i, 1), pa.array([np.append(bins, BINS).astype(np.int32).tobytes()]), pa.array([np.append(values, 1).astype(np.float32).tobytes()]), batch["part"].slice(i, 1)]
                yield pa.RecordBatch.from_arrays(row, ["place", "label", "bins", "values", "part"])

    sample = docs.select(F.col(key).alias("_key"), F.col(text).alias("text")).join(F.broadcast(chosen), "_key")  # at most `limit` short rows
    sample = sample.select("text", order.alias("place"), "quality", F.pmod(order, F.lit(PARTS)).cast("int").alias("part"))
    sample = saved(sample.mapInArrow(features, "place long, label int, bins binary, values binary, part int"))

    state = FtrlState.empty()
    for _ in range(ROUNDS):
        start = state

        def learn(rows: pa.Table) -> pa.Table:
            own = FtrlState(start.z.copy(), start.n.copy())
            rows = rows.sort_by([(name, "ascending") for name in ("place", "label", "bins", "values")])  # whatever order the shuffle gave
            for i in np.random.default_rng(7).permutation(len(rows)):
                bins, values = np.frombuffer(rows["bins"][i].as_py(), np.int32), np.frombuffer(rows["values"][i].as_py(), np.float32)
                own.learn(bins, values.astype(float), rows["label"][i].as_py())
            return pa.table({"part": rows["part"].slice(0, 1), "z": [own.z.astype(np.float32).tobytes()], "n": [own.n.astype(np.float32).tobytes()]})

        parts = sample.groupBy("part").applyInArrow(learn, "part int, z binary, n binary").collect()
        if parts:
            parts.sort(key=lambda p: p["part"])
            state = FtrlState(*(np.mean([np.frombuffer(p[k], np.float32) for p in parts], axis=0, dtype=float) for k in ("z", "n")))
    return state.weights()


def score(docs: DataFrame, weights: np.ndarray, text: str = "text", name: str = "score") -> DataFrame:
    """Add a score from 0 to 1 to documents, higher where quality 1 is likelier. Empty and null texts get the bias."""
    columns = [c for c in docs.columns if c != name]
    weights = weights.astype(np.float32)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums, counts = np.zeros(len(batch)), np.zeros(len(batch))
            for rows, bins in feature_blocks(batch[text]):
                low, high = rows[0], rows.max() + 1
                sums[low:high] += np.bincount(rows - low, weights[bins], high - low)
                counts[low:high] += np.bincount(rows - low, minlength=high - low)
            margins = sums / np.sqrt(np.maximum(counts, 1)) + weights[BINS]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.array(logistic(margins))], [*columns, name])

    schema = docs.select(*columns).schema.add(name, "double")
    return docs.select(*columns).mapInArrow(scores, schema)


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    weights = train(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return score(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )

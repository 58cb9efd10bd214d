"""Log-probabilities of whole texts under a hashed maximum-entropy model of words.

Words are the leaves of a tree of classes: words with the same ending lie together, common ones near the root. The
probability of a word is the product of the choices on the way to it, each a softmax over up to 16 branches whose weights
are chosen by hashed features of the words before: the last one, the two before that alone (skips), and the last two
together. So a word costs a few small softmaxes, however many words there are.

Every word seen a few times has a leaf of its own; the others of an ending share one and split it by their smoothed
counts. Leaves and weights grow with the corpus. Counts and training cover every training text: each round of training
takes another part of the texts, workers update their own copy of the weights block by block, and the copies are averaged
by how much each feature was corrected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripgrid.llm.tables import read_table, saved
from tripgrid.llm.words import mix, text_buffers, word_blocks

#: Classes with one ending each, then classes that share all other endings.
OWN_ENDINGS, CLASSES = 24, 32
BRANCHES = 16
#: Words need so many occurrences for a leaf of their own.
LEAST_COUNT = 4
#: Words that every worker knows, and rows of weights, for each cube root of the number of training tokens: 130,000 for 20
#: million tokens, 13 million for 20 trillion. Rarer words have their counts joined.
GROWTH, LEAST_ROWS = 512, 1 << 16
ROUNDS, STEP, CAUTION = 3, 0.5, 4.0
#: A worker trains on at least so many words for each row of weights, so that exchanged weights stay small against the texts.
WORDS_PER_ROW = 16
SLICE_BYTES, BLOCK = 1 << 18, 4096
SMOOTHING = 0.1
END = np.uint64(1)
_CHUNK = 1 << 14
_ONES = np.ones(BRANCHES, np.float32)


@dataclass
class Tokens:
    """Words of some consecutive texts, each text followed by an end token (code END, ending 0)."""

    row: np.ndarray
    code: np.ndarray
    ending: np.ndarray


def token_slices(texts: pa.Array) -> Iterator[Tokens]:
    """Tokens of a column, some whole texts at a time."""
    offsets, _ = text_buffers(texts)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1)
        rows = stop - start
        blocks = list(word_blocks(texts.slice(start, rows)))
        row = np.concatenate([b.row for b in blocks] or [np.zeros(0, np.int64)])
        ends = np.cumsum(np.bincount(row, minlength=rows) + 1) - 1
        tokens = Tokens(np.zeros(len(row) + rows, np.int64), np.full(len(row) + rows, END), np.zeros(len(row) + rows, np.int32))
        at = np.arange(len(row)) + row
        tokens.row[at], tokens.row[ends] = row + start, np.arange(start, stop)
        if blocks:
            tokens.code[at], tokens.ending[at] = np.concatenate([b.code for b in blocks]), np.concatenate([b.ending for b in blocks])
        yield tokens
        start = stop


@dataclass
class Tree:
    """The way to every leaf: at each step the node (-1 beyond the leaf) and the branch taken there."""

    node: np.ndarray  # by leaf and step
    branch: np.ndarray
    bias: np.ndarray  # by node and branch, the logarithm of the branch's share of the node's mass


def class_tree(mass: np.ndarray) -> Tree:
    """A tree over leaves with these masses, in this order. Each node is cut into branches of about equal mass."""
    mass = np.maximum(mass, mass.sum() * 1e-12)
    end = np.cumsum(mass)
    start, middle = np.append(0, end[:-1]), end - mass / 2
    nodes, branches, bias, made = [], [], [], 0
    inside, group = np.arange(len(mass)), np.zeros(len(mass), np.int64)
    while len(inside):
        first = np.flatnonzero(np.diff(group, prepend=-1))
        last = np.append(first[1:], len(inside)) - 1
        own = np.repeat(np.arange(len(first)), last - first + 1)
        low, width = start[inside[first]], end[inside[last]] - start[inside[first]]
        branch = np.minimum((middle[inside] - low[own]) / width[own] * BRANCHES, BRANCHES - 1).astype(np.int64)
        share = np.bincount(own * BRANCHES + branch, mass[inside], len(first) * BRANCHES).reshape(-1, BRANCHES)
        with np.errstate(divide="ignore"):
            bias.append(np.maximum(np.log(share / share.sum(axis=1, keepdims=True)), -1e4))
        for steps, values in ((nodes, made + own), (branches, branch)):
            steps.append(np.full(len(mass), -1, np.int32))
            steps[-1][inside] = values
        made += len(first)
        group = own * BRANCHES + branch
        more = np.bincount(group)[group] > 1
        inside, group = inside[more], group[more]
    return Tree(np.stack(nodes, axis=1), np.stack(branches, axis=1).astype(np.int8), np.concatenate(bias).astype(np.float32))


@dataclass
class Choices:
    """The choices on the way to some tokens: the token, its node and branch, and the rows of weights that are active."""

    token: np.ndarray
    node: np.ndarray
    branch: np.ndarray
    rows: np.ndarray  # by feature and choice


@dataclass
class Model:
    """Everything a worker needs: the counts of common words, the tree, and the weights.

    Leaves below CLASSES stand for all words of a class that have no leaf of their own.
    """

    total: int
    distinct: int
    codes: np.ndarray  # of the lexicon, sorted
    counts: np.ndarray
    leaves: np.ndarray  # of the words in the lexicon, -1 without an own one
    class_of_ending: np.ndarray
    rest: np.ndarray  # smoothed count of all words without a leaf, by class
    tree: Tree
    weights: np.ndarray  # by row and branch
    spent: np.ndarray  # by row, the sum of squared corrections so far

    def look_up(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Count (-1 if not in the lexicon) and leaf of every token."""
        leaves = self.class_of_ending[tokens.ending]
        if not len(self.codes):
            return np.full(len(leaves), -1), leaves
        at = np.minimum(np.searchsorted(self.codes, tokens.code), len(self.codes) - 1)
        found = self.codes[at] == tokens.code
        return np.where(found, self.counts[at], -1), np.where(found & (self.leaves[at] >= 0), self.leaves[at], leaves)

    def choices(self, tokens: Tokens, leaves: np.ndarray) -> Choices:
        before = []
        for back in (1, 2, 3):
            shifted = np.zeros(len(leaves), np.uint64)  # 0: no word
            same = tokens.row[back:] == tokens.row[:-back]
            shifted[back:][same] = leaves[:-back][same] + 1
            before.append(shifted)
        one, two, three = before
        features = (one, two, three, (one << np.uint64(32)) + two)
        way = self.tree.node[leaves]
        token, step = np.nonzero(way >= 0)
        node = way[token, step]
        at_node = mix(node.astype(np.uint64))
        shift = np.uint64(65 - len(self.weights).bit_length())
        rows = [((mix(f * np.uint64(4) + np.uint64(i))[token] ^ at_node) * np.uint64(0x9E3779B97F4A7C15)) >> shift for i, f in enumerate(features)]
        return Choices(token, node, self.tree.branch[leaves][token, step].astype(np.int64), np.stack(rows).view(np.int64))

    def blocks(self, choices: Choices) -> Iterator[tuple[slice, np.ndarray]]:
        """Blocks of choices with the scores of all branches, by the weights as they are by then."""
        for start in range(0, len(choices.token), BLOCK):
            at = slice(start, start + BLOCK)
            scores = self.tree.bias.take(choices.node[at], axis=0)
            for rows in choices.rows[:, at]:
                scores += self.weights.take(rows, axis=0)
            yield at, scores

    def log_p(self, choices: Choices) -> np.ndarray:
        """Natural logarithm of the probability of each choice."""
        found = np.empty(len(choices.token), np.float32)
        for at, scores in self.blocks(choices):
            found[at] = scores[np.arange(len(scores)), choices.branch[at]] - np.log(np.exp(scores) @ _ONES)
        return found

    def learn(self, choices: Choices) -> None:
        """Move the weights along the gradient of the log-likelihood, observed minus expected choices, after every block.

        The step of a row shrinks with the root of the sum of its squared gradients.
        """
        whole_rows = self.weights.view(f"V{self.weights.itemsize * BRANCHES}").ravel()  # copied faster than by branch
        for at, scores in self.blocks(choices):
            missing = np.exp(scores, out=scores)
            missing *= (-1 / (missing @ _ONES))[:, None]
            missing[np.arange(len(missing)), choices.branch[at]] += 1
            own, gradient = _sums_by_row(choices.rows[:, at].ravel(), missing)
            spent = self.spent[own] = self.spent.take(own) + np.einsum("ij,ij->i", gradient, gradient)
            gradient *= (STEP / np.sqrt(CAUTION + spent))[:, None]
            gradient += self.weights.take(own, axis=0)
            whole_rows[own] = gradient.view(whole_rows.dtype).ravel()


def _sums_by_row(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows and the sum of the values of each. rows names one for every value, and so again for each feature."""
    order = np.argsort(rows)
    starts = np.flatnonzero(np.diff(rows[order], prepend=-1))
    source, size = order % len(values), np.diff(starts, append=len(rows))
    sums = values.take(source[starts], axis=0)
    several = size > 1  # the others are sums already
    if several.any():
        ends = np.cumsum(size[several])
        sums[several] = np.add.reduceat(values.take(source[np.repeat(several, size)], axis=0), ends - size[several])
    return rows[order[starts]], sums


def count_words(docs: DataFrame, text: str) -> DataFrame:
    """Occurrences n of every token (code) in all texts, with its ending."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = list(token_slices(batch[text]))
            codes, first, n = np.unique(np.concatenate([t.code for t in tokens] or [np.zeros(0, np.uint64)]), return_index=True, return_counts=True)
            endings = np.concatenate([t.ending for t in tokens] or [np.zeros(0, np.int32)])[first]
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(endings), pa.array(n)], ["code", "ending", "n"])

    partial = docs.select(text).mapInArrow(counted, "code long, ending int, n long")
    return partial.groupBy("code").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def untrained_model(counts: DataFrame) -> Model:
    """A model whose probabilities are those of smoothed word counts, whatever came before."""
    endings = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow().to_pandas()  # 65,536 at most
    endings = endings.sort_values(["n", "ending"], ascending=[False, True])
    total = int(endings["n"].sum())
    known = GROWTH * total ** (1 / 3)
    # The commonest words, by sixteenths of a doubling of their count, so that no worker has to sort or send more.
    level = F.floor(16 * F.log2("n")).alias("level")
    levels = sorted(counts.groupBy(level).count().collect(), reverse=True)
    fitting = [r["level"] for r, held in zip(levels, np.cumsum([r["count"] for r in levels]), strict=True) if held <= known]
    lexicon = counts.where(level >= min(fitting, default=1 << 20)).toArrow()
    codes, ending, n = (lexicon[c].to_numpy() for c in ("code", "ending", "n"))

    class_of_ending = (OWN_ENDINGS + mix(np.arange(1 << 16, dtype=np.uint64)) % np.uint64(CLASSES - OWN_ENDINGS)).astype(np.int64)
    class_of_ending[endings["ending"][:OWN_ENDINGS]] = np.arange(min(OWN_ENDINGS, len(endings)))
    rest = np.bincount(class_of_ending[endings["ending"].to_numpy(np.int64)], endings["n"] + SMOOTHING * endings["words"], CLASSES) + SMOOTHING

    placed = np.flatnonzero(n >= LEAST_COUNT)
    placed = placed[np.lexsort((codes[placed], -n[placed], class_of_ending[ending[placed]]))]
    leaves = np.full(len(codes), -1)
    leaves[placed] = CLASSES + np.arange(len(placed))
    classes, mass = class_of_ending[ending[placed]], n[placed] + SMOOTHING
    rest = np.maximum(rest - np.bincount(classes, mass, CLASSES), SMOOTHING)
    # In the tree, the words of a class are followed by its other words.
    order = np.lexsort((np.append(np.ones(CLASSES), np.zeros(len(placed))), np.append(np.arange(CLASSES), classes)))
    tree, place = class_tree(np.append(rest, mass)[order]), np.argsort(order)
    rows = max(LEAST_ROWS, 1 << round(np.log2(max(known, 1))))
    sort = np.argsort(codes.view(np.uint64))
    return Model(
        total, int(endings["words"].sum()), codes.view(np.uint64)[sort], n[sort], leaves[sort], class_of_ending, rest,
        Tree(tree.node[place], tree.branch[place], tree.bias), np.zeros((rows, BRANCHES), np.float32), np.zeros(rows, np.float32),
    )


def train(model: Model, docs: DataFrame, text: str, order: Column) -> None:
    """Fit the weights of a model to all texts, a part of them (by order, a number) in each round."""
    copies = max(1, model.total // (WORDS_PER_ROW * len(model.weights)))
    docs = docs.select(text, F.pmod(order, F.lit(ROUNDS)).alias("_round"))
    schema = "salt int, chunk int, spent binary, weights binary"
    salts = math.isqrt(copies)
    for turn in range(ROUNDS):

        def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = replace(model, weights=model.weights.copy(), spent=model.spent.copy())
            for batch in batches:
                for tokens in token_slices(batch[text]):
                    own.learn(own.choices(tokens, own.look_up(tokens)[1]))
            salt = TaskContext.get().partitionId() % salts  # the same when a lost task runs again
            for chunk, start in enumerate(range(0, len(own.weights), _CHUNK)):
                at = slice(start, start + _CHUNK)
                yield _packed(salt, chunk, own.spent[at] - model.spent[at], own.weights[at])

        part = docs.where(F.col("_round") == turn).select(text)
        found = part.coalesce(copies).mapInArrow(learned, schema)
        for keys in (["chunk", "salt"], ["chunk"]):
            found = found.groupBy(*keys).applyInArrow(_average, schema)
        for row in found.collect():
            at = slice(row["chunk"] * _CHUNK, (row["chunk"] + 1) * _CHUNK)
            model.weights[at] = np.frombuffer(row["weights"], np.float16).reshape(-1, BRANCHES)
            model.spent[at] += np.frombuffer(row["spent"], np.float32) / copies


def _packed(salt: int, chunk: int, spent: np.ndarray, weights: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array([salt], pa.int32()), pa.array([chunk], pa.int32()), pa.array([spent.astype(np.float32).tobytes()]), pa.array([weights.astype(np.float16).tobytes()])]
    return pa.RecordBatch.from_arrays(columns, ["salt", "chunk", "spent", "weights"])


def _average(rows: pa.Table) -> pa.Table:
    """One chunk from several copies: the mean of the weights of each row, by how much a copy corrected it."""
    total, sums = 0.0, 0.0
    for spent, weights in zip(rows["spent"], rows["weights"], strict=True):
        corrected = np.frombuffer(spent.as_buffer(), np.float32).astype(float)
        total = total + corrected
        # Rows that no copy corrected keep their weights.
        sums = sums + np.frombuffer(weights.as_buffer(), np.float16).reshape(-1, BRANCHES) * (corrected + 1e-9)[:, None]
    mean = sums / (total + 1e-9 * len(rows))[:, None]
    return pa.Table.from_batches([_packed(0, rows["chunk"][0].as_py(), total, mean)])


def score_texts(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text, learning from the rows for which training is true.

    Returns the columns of docs without the text and with n_tokens (words and the end), n_known (tokens that occur in
    training texts), train_tokens, base_score (log10 probability by smoothed word counts alone) and score (by the
    model). Words are lower-cased (A-Z). A null text counts as empty: it has the end token only. Without training rows
    every token is unknown.
    """
    new = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    counts = saved(count_words(docs.where(training).select(text), text))
    model = untrained_model(counts)
    train(model, docs.where(training), text, F.xxhash64(F.lit("round"), F.col(key)))
    total = model.total + SMOOTHING * (model.distinct + 1)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, tokens in ((int(t.row[0]), t) for t in token_slices(batch["_text"])):
                rows = int(tokens.row[-1]) + 1 - start
                count, leaves = model.look_up(tokens)
                choices = model.choices(tokens, leaves)
                log_p = np.bincount(choices.token, model.log_p(choices), len(leaves)) / np.log(10)
                # The share of words outside the lexicon is added once their counts are joined.
                share = np.where(count >= 0, np.log10(np.maximum(count, 0) + SMOOTHING), 0.0)
                log_p += np.where(leaves < CLASSES, share - np.log10(model.rest)[np.minimum(leaves, CLASSES - 1)], 0.0)
                own = tokens.row - start
                unknown = np.flatnonzero(count < 0)
                ends = np.concatenate([[0], np.cumsum(np.bincount(own[unknown], minlength=rows))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["_doc"].slice(start, rows), pa.array(np.bincount(own, minlength=rows)), pa.array(np.bincount(own, count >= 0, rows).astype(np.int64)),
                        pa.array(np.bincount(own, share - np.log10(total), rows)), pa.array(np.bincount(own, log_p, rows)),
                        pa.ListArray.from_arrays(ends, tokens.code[unknown].view(np.int64)),
                    ],
                    ["_doc", "n_tokens", "n_known", "base_score", "score", "_rare"],
                )

    rows = docs.select(F.struct(*[c for c in docs.columns if c != text and c not in new]).alias("_doc"), F.col(text).alias("_text"))
    kinds = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double"}
    schema = rows.select("_doc").schema
    for name, kind in kinds.items():
        schema = schema.add(name, kind)
    schema = schema.add("_rare", T.ArrayType(T.LongType()))
    found = saved(rows.mapInArrow(scored, schema).withColumn("_row", F.monotonically_increasing_id()))
    rare = found.select("_row", F.explode("_rare").alias("code")).groupBy("_row", "code").agg(F.count("*").alias("times"))
    rare = rare.join(counts.select("code", "n"), "code", "left").groupBy("_row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + F.lit(SMOOTHING))).alias("_share"),
    )
    known, share = F.coalesce("_known", F.lit(0)), F.coalesce("_share", F.lit(0.0))
    return found.join(rare, "_row", "left").select(
        "_doc.*", "n_tokens", (F.col("n_known") + known).alias("n_known"), F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("base_score") + share).alias("base_score"), (F.col("score") + share).alias("score"),
    )


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by a model of those outside the held-out tenth."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    return score_texts(docs.withColumn("held_out", held_out), ~held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )

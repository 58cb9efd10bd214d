"""Near-duplicate documents by MinHash with banding, links confirmed on full shingle sets, and their components.

Texts with equal shingle sets are one class and take part once. Classes that share a band are compared with the most
central class of that band, so a band of n classes costs n comparisons. Classes still apart after that are compared
with every class of another component in their bands: no link is lost to a crowd, and no crowd is paired with itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripgrid.llm.components import connected_components
from tripgrid.llm.tables import join_small, read_table, saved
from tripgrid.llm.words import mix, word_blocks

#: 32 bands of 4 minima: a pair of similarity 0.8 shares no band with probability 5e-8.
BANDS, ROWS = 32, 4
#: Differing bits of two 128-bit sketches: 13 expected at similarity 0.8, more than this with probability 2.5e-8.
MAX_DIFFERING_BITS = 34
#: Bands of more classes are compared in blocks instead of by a join; a block holds so many classes.
CROWD, BLOCK = 48, 512
_random = np.random.Generator(np.random.PCG64(42))
_FACTORS = (_random.integers(0, 1 << 32, (BANDS * ROWS, 1), np.uint64) | np.uint64(1)).astype(np.uint32)
_OFFSETS = _random.integers(0, 1 << 32, (BANDS * ROWS, 1), np.uint64).astype(np.uint32)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row and sorted distinct shingle codes of every text with a word. A text of fewer words is one shingle."""

    def shingles(parts: list[np.ndarray]) -> np.ndarray:
        codes = np.concatenate(parts)
        width = min(size, len(codes))
        found = codes[: len(codes) - width + 1]
        for i in range(1, width):
            found = mix(found * np.uint64(3) + codes[i : len(codes) - width + 1 + i])
        return np.unique(found)

    row, parts = -1, []
    for words in word_blocks(texts):
        cuts = np.flatnonzero(np.diff(words.row)) + 1
        for own, codes in zip(words.row[np.concatenate([[0], cuts])], np.split(words.code, cuts), strict=True):
            if own != row and parts:
                yield row, shingles(parts)
                parts = []
            row = int(own)
            parts.append(codes)
    if parts:
        yield row, shingles(parts)


def minima(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of each universal hash function over a set of shingles."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(short), 1024):
        np.minimum(lowest, (_FACTORS * short[start : start + 1024] + _OFFSETS).min(axis=1), out=lowest)
    return lowest


def _signatures(texts: pa.Array, size: int) -> list[pa.Array]:
    """n_shingles, the two halves of a digest of the set, those of a 128-bit sketch, and the band keys, by row."""
    n = len(texts)
    numbers, lowest = np.zeros((5, n), np.int64), np.zeros((n, BANDS * ROWS), np.uint32)
    for row, found in shingle_sets(texts, size):
        numbers[:3, row] = len(found), found.sum().astype(np.int64), mix(found).sum().astype(np.int64)
        lowest[row] = minima(found)
    bits = np.packbits((lowest * np.uint32(0x9E3779B1)) >> np.uint32(31) != 0, axis=1)
    numbers[3:] = bits.view(np.int64).T
    keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], n, axis=0)
    for i in range(ROWS):
        keys = mix(keys * np.uint64(3) + lowest[:, i::ROWS])
    bands = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * BANDS, keys.reshape(-1).view(np.int64))
    return [*map(pa.array, numbers), bands]


def _link_pairs(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full shingle sets have the wanted similarity."""
    pairs = saved(pairs)
    sets = _sets_of(texts, pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), size)

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [_similar(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), percent) for x, y in zip(batch["x"], batch["y"], strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    first, second = (sets.select(F.col("node").alias(n), F.col("shingles").alias(s)) for n, s in (("a", "x"), ("b", "y")))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "x", "y").mapInArrow(confirmed, "a long, b long")


def _similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    both = np.concatenate([x, y])
    both.sort()
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (len(x) + len(y) - shared)


def _sets_of(texts: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """Shingle sets (binary) of some nodes, computed from their whole texts."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                found = [s.tobytes() for _, s in shingle_sets(part["text"], size)]
                yield pa.RecordBatch.from_arrays([part["node"], pa.array(found, pa.binary())], ["node", "shingles"])

    return saved(join_small(texts, saved(nodes), "node", "leftsemi").select("node", "text").mapInArrow(sets, "node long, shingles binary"))


def _links_of_crowds(crowds: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between components in large bands (band, node, component, main): blocks of the nodes outside the main
    component of a band against blocks of all its nodes."""
    sets = _sets_of(texts, crowds.select("node").distinct(), size)
    blocks = crowds.groupBy("band").agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"),
        F.ceil(F.count_if(F.col("component") != F.col("main")) / BLOCK).cast("int").alias("asking"),
    )
    crowds = crowds.join(blocks, "band").join(sets, "node")

    def placed(rows: DataFrame, asks: bool) -> DataFrame:
        """Rows of one side, in their own block and once for every block of the other side."""
        own, other, from_to = ("asking", "blocks", ("from", "to")) if asks else ("blocks", "asking", ("to", "from"))
        own_block = F.pmod(F.xxhash64("node"), own).cast("int").alias(from_to[0])
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(from_to[1])
        return rows.select("band", "node", "component", "shingles", F.lit(asks).alias("asks"), own_block, every)

    sides = placed(crowds.where("component != main"), True).unionByName(placed(crowds, False))

    def compare(rows: pa.Table) -> pa.Table:
        asks = rows["asks"].to_numpy()
        node, component = rows["node"].to_numpy(), rows["component"].to_numpy()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in rows["shingles"]]
        asking, asked = np.flatnonzero(asks), np.flatnonzero(~asks)
        found: list[tuple[int, int]] = []
        if len(asking) and len(asked):
            codes = np.concatenate([sets[i] for i in asking])
            owners = np.repeat(np.arange(len(asking)), [len(sets[i]) for i in asking])
            order = np.argsort(codes, kind="stable")
            codes, owners = codes[order], owners[order]
            sizes = np.array([len(sets[i]) for i in asking])
            for j in asked:
                low, high = np.searchsorted(codes, sets[j], "left"), np.searchsorted(codes, sets[j], "right")
                lengths = high - low
                at = np.repeat(low - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
                shared = np.bincount(owners[at], minlength=len(asking))
                linked = (100 * shared >= percent * (sizes + len(sets[j]) - shared)) & (component[asking] != component[j])
                found += [(int(node[i]), int(node[j])) for i in asking[linked]]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return sides.groupBy("band", "from", "to").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents linked by a similarity (Jaccard, over distinct shingles of `size` words) of percent or more.

    Returns the columns of docs with n_shingles, component_id (the smallest key in the group), kept, true for the
    document with that key (and rows that repeat it), and first, true for exactly one row of each group, also where keys
    repeat or are null. A-Z count as a-z. A text with fewer words is one shingle; null, empty and blank texts have none,
    are linked with nothing, kept and first.
    """
    columns = [c for c in docs.columns if c not in ("n_shingles", "component_id", "kept", "first")]
    rows = docs.select(F.monotonically_increasing_id().alias("_row"), F.struct(*columns).alias("_doc"), F.col(text).alias("_text"))
    names = ["n_shingles", "_set_a", "_set_b", "_sketch_a", "_sketch_b", "_bands"]

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["_row"], batch["_doc"], *_signatures(batch["_text"], size)], ["_row", "_doc", *names])

    schema = rows.select("_row", "_doc").schema
    for name in names:
        schema = schema.add(name, T.ArrayType(T.LongType()) if name == "_bands" else T.LongType())
    table = saved(rows.mapInArrow(signed, schema))

    by_set = ["n_shingles", "_set_a", "_set_b"]
    own_key = F.col(f"_doc.{key}")
    place = F.struct(own_key.isNull().alias("null"), own_key.alias("key"), "_row")  # rows in order of keys, null last
    classes = saved(
        table.where("n_shingles > 0").groupBy(*by_set).agg(F.min("_row").alias("node"), F.min(own_key).alias("_key"), F.min(place).alias("_first"))
    )
    nodes = table.join(classes.select(F.col("node").alias("_row")), "_row", "leftsemi")
    texts = table.select(F.col("_row").alias("node"), F.col(f"_doc.{text}").alias("text"))
    bands = saved(nodes.select(F.col("_row").alias("node"), "_sketch_a", "_sketch_b", F.explode("_bands").alias("band")))
    sizes = bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = saved(bands.join(sizes, "band"))

    centrality = members.groupBy("node").agg(F.sum("size").alias("reach"))
    center = F.max_by(F.struct("node", "_sketch_a", "_sketch_b"), F.struct("reach", -F.col("node"))).alias("center")
    centers = members.join(centrality, "node").groupBy("band").agg(center)
    links = saved(_link_pairs(_candidates(members, centers.select("band", "center.*")), texts, size, percent))

    components = saved(connected_components(links))
    labelled = members.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    counts = labelled.groupBy("band", "component").agg(F.count("*").alias("n"))
    mixed = counts.groupBy("band").agg(F.max_by("component", "n").alias("main"), F.count("*").alias("components")).where("components > 1")
    apart = saved(labelled.join(mixed, "band").select("band", "node", "_sketch_a", "_sketch_b", "size", "component", "main"))
    small, large = apart.where(F.col("size") <= CROWD), apart.where(F.col("size") > CROWD)
    rest = _link_pairs(_candidates(small.where("component != main"), small), texts, size, percent)
    rest = rest.unionByName(_links_of_crowds(large, texts, size, percent))
    components = saved(connected_components(links.unionByName(rest)))

    classes = classes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = classes.groupBy("component").agg(F.min("_key").alias("component_id"), F.min("_first")["_row"].alias("_first"))
    classes = classes.drop("_first").join(smallest, "component").select(*by_set, "component", "component_id", "_first")
    grouped = table.select("_row", "_doc", *by_set).join(classes, by_set, "left")
    grouped = grouped.withColumn("component_id", F.when(F.col("n_shingles") == 0, own_key).otherwise(F.col("component_id")))
    first = (F.col("n_shingles") == 0) | (F.col("_row") == F.col("_first"))
    return grouped.select("_doc.*", "n_shingles", "component_id", own_key.eqNullSafe(F.col("component_id")).alias("kept"), first.alias("first"))


def _candidates(members: DataFrame, others: DataFrame) -> DataFrame:
    """Distinct pairs of nodes that share a band and have similar sketches; of different components, if these are known."""
    others = others.select("band", F.col("node").alias("_other"), F.col("_sketch_a").alias("_a"), F.col("_sketch_b").alias("_b"), *([F.col("component").alias("_component")] if "component" in others.columns else []))
    differing = F.bit_count(F.col("_sketch_a").bitwiseXOR(F.col("_a"))) + F.bit_count(F.col("_sketch_b").bitwiseXOR(F.col("_b")))
    condition = (members["band"] == others["band"]) & (F.col("node") != F.col("_other")) & (differing <= MAX_DIFFERING_BITS)
    if "component" in members.columns:
        condition &= F.col("component") != F.col("_component")
    return members.join(others, condition).select(F.least("node", "_other").alias("a"), F.greatest("node", "_other").alias("b")).distinct()


def grouped_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their word pairs."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs, size=2).select("doc_id", "n_shingles", "component_id", "kept")

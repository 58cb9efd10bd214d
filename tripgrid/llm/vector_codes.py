"""Short codes for vectors: each part of a vector becomes the number of the nearest entry in that part's codebook.

Codebooks are learned by Lloyd's rounds with resident members. The parts of all vectors are spread by their place in the
vector, their nearest entry and a salt. An entry's owners keep its members as they are from round to round and add
them up in place; only parts whose nearest entry has changed move to new owners, in one shuffle. The codebooks
themselves (places x entries x components of a part) are small whatever the number of vectors, and go to every task.
All arithmetic is on integers, so the order of rows never matters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripgrid.llm.tables import join_small, read_table, saved

#: Members that one owner keeps at most, or nearly so, if all vectors are alike. Salts by id spread them.
MEMBERS = 100_000
#: Larger components count as this, so that no sum of squares overflows.
LARGEST = 1 << 18
OWNED = "place int, entry int, salt int, members binary, moved boolean"


def usable(vector: Column) -> Column:
    """True for a vector that is not null or empty and has only finite components."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _integers(vectors: pa.Array, scale: int) -> np.ndarray:
    """Vectors of one length as rows of whole numbers, floor(scale * component)."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(np.clip(flat, -LARGEST, LARGEST) * scale).astype(np.int64).reshape(len(vectors), -1)


def nearest_entries(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry for each part, the first one of several, and the squared distance to it."""
    entries, distances = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    for start in range(0, len(parts), 4096):
        apart = ((parts[start : start + 4096, None, :] - codebook[None]) ** 2).sum(axis=2)
        entries[start : start + 4096] = apart.argmin(axis=1)
        distances[start : start + 4096] = apart.min(axis=1)
    return entries, distances


def _members(place: int, salt: np.ndarray, entries: np.ndarray, parts: np.ndarray, moved: bool) -> Iterator[dict]:
    """Parts in one row for each entry and salt."""
    order = np.lexsort((salt, entries))
    entries, salt, parts = entries[order], salt[order], parts[order]
    cuts = np.flatnonzero((np.diff(entries) != 0) | (np.diff(salt) != 0)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(parts)], strict=True):
        if end > start:
            yield {"place": place, "entry": int(entries[start]), "salt": int(salt[start]), "members": parts[start:end].tobytes(), "moved": moved}


def _arrow(rows: list[dict]) -> pa.RecordBatch:
    kinds = {"place": pa.int32(), "entry": pa.int32(), "salt": pa.int32(), "members": pa.binary(), "moved": pa.bool_()}
    return pa.RecordBatch.from_pylist(rows, pa.schema(list(kinds.items())))


def _settled(moving: DataFrame, width: int) -> DataFrame:
    """Bring moving members to their owners, who keep all that arrive for them in one row, with its sums."""

    def settle(rows: pa.Table) -> pa.Table:
        owner = rows.slice(0, 1).select(["place", "entry", "salt"]).to_pylist()[0]
        members = b"".join(m.as_py() for m in rows["members"])
        return pa.Table.from_batches([_arrow([owner | {"members": members, "moved": False}])])

    return _with_sums(moving.groupBy("place", "entry", "salt").applyInArrow(settle, OWNED), width)


def _with_sums(owned: DataFrame, width: int) -> DataFrame:
    """Owners' rows with the number of members and their sum, taken where the members are."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.frombuffer(m.as_buffer(), np.int64).reshape(-1, width) for m in batch["members"]]
            counts, sums = pa.array([len(p) for p in parts], pa.int64()), pa.array([p.sum(axis=0).tolist() for p in parts], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, counts, sums], [*batch.schema.names, "n", "sums"])

    return owned.mapInArrow(add, OWNED + ", n long, sums array<long>")


def _updated(codebooks: np.ndarray, owned: DataFrame) -> np.ndarray:
    """Codebooks with each entry replaced by the rounded-down mean of its members; unused entries stay."""
    totals = owned.groupBy("place", "entry").agg(F.sum("n").alias("n"), *[F.sum(F.col("sums")[i]).alias(f"_{i}") for i in range(codebooks.shape[2])])
    new = codebooks.copy()
    for place, entry, n, *sums in totals.collect():  # one row for each entry at most
        new[place, entry] = np.array(sums, np.int64) // n
    return new


def learn_codebooks(vectors: DataFrame, parts: int, entries: int, rounds: int, scale: int) -> np.ndarray:
    """Codebooks (place, entry, component) of whole numbers for frames with columns id and vector, all of one length.

    They start as the vectors with the smallest ids and are improved by so many rounds.
    """
    first = vectors.orderBy("id", "vector").limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    codebooks = np.ascontiguousarray(_integers(first, scale).reshape(len(first), parts, -1).transpose(1, 0, 2))
    width, salts = codebooks.shape[2], 1 + vectors.count() // MEMBERS

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _integers(batch["vector"], scale).reshape(len(batch), parts, width)
            salt, found = batch["salt"].to_numpy(), []
            for place in range(parts):
                nearest = nearest_entries(values[:, place], codebooks[place])[0]
                found += _members(place, salt, nearest, values[:, place], True)
            yield _arrow(found)

    salt = F.pmod(F.xxhash64("id"), F.lit(salts)).cast("int").alias("salt")
    owned = saved(_settled(vectors.select("vector", salt).mapInArrow(assign, OWNED), width))
    for round_ in range(rounds):
        codebooks = _updated(codebooks, owned)
        if round_ == rounds - 1:
            return codebooks

        def reassign(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray = codebooks) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    values = np.frombuffer(row["members"], np.int64).reshape(-1, width)
                    new = nearest_entries(values, codebooks[row["place"]])[0]
                    for stay in (True, False):
                        own = (new == row["entry"]) == stay
                        yield _arrow(list(_members(row["place"], np.full(own.sum(), row["salt"]), new[own], values[own], not stay)))

        judged = saved(owned.select("place", "entry", "salt", "members", "moved").mapInArrow(reassign, OWNED))
        owned = saved(_with_sums(judged.where("not moved"), width).unionByName(_settled(judged.where("moved"), width)))
    return codebooks


def encode_vectors(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256, key: str = "vec_id", vector: str = "embedding"
) -> tuple[DataFrame, np.ndarray]:
    """Codes of vectors and the codebooks to read them with.

    Returns the columns of vectors with code (two hex digits a part: the number of its nearest entry, at most 256) and
    error (squared distance from the entries, in whole numbers of 1/scale), and codebooks by part, entry and component.
    Columns of these names are replaced. Rows whose vector is null, empty or holds null or non-finite components are left
    out, and so are those of another length than the vector with the smallest key; null keys come last. That length must
    be a multiple of parts. Components beyond 2**18 count as that. Repeated rows count each time. With fewer rows than
    entries, each is an entry; without rows the codebooks are empty.
    """
    columns = [c for c in vectors.columns if c not in ("code", "error")]
    rows = vectors.where(usable(F.col(vector))).select(F.struct(*columns).alias("_row"), F.col(key).alias("id"), F.col(vector).alias("vector"))
    kept = saved(rows)
    schema = T.StructType([*rows.select("_row").schema.fields, *T.StructType.fromDDL("code string, error long").fields])
    head = kept.orderBy(F.col("id").asc_nulls_last(), "vector").select(F.size("vector")).first()
    if head is None:
        return vectors.sparkSession.createDataFrame([], schema).select("_row.*", "code", "error"), np.zeros((parts, 0, 0), np.int64)
    if head[0] % parts:
        raise ValueError(f"vectors of {head[0]} components can't be cut into {parts} equal parts")
    kept = kept.where(F.size("vector") == head[0])
    codebooks = learn_codebooks(kept.select(F.struct(F.col("id").isNull().alias("none"), "id").alias("id"), "vector"), parts, entries, rounds, scale)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _integers(batch["vector"], scale).reshape(len(batch), parts, head[0] // parts)
            found = [nearest_entries(values[:, place], codebooks[place]) for place in range(parts)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8).tobytes().hex()
            texts = [codes[2 * parts * i : 2 * parts * (i + 1)] for i in range(len(batch))]
            yield pa.RecordBatch.from_arrays([batch["_row"], pa.array(texts, pa.string()), pa.array(sum(d for _, d in found))], ["_row", "code", "error"])

    return kept.select("_row", "vector").mapInArrow(encode, schema).select("_row.*", "code", "error"), codebooks


def encoded_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings, their error, that of all with the same label, and a digest of the codebooks."""
    coded, codebooks = encode_vectors(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label"))
    coded = saved(coded.select("vec_id", "label", "code", "error"))
    label = [F.col("label").isNull().alias("_none"), F.coalesce("label", F.lit(0)).alias("_label")]  # nulls together
    errors = saved(coded.groupBy(*label).agg(F.try_sum("error").alias("label_error")))
    digest = hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
    found = join_small(coded.select("*", *label), errors, ["_none", "_label"])
    return found.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))

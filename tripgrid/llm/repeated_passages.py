"""Removal of passages that occur elsewhere word for word, found by anchors on fixed blocks.

Every text is cut into reference blocks that do not overlap, about half as long as a passage, so each passage holds a
whole block. The blocks are indexed and probed with every rolling window of every text. Where a block occurs again, the
match is extended on both sides to all passages around it, which are compared in the same way. Passages found
again overlap to maximal exact repeats.

Documents are handled in slices of a few megabytes. A slice asks about each of its windows once, however often it
holds it, so a passage in a third of all documents adds one short row a slice. Codes go to buckets of bounded
size by their first bits. The answer is one bit a code.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from tripgrid.llm.tables import read_table, saved
from tripgrid.llm.words import all_words, join_words, small_batches, spans, window_codes

#: Text in a slice of documents, and text whose windows fall into one bucket. The exchange has a row for each slice and
#: bucket, so both may be larger where executors have more memory and text is counted in hundreds of terabytes.
SLICE_BYTES, BUCKET_BYTES = 3 << 20, 32 << 20
#: What a slice asks of a bucket: which of its sorted codes other slices have too. asks marks the codes that need an answer.
QUESTION = "slice long, bucket int, n int, codes binary, asks binary"
RESULT = "n_words long, n_removed long, repeats array<struct<start: long, length: long>>, kept_text string"
RESULT_NAMES = ["n_words", "n_removed", "repeats", "kept_text"]


def _pack(docs: DataFrame, text: str) -> DataFrame:
    """Documents in slices, each a compressed Arrow stream: columns slice, size (bytes of text) and docs."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch["_doc"], pc.struct_field(batch["_doc"], text), SLICE_BYTES):
                out = pa.BufferOutputStream()
                stored = pa.RecordBatch.from_arrays([part], ["_doc"])
                with pa.ipc.new_stream(out, stored.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                    stream.write_batch(stored)
                yield pa.RecordBatch.from_pylist([{"size": part.nbytes, "docs": out.getvalue().to_pybytes()}])

    return saved(docs.mapInArrow(pack, "size long, docs binary").select(F.monotonically_increasing_id().alias("slice"), "size", "docs"))


def _deflate(codes: np.ndarray) -> bytes:
    """Sorted codes as compressed distances, byte by byte: those of the high bytes are mostly zero."""
    steps = np.diff(codes, prepend=codes.dtype.type(0))
    return pa.compress(steps.view(np.uint8).reshape(-1, steps.itemsize).T.tobytes(), codec="zstd", asbytes=True)


def _inflate(data: bytes, n: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, n * width, codec="zstd", asbytes=True), np.uint8).reshape(width, n)
    return np.cumsum(np.ascontiguousarray(planes.T).view(kind).ravel(), dtype=kind)


def _bits(data: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(data, np.uint8), count=n).astype(bool)


def _asked(questions: Iterator[dict]) -> pa.Table:
    kinds = {"slice": pa.int64(), "bucket": pa.int32(), "n": pa.int32(), "codes": pa.binary(), "asks": pa.binary()}
    return pa.Table.from_pylist(list(questions), pa.schema(list(kinds.items())))


def _found_elsewhere(questions: DataFrame, kind: type) -> DataFrame:
    """Answers to the questions of slices: for each bucket, one bit for each asked code, set if another slice has it."""

    def answer(rows: pa.Table) -> pa.Table:
        sets = [_inflate(c.as_py(), n.as_py(), kind) for c, n in zip(rows["codes"], rows["n"], strict=True)]
        every = np.sort(np.concatenate(sets))
        repeated = every[1:][every[1:] == every[:-1]]
        found = []
        for own, asks in zip(sets, rows["asks"], strict=True):
            asked = own[_bits(asks.as_py(), len(own))]
            place = np.searchsorted(repeated, asked)
            known = np.zeros(len(asked), bool)
            known[place < len(repeated)] = repeated[place[place < len(repeated)]] == asked[place < len(repeated)]
            found.append(np.packbits(known).tobytes() if known.any() else None)
        return pa.table({"slice": rows["slice"], "bucket": rows["bucket"], "found": pa.array(found, pa.binary())}).drop_null()

    return questions.groupBy("bucket").applyInArrow(answer, "slice long, bucket int, found binary")


class _Slice:
    """The words of some documents, their anchors and the passages around these."""

    def __init__(self, number: int, docs: pa.BinaryScalar, text: str, length: int, bits: int):
        self.number, self.length, self.bits, self.block = number, length, bits, (length + 1) // 2
        self.docs = next(iter(pa.ipc.open_stream(docs.as_buffer())))["_doc"]
        self.texts = pc.struct_field(self.docs, text)
        self.words = all_words(self.texts, lower=False)
        heads = np.flatnonzero(np.diff(self.words.row, prepend=-1))
        place = np.arange(len(self.words.row)) - np.repeat(heads, np.diff(heads, append=len(self.words.row)))
        start, code = self._windows(self.block)
        self.probes = code >> np.uint64(32 - bits)  # enough bits to tell most apart; passages are compared in full
        own = place[start] % self.block == 0
        self.block_start, self.block_code = start[own], self.probes[own]

    def _windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and codes of all windows of so many words that lie in one document."""
        row = self.words.row
        start = np.flatnonzero(row[: max(len(row) - width + 1, 0)] == row[width - 1 :])
        return start, window_codes(self.words.code, width)[start]

    def _questions(self, codes: np.ndarray, asked: np.ndarray, kind: type) -> Iterator[dict]:
        """Distinct codes by bucket (their first bits), with marks on those in asked (sorted)."""
        width = 8 * np.dtype(kind).itemsize
        shift = np.uint64(32 if width == 32 else 64 - self.bits)
        edges = np.searchsorted(codes, np.arange(1, 1 << self.bits, dtype=np.uint64) << shift)
        marks = np.zeros(len(codes), bool)
        marks[np.searchsorted(codes, asked)] = True
        for bucket, (low, high) in enumerate(zip([0, *edges], [*edges, len(codes)], strict=True)):
            if high > low:
                own = codes[low:high].astype(kind)  # the first bits are those of the bucket
                yield {"slice": self.number, "bucket": bucket, "n": high - low, "codes": _deflate(own), "asks": np.packbits(marks[low:high]).tobytes()}

    def _answered(self, codes: np.ndarray, asked: np.ndarray, answers: list[dict], shift: int) -> np.ndarray:
        """Those of the asked codes that occur again, in another slice or in this one (codes holds them all, sorted)."""
        found = [codes[1:][codes[1:] == codes[:-1]]]
        buckets = asked >> np.uint64(shift) if shift < 64 else np.zeros(len(asked), np.uint64)
        for one in answers:
            low, high = np.searchsorted(buckets, one["bucket"], "left"), np.searchsorted(buckets, one["bucket"], "right")
            found.append(asked[low:high][_bits(one["found"], high - low)])
        return np.concatenate(found)

    def probe_questions(self) -> Iterator[dict]:
        return self._questions(np.unique(self.probes), np.unique(self.block_code), np.uint32)

    def passages(self, anchors: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        """Starts and codes of the passages that hold a block found again."""
        again = self._answered(np.sort(self.probes), np.unique(self.block_code), anchors, 32)
        hits = self.block_start[np.isin(self.block_code, again)]
        near = np.zeros(len(self.words.row) + 1, np.int32)
        np.add.at(near, np.maximum(hits + self.block - self.length, 0), 1)
        np.add.at(near, hits + 1, -1)
        start, code = self._windows(self.length)
        own = np.cumsum(near)[start] > 0
        return start[own], code[own]

    def passage_questions(self, anchors: list[dict]) -> Iterator[dict]:
        codes = np.unique(self.passages(anchors)[1])
        return self._questions(codes, codes, np.uint64)

    def cleaned(self, anchors: list[dict], repeats: list[dict]) -> list[pa.Array]:
        """For each document, the columns of RESULT."""
        start, code = self.passages(anchors)
        start = start[np.isin(code, self._answered(np.sort(code), np.unique(code), repeats, 64 - self.bits))]
        row, n = self.words.row, len(self.docs)
        covered = np.zeros(len(row) + 1, np.int32)
        np.add.at(covered, start, 1)
        np.add.at(covered, start + self.length, -1)
        removed = np.cumsum(covered)[:-1] > 0
        edge = np.diff(row, prepend=-1) != 0
        first = np.flatnonzero(removed & (edge | ~np.roll(removed, 1)))
        last = np.flatnonzero(removed & (np.roll(edge, -1) | ~np.roll(removed, -1)))
        heads = np.searchsorted(row, np.arange(n))
        found = spans(row[first], n, {"start": first - heads[row[first]], "length": last - first + 1})
        counts = [np.bincount(row, minlength=n), np.bincount(row[removed], minlength=n)]
        return [*map(pa.array, counts), found, join_words(self.texts, row, ~removed)]


def remove_repeated_passages(docs: DataFrame, length: int = 50, text: str = "text") -> DataFrame:
    """Remove every word that lies in a passage of so many consecutive words which also starts anywhere else.

    Words are runs of characters other than space and 0x09-0x0D, compared unchanged. All passages are judged on the input,
    so of several copies none is left. Returns the columns of docs with n_words, n_removed, repeats (the maximal
    stretches removed, as the number of their first word, from 0, and their length) and kept_text (the words left, joined
    by one space); columns of these names are replaced, so none may hold the text. Null and blank texts have no words and an empty kept_text.
    Repeated rows are copies of each other. Passages are compared by 64-bit codes of their words.
    """
    columns = [c for c in docs.columns if c not in RESULT_NAMES]
    rows = docs.select(F.struct(*columns).alias("_doc"))
    packed = _pack(rows, text)
    total = packed.agg(F.sum("size")).first()[0] or 0
    bits = max(0, (total // BUCKET_BYTES).bit_length())

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, docs in zip(batch["slice"], batch["docs"], strict=True):
                yield from _asked(_Slice(number.as_py(), docs, text, length, bits).probe_questions()).to_batches()

    def extend(own: pa.Table, anchors: pa.Table) -> pa.Table:
        part = _Slice(own["slice"][0].as_py(), own["docs"][0], text, length, bits)
        return _asked(part.passage_questions(anchors.to_pylist()))

    def clean(own: pa.Table, answers: pa.Table) -> pa.Table:
        part = _Slice(own["slice"][0].as_py(), own["docs"][0], text, length, bits)
        anchors, repeats = ([a for a in answers.to_pylist() if a["extended"] == extended] for extended in (False, True))
        columns = [part.docs, *part.cleaned(anchors, repeats)]
        return pa.Table.from_arrays(columns, ["_doc", *RESULT_NAMES])

    def with_answers(answers: DataFrame) -> PandasCogroupedOps:
        return packed.select("slice", "docs").groupBy("slice").cogroup(answers.groupBy("slice"))

    anchors = saved(_found_elsewhere(packed.select("slice", "docs").mapInArrow(probe, QUESTION), np.uint32))
    repeats = saved(_found_elsewhere(with_answers(anchors).applyInArrow(extend, QUESTION), np.uint64))
    answers = anchors.withColumn("extended", F.lit(False)).unionByName(repeats.withColumn("extended", F.lit(True)))
    schema = T.StructType([*rows.schema.fields, *T.StructType.fromDDL(RESULT).fields])
    return with_answers(answers).applyInArrow(clean, schema).select("_doc.*", *RESULT_NAMES)


def cleaned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages of 35 words that occur more than once, as digests of what is left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    cleaned = remove_repeated_passages(docs, length=35)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))

"""Byte-pair encoding and decoding of whole texts with a public vocabulary file.

The merges of a piece are found with a segment tree over the ranks of adjacent pairs: its root names the leftmost
pair of the lowest rank, and a merge changes three leaves, so a piece of n bytes takes O(n log n) steps at any length.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.llm.tables import read_table

#: Pieces longer than this are encoded each time; shorter ones are remembered, so many at most in a worker.
LONG_PIECE, REMEMBERED = 40, 1 << 18
_NONE = 1 << 62


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class WordBpe:
    """Encoder for a tokenizer file whose pieces are lower-case words ending in a word-end mark."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.tokens = {i: token for token, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens |= {i: token for token, i in self.special.items()}
        self._special_pattern = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._pieces = regex.compile(pattern.replace(r"\s", r"\p{White_Space}")).findall
        letters = _byte_letters()
        self._inner = [vocab[c] for c in letters]
        self._last = [vocab[c + end] for c in letters]
        self._merges = {}
        for rank, (a, b) in enumerate(m if isinstance(m, list) else m.split(" ") for m in model["merges"]):
            self._merges[vocab[a], vocab[b]] = (rank, vocab[a + b])
        self._remembered = lru_cache(REMEMBERED)(self._encode_piece)

    def merge(self, ids: list[int]) -> list[int]:
        """Apply merges, lowest rank first and leftmost among equals, until no adjacent pair has one."""
        merges, count = self._merges, len(ids)
        if count < 2:
            return ids
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        leaves = 1 << (count - 1).bit_length()
        tree = [_NONE] * (2 * leaves)
        for i in range(count - 1):
            if found := merges.get((ids[i], ids[i + 1])):
                tree[leaves + i] = found[0] * count + i
        for node in range(leaves - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] != _NONE:
            left = tree[1] % count
            right = after[left]
            ids[left], ids[right] = merges[ids[left], ids[right]][1], -1
            following = after[left] = after[right]
            if following < count:
                before[following] = left
            for i in (right, left, before[left]):
                if i < 0:
                    continue
                j = after[i]
                found = merges.get((ids[i], ids[j])) if ids[i] >= 0 and j < count else None
                node, tree[leaves + i] = leaves + i, found[0] * count + i if found else _NONE
                while node > 1:
                    node >>= 1
                    lowest = min(tree[2 * node], tree[2 * node + 1])
                    if tree[node] == lowest:
                        break
                    tree[node] = lowest
        return [i for i in ids if i >= 0]

    def _encode_piece(self, piece: str) -> bytes:
        """The ids of a piece as little-endian unsigned 32-bit integers."""
        data = piece.encode("utf-8", "surrogatepass")
        ids = self.merge([*(self._inner[b] for b in data[:-1]), self._last[data[-1]]])
        return b"".join(i.to_bytes(4, "little") for i in ids)

    def _parts(self, text: str) -> Iterator[bytes]:
        start = 0
        for found in self._special_pattern.finditer(text) if self._special_pattern else ():
            yield from self._ordinary(text[start : found.start()])
            yield self.special[found[0]].to_bytes(4, "little")
            start = found.end()
        yield from self._ordinary(text[start:] if start else text)

    def _ordinary(self, text: str) -> Iterator[bytes]:
        # Letters are lowered one by one: a capital sigma has no special form at the end of a word.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        for piece in self._pieces(text):
            yield self._remembered(piece) if len(piece) <= LONG_PIECE else self._encode_piece(piece)

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join(self._parts(text))

    def decode(self, ids: bytes) -> str:
        """Tokens joined by spaces, as for a vocabulary that names no decoder."""
        return " ".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


@lru_cache(2)
def word_bpe(path: str) -> WordBpe:
    """The encoder of a vocabulary file, read once in each worker."""
    return WordBpe(path)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _converted(docs: DataFrame, path: str, source: str, target: str, kind: str, kept: list[str], convert: Callable[[WordBpe, object], object]) -> DataFrame:
    """The columns kept, and one that a codec makes of the values of another."""
    columns = [c for c in kept if c != target]

    def converted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = word_bpe(path)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                found = [convert(codec, value) for value in part[source].to_pylist()]
                values = pa.array(found, pa.binary() if kind == "binary" else pa.string())
                yield pa.RecordBatch.from_arrays([*(part[c] for c in columns), values], [*columns, target])

    return docs.select(*dict.fromkeys([*columns, source])).mapInArrow(converted, docs.select(*columns).schema.add(target, kind))


def encode_documents(docs: DataFrame, path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Replace the text of documents by token ids (little-endian unsigned 32-bit integers).

    path is the vocabulary file, which every executor must have. A null text counts as empty and has no ids. A column
    that has the name of the ids is replaced.
    """
    others = [c for c in docs.columns if c != text]
    return _converted(docs, path, text, ids, "binary", others, lambda codec, value: codec.encode(value or ""))


def decode_documents(docs: DataFrame, path: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text that a column of token ids decodes to, null ids giving an empty one. Ids outside the vocabulary fail.

    A column that has the name of the text is replaced.
    """
    return _converted(docs, path, ids, text, "string", docs.columns, lambda codec, value: codec.decode(value or b""))


def encode_and_decode(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Replace the text of documents by token_ids and decoded, the text that these ids decode to.

    Does the same as encode_documents and decode_documents with one Python worker, and so one vocabulary, a task.
    """
    columns = [c for c in docs.columns if c not in (text, "token_ids", "decoded")]

    def converted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = word_bpe(path)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                ids = [codec.encode(value or "") for value in part[text].to_pylist()]
                decoded = pa.array(map(codec.decode, ids), pa.string())
                yield pa.RecordBatch.from_arrays([*(part[c] for c in columns), pa.array(ids, pa.binary()), decoded], [*columns, "token_ids", "decoded"])

    schema = docs.select(*columns).schema.add("token_ids", "binary").add("decoded", "string")
    return docs.select(*columns, text).mapInArrow(converted, schema)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and checksums of the ids and of the text decoded from them, for every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_and_decode(docs, default_vocabulary()).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )

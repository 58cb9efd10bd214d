"""WARC archives as seekable Zstandard bundles, written and read by Spark on any file system.

Records are grouped into frames that decompress on their own. A bundle ends in the seek table of the seekable
Zstandard format, so any tool finds a frame without reading those before it. An index maps every record id to its
bundle, frame and offset inside the decompressed frame.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.llm.tables import join_small, read_table, saved
from tripgrid.sources.tables import shared_work_dir

#: Bytes of records in a frame and compressed bytes in a bundle, after which the next one begins.
FRAME_BYTES, BUNDLE_BYTES = 256 << 10, 16 << 20
#: Payloads of fewer bytes are always stored, never referred to.
LEAST_REVISIT = 100
_SKIPPABLE, _FOOTER = 0x184D2A5E, b"\xb1\xea\x92\x8f"  # frame magic of the seek table; last four bytes of a bundle
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "array<struct<record_id:string,frame:int,offset:int,length:int>>"


def warc_record(record_id: str, uri: str, digest: str, date: str, payload: bytes, refers_to: str | None) -> bytes:
    """A response record with its payload, or a revisit record that points to an equal payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri), "WARC-Payload-Digest": f"sha256:{digest}",
    }
    if refers_to:
        fields |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": _REVISIT}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"


def read_record(data: memoryview | bytes, offset: int = 0) -> tuple[dict[str, str], bytes, int]:
    """Fields of the record at an offset of a decompressed frame, its block, and where the next record starts."""
    data = memoryview(data)
    end = offset + 256
    while (stop := bytes(data[offset:end]).find(b"\r\n\r\n")) < 0:
        if end >= len(data):
            raise ValueError("a record without an end of its head")
        end += end - offset
    lines = bytes(data[offset : offset + stop]).decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines[1:])
    start = offset + stop + 4
    length = int(fields["Content-Length"])
    return fields, bytes(data[start : start + length]), start + length + 4


class Bundle:
    """A bundle in the making: finished frames, their sizes, and the index of their records."""

    def __init__(self) -> None:
        self.frames: list[bytes] = []
        self.sizes: list[tuple[int, int]] = []
        self.index: list[dict] = []
        self.open = bytearray()

    def add(self, record_id: str, record: bytes) -> None:
        self.index.append({"record_id": record_id, "frame": len(self.frames), "offset": len(self.open), "length": len(record)})
        self.open += record
        if len(self.open) >= FRAME_BYTES:
            self.close_frame()

    def close_frame(self) -> None:
        if self.open:
            self.frames.append(zstandard.ZstdCompressor(level=3).compress(bytes(self.open)))
            self.sizes.append((len(self.frames[-1]), len(self.open)))
            self.open = bytearray()

    def content(self) -> bytes:
        """The whole file but for its last four bytes, which are the same in every bundle."""
        self.close_frame()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IB", len(self.sizes), 0)
        return b"".join(self.frames) + struct.pack("<II", _SKIPPABLE, len(table) + 4) + table


def frame_places(content: memoryview | bytes) -> list[tuple[int, int, int]]:
    """Start, compressed size and decompressed size of every frame, from the seek table at the end of a bundle."""
    if bytes(content[-4:]) != _FOOTER:
        raise ValueError("not a seekable bundle")
    count, flags = struct.unpack("<IB", content[-9:-4])
    width = 12 if flags & 0x80 else 8
    table, places, start = content[-9 - count * width : -9], [], 0
    for i in range(count):
        packed, size = struct.unpack("<II", table[i * width : i * width + 8])
        places.append((start, packed, size))
        start += packed
    return places


def read_frame(content: memoryview | bytes, place: tuple[int, int, int]) -> bytes:
    start, packed, size = place
    return zstandard.ZstdDecompressor().decompress(bytes(content[start : start + packed]), max_output_size=size)


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", key: str = "page_id", uri: str = "url", payload: str = "html") -> None:
    """Write a record for every page to bundles in folder/bundles and their index to folder/index.

    Of pages with equal payloads of at least 100 bytes the one with the smallest key is stored; the others become
    revisit records that refer to it. A null payload is empty, a null address stays empty. date goes into all records.
    """
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).cast("string").alias("id"), F.col(key).alias("key"), F.coalesce(F.col(uri), F.lit("")).alias("uri"), body.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    copies = rows.where(F.octet_length("payload") >= LEAST_REVISIT).groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n"))
    rows = join_small(rows, saved(copies.where("n > 1").select("digest", "first")), "digest", "left")
    rows = rows.select("id", "uri", "payload", "digest", F.when(F.col("key") != F.col("first"), F.col("first").cast("string")).alias("first"))

    def bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(bundle: Bundle) -> pa.RecordBatch:
            content = bundle.content()
            name = hashlib.sha256(content).hexdigest()
            index = pa.array([bundle.index], pa.list_(pa.struct([("record_id", pa.string()), ("frame", pa.int32()), ("offset", pa.int32()), ("length", pa.int32())])))
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([content], pa.binary()), index], ["bundle", "content", "records"])

        bundle = Bundle()
        for batch in batches:
            for i in range(len(batch)):
                page, address, data, digest, first = (column[i].as_py() for column in batch.columns)
                record_id = f"urn:page:{page}"
                bundle.add(record_id, warc_record(record_id, address, digest, date, data, first and f"urn:page:{first}"))
                if not bundle.open and sum(size for size, _ in bundle.sizes) >= BUNDLE_BYTES:
                    yield row(bundle)
                    bundle = Bundle()
        if bundle.index:
            yield row(bundle)

    packed = saved(rows.mapInArrow(bundles, f"bundle string, content binary, records {INDEX}"))
    # A text file of one line is the line's bytes and the separator's: here a bundle and the bytes that end it.
    (
        packed.select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1)
        .option("encoding", "ISO-8859-1").option("lineSep", _FOOTER.decode("latin-1")).text(f"{folder}/bundles")
    )
    # Only now do the bundles have file names.
    content = F.expr(f"substring(content, 1, length(content) - {len(_FOOTER)})")
    names = _bundle_files(pages.sparkSession, folder).select(F.sha2(content, 256).alias("bundle"), F.col("_metadata.file_name").alias("file"))
    records = packed.select("bundle", F.inline("records"))
    join_small(records, saved(names.distinct()), "bundle").drop("bundle").write.parquet(f"{folder}/index")


def _bundle_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").load(f"{folder}/bundles").where("length > 0")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All records of an archive: record_id, uri, record_type, payload_digest, payload_bytes, refers_to and payload.

    Stored payloads are checked against their digest. Revisit records have no payload, but the size and digest of the
    one that they refer to.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                data = memoryview(content.as_buffer())
                for place in frame_places(data):
                    frame, at, rows = read_frame(data, place), 0, []
                    while at < len(frame):
                        fields, block, at = read_record(frame, at)
                        rows.append(_parsed(fields, block))
                    yield pa.RecordBatch.from_pylist(rows, _RECORD)

    return _bundle_files(spark, folder).select("content").mapInArrow(records, _RECORD_SQL)


def fetch_records(spark: SparkSession, folder: str, record_ids: DataFrame) -> DataFrame:
    """The records with the ids in a frame (column record_id). Opens only the files and decompresses only the frames that
    hold them."""
    wanted = spark.read.parquet(f"{folder}/index").join(record_ids.select("record_id").distinct(), "record_id")
    wanted = saved(wanted.groupBy("file").agg(F.collect_list(F.struct("frame", "offset")).alias("places")))
    files = _bundle_files(spark, folder).where(F.col("_metadata.file_name").isin([r.file for r in wanted.select("file").collect()]))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, places in zip(batch["content"], batch["places"].to_pylist(), strict=True):
                data = memoryview(content.as_buffer())
                frames = frame_places(data)
                for number in {p["frame"] for p in places}:
                    frame = read_frame(data, frames[number])
                    found = [read_record(frame, p["offset"])[:2] for p in places if p["frame"] == number]
                    yield pa.RecordBatch.from_pylist([_parsed(*f) for f in found], _RECORD)

    return files.select(F.col("_metadata.file_name").alias("file"), "content").join(wanted, "file").select("content", "places").mapInArrow(records, _RECORD_SQL)


_RECORD_SQL = "record_id string, uri string, record_type string, payload_digest string, payload_bytes long, refers_to string, payload binary"
_RECORD = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}.get(kind, pa.string())) for n, kind in (c.split(" ") for c in _RECORD_SQL.split(", "))])


def _parsed(fields: dict[str, str], block: bytes) -> dict:
    head, payload = block.split(b"\r\n\r\n", 1)
    digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
    size = re.search(rb"Content-Length: (\d+)", head)
    return {
        "record_id": fields["WARC-Record-ID"][1:-1], "uri": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
        "payload_digest": digest, "payload_bytes": int(size[1]), "refers_to": fields.get("WARC-Refers-To", "")[1:-1] or None,
        "payload": None if revisit else payload,
    }


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to an archive in the shared checkpoint directory and report what its records say."""
    folder = shared_work_dir(spark)
    write_archive(read_table(spark, tables_dir, "pages"), folder)

    def page(name: str) -> Column:
        return F.expr(f"try_cast(substring_index({name}, ':', -1) as bigint)")

    return read_archive(spark, folder).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )

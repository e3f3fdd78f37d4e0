"""Writing pages to WARC archives and reading them back, chunk by chunk.

A payload travels as rows of a record identifier and a chunk number.  Long
payloads become WARC segments (a ``response`` record and ``continuation``
records).  The writer cuts them out of the page's row one at a time with Spark
expressions; the reader holds one segment and carries the digest from chunk to chunk.
Archives are written and read with Spark's own file formats, in any store that
Spark reaches.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.session import ship_package

SEGMENT_BYTES = 1 << 20
SALTS = 32
END = "\r\n\r\n"

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DATE = "1970-01-01T00:00:00Z"

CHUNKS = (
    "record_id bigint, chunk int, last boolean, record_type string, refers_to bigint, "
    "uri string, payload binary, payload_bytes bigint, payload_digest string"
)
_CHUNKS = pa.schema(
    [
        ("record_id", pa.int64()),
        ("chunk", pa.int32()),
        ("last", pa.bool_()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("uri", pa.string()),
        ("payload", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
    ]
)


def _digest(sha1) -> str:
    return base64.b32encode(sha1.digest()).decode()


def base32_digest(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a binary column."""
    digits = F.sha1(payload)
    # Five hex digits are four base32 digits; conv() writes these as 0-9 and A-V.
    groups = [F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_uuid(record_id: Column, chunk: Column) -> Column:
    """The same identifier for the same page and segment, whenever it is asked for."""
    name = F.sha1(F.concat_ws("/", F.coalesce(record_id.cast("string"), F.lit("none")), chunk.cast("string")))
    parts = [(1, 8, "<urn:uuid:"), (9, 4, "-"), (14, 3, "-5"), (18, 3, "-8"), (21, 12, "-")]
    return F.concat(*[c for at, size, before in parts for c in (F.lit(before), F.substring(name, at, size))], F.lit(">"))


def one_line(uri: Column) -> Column:
    """``uri`` with control characters and separators escaped, which would break a header."""
    breaking = r"[\p{C}\p{Zl}\p{Zp}]"
    escaped = F.transform(
        F.split(uri, ""), lambda c: F.when(c.rlike(breaking), F.regexp_replace(F.hex(c), "(..)", "%$1")).otherwise(c)
    )
    return F.when(uri.rlike(breaking), F.array_join(escaped, "")).otherwise(uri)


def revisits(pages: DataFrame, min_bytes: int = 0, salts: int = SALTS) -> DataFrame:
    """Add ``refers_to``: the page whose record carries the same payload, null for that page itself.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with
    the largest ``page_id`` keeps the payload.  A payload shared by many pages
    is dealt over ``salts`` partitions.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    keyed = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    shared = (
        keyed.filter(F.octet_length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"))
    )
    salted = keyed.withColumn("salt", F.pmod(F.xxhash64("page_id", "url"), F.lit(salts)).cast("int"))
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    return salted.join(shared, ["digest", "salt"], "left").select("page_id", "url", "payload", refers.alias("refers_to"))


def segments(pages: DataFrame, size: int) -> DataFrame:
    """One row per WARC record: ``chunk`` from 0 of ``chunks``, and the ``size`` bytes of payload in it.

    ``pages``: page_id, url, payload and refers_to.  A revisit is one record without bytes.
    """
    length = F.octet_length("payload").cast("bigint")
    pieces = F.when(F.col("refers_to").isNotNull(), 1).otherwise(F.greatest(F.ceil(length / size), F.lit(1)))
    measured = pages.select(
        "page_id", one_line(F.col("url")).alias("uri"), "refers_to", "payload", length.alias("payload_bytes"),
        base32_digest(F.col("payload")).alias("payload_digest"), pieces.cast("int").alias("chunks"),
    )
    numbered = measured.select("*", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"))
    piece = F.when(F.col("refers_to").isNull(), F.substr("payload", F.col("chunk") * size + 1, F.lit(size)))
    return numbered.withColumn("piece", F.coalesce(piece, F.lit(b""))).drop("payload")


def warc_record() -> Column:
    """Header and content of the record in a row of :func:`segments`."""
    page, chunk = F.col("page_id"), F.col("chunk")
    revisit, first, several = F.col("refers_to").isNotNull(), chunk == 0, F.col("chunks") > 1
    answer = first & ~revisit
    http = F.when(answer, F.lit(_HTTP.decode())).otherwise("")
    kind = F.when(revisit, "revisit").when(first, "response").otherwise("continuation")
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": record_uuid(page, chunk),
        "WARC-Date": F.lit(_DATE),
        "WARC-Target-URI": F.when(first, F.col("uri")),
        "WARC-Payload-Digest": F.when(first, F.concat(F.lit("sha1:"), "payload_digest")),
        "Page-ID": F.when(first, page),
        "WARC-Profile": F.when(revisit, F.lit(_PROFILE)),
        "WARC-Refers-To": F.when(revisit, record_uuid(F.col("refers_to"), F.lit(0))),
        "Refers-To-Page": F.col("refers_to"),
        "Payload-Length": F.when(revisit, F.col("payload_bytes")),
        "Content-Type": F.when(answer, F.lit("application/http;msgtype=response")),
        "WARC-Segment-Origin-ID": F.when(~first, record_uuid(page, F.lit(0))),
        "WARC-Segment-Number": F.when(several, chunk + 1),
        "WARC-Segment-Total-Length": F.when(several & (chunk == F.col("chunks") - 1), F.col("payload_bytes") + len(_HTTP)),
        "Content-Length": F.octet_length("piece") + F.octet_length(http),
    }
    # Fields without a value are null and left out.
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string")) for name, value in fields.items()]
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit(END), http, F.col("piece").cast("string"))


def write_warc(pages: DataFrame, path: str, min_revisit_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write each page (page_id, url, html) to the gzipped archives in folder ``path``.

    Null html is an empty payload.  Repeated rows give a record each; those of
    the page that others refer to are all full records.  Other columns are not read.
    """
    records = segments(revisits(pages, min_revisit_bytes), segment_bytes).select(warc_record().alias("value"))
    # The separator that the text format writes after each row is the one that ends a WARC record.
    records.write.option("lineSep", END).option("compression", "gzip").text(path)


class WarcParser:
    """Turns the bytes of one archive, fed piece by piece, into chunk rows."""

    def __init__(self):
        self.buffer = bytearray()
        self.fields: dict[str, str] | None = None
        self.record: dict = {}
        self.sha1 = hashlib.sha1()

    def feed(self, data: bytes) -> Iterator[dict]:
        self.buffer += data
        while True:
            if self.fields is None:
                # A file's last payload may end in a line end, which Spark then reads as a row of its own:
                # the separator added to that row is one more than the file has.
                if self.buffer == END.encode():
                    self.buffer.clear()
                end = self.buffer.find(END.encode())
                if end < 0:
                    return
                lines = self.buffer[:end].decode().split("\r\n")
                if lines[0] != "WARC/1.1":
                    raise ValueError(f"not a WARC record: {lines[0][:80]!r}")
                self.fields = dict(line.split(": ", 1) for line in lines[1:])
                del self.buffer[: end + len(END)]
            length = int(self.fields["Content-Length"])
            if len(self.buffer) < length + len(END):
                return
            block = bytes(self.buffer[:length])
            del self.buffer[: length + len(END)]
            yield self._chunk(self.fields, block)
            self.fields = None

    def _chunk(self, fields: dict[str, str], block: bytes) -> dict:
        kind = fields["WARC-Type"]
        if kind != "continuation":
            self.sha1 = hashlib.sha1()
            refers = fields.get("Refers-To-Page")
            self.record = {
                "record_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
                "chunk": -1,
                "record_type": kind,
                "refers_to": None if refers is None else int(refers),
                "uri": fields.get("WARC-Target-URI"),
                "payload_bytes": int(fields.get("Payload-Length", 0)),
            }
        if kind == "response":
            block = block[block.index(END.encode()) + len(END) :]
        self.sha1.update(block)
        self.record["chunk"] += 1
        self.record["payload_bytes"] += len(block)
        full = fields["WARC-Payload-Digest"].removeprefix("sha1:") if kind == "revisit" else _digest(self.sha1)
        last = "WARC-Segment-Number" not in fields or "WARC-Segment-Total-Length" in fields
        return self.record | {"last": last, "payload": block, "payload_digest": full}


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The chunk table of the archives in folder ``path``.

    One row per segment: ``record_id`` (the page), ``chunk`` from 0, whether it
    is the ``last``, the payload's bytes in it (null unless ``payloads``), and
    the length and SHA-1 of the payload up to and including this chunk.  A
    revisit has one chunk without bytes, with the length and digest of the
    payload it stands for.
    """
    ship_package(spark)

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser, current = WarcParser(), None
        for batch in batches:
            rows = []
            for piece, file in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if file != current:
                    parser, current = WarcParser(), file
                rows += parser.feed(piece + END.encode())
            if not payloads:
                rows = [r | {"payload": None} for r in rows]
            yield pa.RecordBatch.from_pylist(rows, _CHUNKS)

    pieces = spark.read.option("lineSep", END).text(path)
    return pieces.select(F.col("value").cast("binary"), F.col("_metadata.file_path")).mapInArrow(parsed, CHUNKS)


def archived_pages(chunks: DataFrame) -> DataFrame:
    """One row per record of a chunk table: length and digest of its full payload, and what it refers to."""
    return chunks.filter("last").select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )

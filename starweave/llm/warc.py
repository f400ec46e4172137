"""Write web pages as WARC archives and put archived pages together again.

A payload that was stored before becomes a short revisit record.  Long records
are cut into segments: the first keeps the record's type, the others are
continuation records that name it as their origin and carry a number, and the
last one states the total length.  Bodies use chunked transfer framing.
"""

from __future__ import annotations

import gzip
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.config import fresh_dir
from starweave.llm.tables import open_folder, stored

SHORTEST_REVISITED = 1000  # bytes; a revisit record of a shorter payload would save nothing
SEGMENT_BYTES = 16 * 1024
CHUNK_BYTES = 4096
FILE_BYTES = 256 * 1024 * 1024

RECORD = (
    "record_type string, record_id string, origin_id string, segment int, total_length long,"
    " refers_to string, payload_digest string, target_uri string, block binary"
)


def with_originals(pages: DataFrame) -> DataFrame:
    """page_id, url, payload, digest, serial, and for revisits the ``original`` (page_id, serial).

    Of equal payloads from ``SHORTEST_REVISITED`` bytes the largest page_id is the
    original; of repeated rows of that page one is.  A null html is an empty payload.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = stored(
        pages.select("page_id", "url", payload.alias("payload"))
        .withColumns({"digest": F.sha1("payload"), "serial": F.monotonically_increasing_id()}),
        "pages",
    )
    originals = (
        rows.filter(F.octet_length("payload") >= SHORTEST_REVISITED)
        .groupBy("digest")
        .agg(F.max(F.struct("page_id", "serial")).alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .select("digest", "original")
    )
    revisits = F.when(F.col("serial") != F.col("original.serial"), F.col("original"))
    return rows.join(originals, "digest", "left").withColumn("original", revisits)


def record_id(page_id: str | None, serial: int) -> str:
    return f"<urn:page:{page_id or ''}:{serial}>"


def chunked(body: bytes) -> bytes:
    parts = [body[i : i + CHUNK_BYTES] for i in range(0, len(body), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def record(headers: dict[str, object], block: bytes) -> bytes:
    """One record as a gzip member of its own, so that a reader can start at any record."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def page_records(page: object) -> Iterator[bytes]:
    own = record_id(page.page_id, page.serial)
    headers: dict[str, object] = {
        "WARC-Type": "response",
        "WARC-Record-ID": own,
        "WARC-Target-URI": None if page.url is None else quote(page.url, safe="%:/?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha1:{page.digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page.original is not None:
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": record_id(page.original["page_id"], page.original["serial"]),
        }
        yield record(headers, b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(page.payload))
        return
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(page.payload)
    parts = [block[i : i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    if len(parts) == 1:
        yield record(headers, block)
        return
    yield record(headers | {"WARC-Segment-Number": 1}, parts[0])
    for number, part in enumerate(parts[1:], 2):
        yield record(
            {
                "WARC-Type": "continuation",
                "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
                "WARC-Segment-Origin-ID": own,
                "WARC-Segment-Number": number,
                "WARC-Segment-Total-Length": len(block) if number == len(parts) else None,
            },
            part,
        )


def write_archives(pages: DataFrame) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives; returns the written files (path, records).

    Each attempt of a task writes files of its own and only those of finished
    tasks are listed, so a repeated task leaves no double records.
    """
    folder = fresh_dir(pages.sparkSession, "warc")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, path = open_folder(folder)
        files.create_dir(path, recursive=True)
        out, name, count, size = None, "", 0, 0
        for batch in batches:
            for page in batch.itertuples(index=False):
                for data in page_records(page):
                    if out is None or size + len(data) > FILE_BYTES:
                        if out is not None:
                            out.close()
                            yield pd.DataFrame({"path": [name], "records": [count]})
                        name = f"{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
                        out, count, size = files.open_output_stream(f"{path}/{name}", compression=None), 0, 0
                    out.write(data)
                    count, size = count + 1, size + len(data)
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [name], "records": [count]})

    # Ids go as text: next to a null, pandas would turn numbers into doubles.
    as_text = F.when(F.col("original").isNotNull(), F.struct(F.col("original.page_id").cast("string").alias("page_id"), "original.serial"))
    rows = with_originals(pages).withColumns({"page_id": F.col("page_id").cast("string"), "original": as_text})
    listed = stored(rows.mapInPandas(write, "path string, records long"), "warc-files")
    return listed.withColumn("path", F.concat(F.lit(f"{folder}/"), "path"))


def records_of(stream: object) -> Iterator[dict[str, object]]:
    """Header fields (names in lower case) and ``block`` of every record of an archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        fields: dict[str, object] = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        fields["block"] = stream.read(int(fields["content-length"]))
        yield fields


def read_records(files: DataFrame) -> DataFrame:
    """Every record of the archives listed in ``files`` (path), as stored."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, size = [], 0
        for batch in batches:
            for uri in batch["path"]:
                source, path = open_folder(uri)
                with source.open_input_file(path) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for r in records_of(stream):
                        rows.append((
                            r["warc-type"], r["warc-record-id"], r.get("warc-segment-origin-id"),
                            int(r["warc-segment-number"]) if "warc-segment-number" in r else None,
                            int(r["warc-segment-total-length"]) if "warc-segment-total-length" in r else None,
                            r.get("warc-refers-to"), r.get("warc-payload-digest"), r.get("warc-target-uri"), r["block"],
                        ))
                        size += len(r["block"])
                        if size > 8_000_000:
                            yield pd.DataFrame(rows, columns=names)
                            rows, size = [], 0
        yield pd.DataFrame(rows, columns=names)

    names = [field.split()[0] for field in RECORD.split(", ")]
    spread = min(10_000, max(1, files.count()))
    return files.select("path").repartition(spread).mapInPandas(read, RECORD)


def reassembled(records: DataFrame) -> DataFrame:
    """Records with their continuation records joined on; ``complete`` tells whether all is there.

    A record is complete when its segment numbers run from 1 without a gap and
    its length is the stated total.  A segment that is stored twice counts once.
    Continuation records without their first segment give an incomplete record.
    """
    single = records.filter("segment IS NULL").withColumn("complete", F.lit(True))
    first = F.col("segment") == 1
    kept = ["record_type", "refers_to", "payload_digest", "target_uri"]
    parts = (
        records.filter("segment IS NOT NULL")
        .withColumn("record_id", F.coalesce("origin_id", "record_id"))
        .groupBy("record_id", "segment")
        .agg(F.first("block").alias("block"), F.max("total_length").alias("total_length"), *[F.first(F.when(first, F.col(c)), True).alias(c) for c in kept])
    )
    whole = parts.groupBy("record_id").agg(
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"),
        F.max("total_length").alias("total_length"),
        *[F.first(c, True).alias(c) for c in kept],
    )
    block = F.aggregate("parts.block", F.lit(b""), lambda a, b: F.concat(a, b))
    unbroken = F.element_at("parts.segment", -1) == F.size("parts")
    joined = whole.withColumn("block", block).withColumn(
        "complete", F.coalesce(unbroken & (F.octet_length("block") == F.col("total_length")), F.lit(False))
    )
    columns = ["record_id", *kept, "block", "complete"]
    return single.select(columns).unionByName(joined.select(columns))


def http_body(block: bytes) -> tuple[bytes, int]:
    """Payload of an HTTP response without its transfer framing, and the length its header states."""
    head, _, body = block.partition(b"\r\n\r\n")
    fields = dict(line.lower().split(b":", 1) for line in head.split(b"\r\n")[1:] if b":" in line)
    if b"chunked" in fields.get(b"transfer-encoding", b""):
        parts, at = [], 0
        while (end := body.find(b"\r\n", at)) >= 0 and (size := int(body[at:end].split(b";")[0], 16)):
            parts.append(body[end + 2 : end + 2 + size])
            at = end + 2 + size + 2
        body = b"".join(parts)
    return body, int(fields.get(b"content-length", len(body)))


def read_pages(files: DataFrame) -> DataFrame:
    """Archived pages of ``files``: page_id, payload, payload_bytes, payload_digest, record_type, refers_to, target_uri, complete.

    A revisit has an empty payload; its length and digest are those that its
    record states of the original, whose page_id is ``refers_to``.
    """

    @F.pandas_udf("payload binary, length long")
    def decoded(blocks: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([http_body(b) for b in blocks], columns=["payload", "length"])

    def page(column: str):
        return F.regexp_extract(column, r"^<urn:page:(-?\d*):", 1).try_cast("long")

    revisit = F.col("record_type") == "revisit"
    return (
        reassembled(read_records(files))
        .withColumn("body", decoded("block"))
        .select(
            page("record_id").alias("page_id"),
            "body.payload",
            F.col("body.length").alias("payload_bytes"),
            F.when(revisit, F.regexp_replace("payload_digest", "^sha1:", "")).otherwise(F.sha1("body.payload")).alias("payload_digest"),
            "record_type",
            page("refers_to").alias("refers_to"),
            "target_uri",
            "complete",
        )
    )

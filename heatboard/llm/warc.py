"""Write web pages to WARC 1.1 archives with deduplicated payloads; read records by byte range."""

import base64
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    lit,
    octet_length,
    sha2,
    shiftright,
    struct,
    unhex,
)

from heatboard.llm.batches import SLICE_BYTES, map_texts, slice_batches
from heatboard.llm.columns import text_or_empty
from heatboard.llm.member_files import MemberWriter, member_reader
from heatboard.llm.urls import escape_whitespace
from heatboard.operators.skew import salted_join
from heatboard.workspace import stage_to_table

DOUBLE_CRLF = b"\r\n\r\n"
HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
# The standard WARC profile for a revisit record with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

LOCATION_TYPE = "struct<file: string, offset: long, length: long>"
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)


def target_urls(pages: DataFrame) -> DataFrame:
    """Return each page's `page_id`, the `url` it is archived under and its `payload`."""
    url = coalesce(
        escape_whitespace(col("url")), concat_ws(":", lit("urn:page"), "page_id")
    )
    payload = text_or_empty("html").cast("binary")
    return pages.select(
        col("page_id").cast("long"), url.alias("url"), payload.alias("payload")
    )


def write_archives(
    pages: DataFrame,
    directory: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = 1 << 27,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to `.warc.gz` files on shared storage.

    Payloads of at least `min_revisit_bytes` are deduplicated: the lowest `page_id` gets a response
    record and the rest get revisit records. Returns each capture's `url`, its `record` location
    and, for a revisit, the location of its `original`. Only listed files belong to the archive.

    Null html is an empty payload, and a null URL becomes `urn:page:<page_id>`. A page with a null
    id is always a response. Duplicate rows each get a record, and other columns are ignored.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches, "payload")
        for first_batch in slices:
            writer, written = MemberWriter(directory), []
            for batch in chain([first_batch], slices):
                ranges = [
                    writer.append(format_record(page, date))
                    for page in batch.to_pylist()
                ]
                written.append(_with_ranges(batch, ranges))
                if writer.size >= file_bytes:
                    break
            name = writer.publish(".warc.gz")
            yield from (
                batch.append_column("file", pa.repeat(name, len(batch)))
                for batch in written
            )

    hashed = target_urls(pages).withColumn("hash", unhex(sha2("payload", 256)))
    records = hashed.join(
        _find_revisits(hashed, min_revisit_bytes), ["page_id", "hash"], "left"
    )
    page_schema = "page_id long, hash binary, url string, refers_to long"
    written = map_texts(
        records,
        write_partition,
        f"{page_schema}, offset long, length long, file string",
    )
    return _with_originals(stage_to_table(written))


def read_records(captures: DataFrame, directory: str) -> DataFrame:
    """Read the `record` of each capture: `page_id`, `url`, `record_type`, `refers_to`, `payload`.

    A revisit gets the payload of its `original`. Raises if a payload does not match its digest.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, n_bytes = [], 0
        with member_reader(directory) as read_record, member_reader(
            directory
        ) as read_original:
            for capture in chain.from_iterable(batch.to_pylist() for batch in batches):
                record = read_record(*capture["record"].values())
                original = capture["original"] and read_original(
                    *capture["original"].values()
                )
                records.append(parse_record(record, original))
                n_bytes += len(original or record)
                if n_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                    records, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)

    schema = (
        "page_id long, url string, record_type string, refers_to long, payload binary"
    )
    offset_bucket = shiftright("record.offset", 20)
    partitioned = captures.select("record", "original").repartition(
        "record.file", offset_bucket
    )
    return partitioned.sortWithinPartitions("record").mapInArrow(read_partition, schema)


def format_record(page: dict, date: str) -> bytes:
    """Serialize a page as a response record, or as a revisit record if `refers_to` is set."""
    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    digest = _digest(payload)
    block = (
        HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
        + DOUBLE_CRLF
        + (b"" if is_revisit else payload)
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": digest,
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                page["refers_to"], page["refers_to_url"], digest
            ),
            "WARC-Refers-To-Target-URI": page["refers_to_url"],
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": page["refers_to"],
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + DOUBLE_CRLF + block + DOUBLE_CRLF
    )


def parse_record(record: bytes, original: bytes | None = None) -> dict:
    """Parse a record into a page, taking a revisit's payload from the `original` response."""
    headers, payload = _split_headers_and_payload(record)
    if original:
        _, payload = _split_headers_and_payload(original)
    if _digest(payload) != headers["WARC-Payload-Digest"]:
        raise ValueError(
            f"The payload of {headers['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        headers.get(name) for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id and int(page_id),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload": payload,
    }


def _split_headers_and_payload(record: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = record.partition(DOUBLE_CRLF)
    headers = dict(
        line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]
    )
    return headers, body[: int(headers["Content-Length"])].partition(DOUBLE_CRLF)[2]


def _digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, url: str, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest}').urn}>"


def _with_ranges(
    batch: pa.RecordBatch, ranges: list[tuple[int, int]]
) -> pa.RecordBatch:
    """Append byte ranges to a copy of the metadata columns, so the payloads can be freed."""
    metadata = batch.select(["page_id", "hash", "url", "refers_to"]).take(
        list(range(len(batch)))
    )
    offsets, lengths = map(pa.array, zip(*ranges, strict=True))
    return metadata.append_column("offset", offsets).append_column("length", lengths)


def _find_revisits(hashed: DataFrame, min_bytes: int) -> DataFrame:
    """Find pages that duplicate the payload of a page with a lower id. Payloads are not shuffled."""
    eligible = hashed.filter(
        isnotnull("page_id") & (octet_length("payload") >= min_bytes)
    )
    hashes = stage_to_table(eligible.drop("payload"))
    originals = (
        hashes.groupBy("hash")
        .agg(
            F.min(struct("page_id", "url")).alias("first"),
            F.max("page_id").alias("last"),
        )
        .filter("first.page_id < last")
        .selectExpr("hash", "first.page_id AS refers_to", "first.url AS refers_to_url")
    )
    duplicates = salted_join(hashes.drop("url"), originals, ["hash"], ["page_id"])
    return stage_to_table(duplicates.filter("page_id > refers_to").distinct())


def _with_originals(written: DataFrame) -> DataFrame:
    records = written.withColumn("record", struct("file", "offset", "length"))
    responses = records.filter("refers_to IS NULL")
    revisits = records.filter("refers_to IS NOT NULL")
    originals = responses.groupBy(col("page_id").alias("refers_to"), "hash").agg(
        F.min("record").alias("original")
    )
    resolved = salted_join(revisits, originals, ["refers_to", "hash"], ["record"])
    captures = resolved.unionByName(responses, allowMissingColumns=True)
    return stage_to_table(captures.select("url", "record", "original"))

"""Test exact round trips through WARC archives and the capture index. All pages are synthetic."""

import base64
import gzip
import hashlib
import re
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import lit

from heatboard.llm import jobs
from heatboard.llm.capture_index import CaptureIndex, make_shard_searcher
from heatboard.llm.member_files import member_reader
from heatboard.llm.urls import url_key
from heatboard.llm.warc import format_record, parse_record, read_records, write_archives
from heatboard.sources.store import VersionedOutput
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import make_df, write_corpus

EDGE_CASE_URLS = (
    None,
    None,
    "",
    "no url",
    "http://a.example/x\r\nWARC-Type: fake",
    "http://é.example/ ",
)
EDGE_CASE_BODIES = (
    None,
    "",
    "\r\n\r\nWARC/1.1\r\n\r\n",
    "😀\x00",
    "long " * 400_000,
    "<p>3</p>",
)
PAGES = [
    *(
        {
            "page_id": 400 - n,
            "url": (
                f"https://s{n % 5}.site{n % 7}.example/{n}"
                if n % 3
                else "http://hot.example/"
            ),
            "html": f"<p>{n % 150 if n % 2 else 'same'}</p>",
        }
        for n in range(400)
    ),
    *(
        {"page_id": 1000 + i, "url": url, "html": html}
        for i, (url, html) in enumerate(
            zip(EDGE_CASE_URLS, EDGE_CASE_BODIES, strict=True)
        )
    ),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("an archive")
    captures_df = write_archives(
        make_df(spark, PAGES, "pages"), f"{archive_dir}/warc", file_bytes=1
    )
    return archive_dir, captures_df


def test_all_pages_round_trip(spark, tmp_path):
    expected, first_id_by_payload = [], {}
    for page in sorted(PAGES, key=lambda page: page["page_id"]):
        payload = (page["html"] or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page["page_id"])
        expected.append(
            {
                "page_id": page["page_id"],
                "payload_bytes": len(payload),
                "payload_digest": base64.b32encode(
                    hashlib.sha1(payload).digest()
                ).decode(),
                "record_type": "response" if first_id == page["page_id"] else "revisit",
                "refers_to": None if first_id == page["page_id"] else first_id,
            }
        )
    rows = collect_rows(
        jobs.archived_pages(spark, write_corpus(tmp_path, {"pages": PAGES}))
    )
    assert_same_rows(rows, expected)


def test_writes_valid_warc_with_deduplicated_payloads(archive):
    headers = []
    for file in (archive[0] / "warc").iterdir():
        remaining = gzip.decompress(file.read_bytes())
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode()))
            length = int(fields["Content-Length"])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[length : length + 4] == b"\r\n\r\n"
            )
            headers.append(fields)
            remaining = remaining[length + 4 :]
    response_ids = {
        header["WARC-Record-ID"]
        for header in headers
        if header["WARC-Type"] == "response"
    }
    assert len(headers) == len(PAGES)
    assert len(response_ids) == len({page["html"] or "" for page in PAGES})
    assert {
        header["WARC-Refers-To"]
        for header in headers
        if header["WARC-Type"] == "revisit"
    } <= response_ids


def test_lookups_across_blocks_and_shards(spark, archive, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    archive_dir, captures_df = archive
    CaptureIndex(spark, f"{archive_dir}/index").build(captures_df, block_lines=4)
    index = CaptureIndex(spark, f"{archive_dir}/index")

    def fetch_pages(matches_df) -> list[tuple]:
        records = collect_rows(read_records(matches_df, f"{archive_dir}/warc"))
        return sorted(
            (record["page_id"], record["payload"].decode()) for record in records
        )

    def filter_pages_by_url(substring: str) -> list[tuple]:
        return sorted(
            (page["page_id"], page["html"])
            for page in PAGES
            if substring in str(page["url"])
        )

    urls_df = spark.sql(
        "SELECT explode(array('https://WWW.hot.example#top', 'http://zz', NULL)) url"
    )
    assert fetch_pages(index.find_urls(urls_df)) == filter_pages_by_url("hot.")
    domains_df = spark.sql(
        "SELECT explode(array('site3.example', 'site.example')) domain"
    )
    assert fetch_pages(index.find_domains(domains_df)) == filter_pages_by_url(".site3.")


def test_lookup_reads_block_directory_and_at_most_two_blocks(spark, archive, tmp_path):
    CaptureIndex(spark, str(tmp_path)).build(archive[1], block_lines=4)
    (shard,) = spark.read.parquet(
        VersionedOutput(spark, f"{tmp_path}/shards").current_path()
    ).collect()
    key, read_calls = "example,site4,s1)/11", []
    with member_reader(str(tmp_path)) as read:
        search_range = make_shard_searcher(
            lambda *args: read_calls.append(args) or read(*args)
        )
        assert (
            len(list(search_range(shard.file, shard.offset, shard.length, key, key)))
            == 1
        )
    assert len(read_calls) <= 3


def test_small_payloads_duplicate_rows_and_null_ids(spark, tmp_path):
    bodies = [
        (1, "ab"),
        (2, "ab"),
        (3, "abc"),
        (3, "abc"),
        (4, "abc"),
        (4, "abc"),
        (None, "abc"),
    ]
    pages_df = make_df(
        spark, [{"page_id": page_id, "html": html} for page_id, html in bodies], "pages"
    )
    for _ in range(2):
        captures_df = write_archives(
            pages_df, str(tmp_path), 3, datetime(2024, 1, 1, tzinfo=UTC)
        )
    records = collect_rows(read_records(captures_df, str(tmp_path)))
    reference_counts = Counter(
        (record["page_id"], record["refers_to"]) for record in records
    )
    assert reference_counts == {
        (1, None): 1,
        (2, None): 1,
        (3, None): 2,
        (4, 3): 2,
        (None, None): 1,
    }
    referenced_files = {row["record"]["file"] for row in collect_rows(captures_df)}
    assert {
        file.name for file in tmp_path.iterdir()
    } == referenced_files, "a rerun adds no file"


def test_corrupt_payload_fails_digest_check():
    record = format_record(
        {"page_id": 1, "url": "u", "payload": b"good", "refers_to": None}, "d"
    )
    # Deliberately corrupt the payload.
    with pytest.raises(ValueError, match="does not match its digest"):
        parse_record(record.replace(b"good", b"evil"))


def test_url_keys(spark):
    expected_keys = {
        "https://user@WWW.Blog.Example.com:443/A?z=1&b=2#top": "com,example,blog)/A?b=2&z=1",
        "http://example.com:8080": "com,example:8080)/",
        "example.com/a b": "com,example)/a%20b",
    }
    actual_keys = (
        spark.range(1).select(*(url_key(lit(url)) for url in expected_keys)).first()
    )
    assert list(actual_keys) == list(expected_keys.values())


def test_empty_table(spark, no_corpus_dir):
    assert jobs.archived_pages(spark, no_corpus_dir).count() == 0

import gzip
import hashlib
import random
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from glyphmill.llm.capture_index import loser_tree_merge, merge_captures, url_key
from glyphmill.llm.corpus import read_corpus
from glyphmill.llm.queries import archive_pages, index_crawl
from glyphmill.llm.warc import read_captures, read_crawl, read_pages, write_archives
from glyphmill.sources.tables import local_table
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, generate_text

NOON = datetime(2025, 3, 9, 12, tzinfo=UTC)


def make_pages(spark, rows):
    rows = [dict(zip(["page_id", "url", "html", "fetched_at"], row)) for row in rows]
    extra_schema = (
        "payload string, refers_to string, key string, seat string, index_no string"
    )
    schema = (
        f"page_id long, url string, html string, fetched_at timestamp, {extra_schema}"
    )
    return local_table(spark, rows, schema).repartition(3)


@settings(database=None)
@given(st.lists(st.lists(st.integers(0, 9)).map(sorted)))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(loser_tree_merge(runs)) == sorted(sum(runs, []))


def test_archive_pages_reports_responses_and_revisits_on_sample_data(spark, delivered):
    pages = sorted(read_corpus(spark, delivered, "pages").collect())
    max_id_by_html = {page.html: page.page_id for page in pages}
    result = collect_by_id(archive_pages(spark, delivered), "page_id")
    for page in pages:
        payload = page.html.encode()
        is_revisit = len(payload) >= 1000 and max_id_by_html[page.html] != page.page_id
        record_fields = (
            ("revisit", max_id_by_html[page.html]) if is_revisit else ("response", None)
        )
        assert result[page.page_id][1:5] == (
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *record_fields,
        )


def test_edge_case_pages_round_trip(spark, tmp_path):
    # The last payload and the last URL are crafted to resemble WARC record syntax.
    htmls = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 200_000),
        *["é" * 500, "x" * 999] * 3,
        "\r\n\r\nWARC/1.1\r\n",
    ]
    rows = [
        (i - 3, f"http://example.com/{i}", html, NOON) for i, html in enumerate(htmls)
    ]
    rows += [(50, None, "y" * 1000, None)] * 2 + [
        (49, "http://é/ \r\nA: b", "y" * 1000, NOON)
    ]
    archive_dir = str(tmp_path / "archives")
    write_archives(
        make_pages(spark, [*rows, (None,)]),
        archive_dir,
        "fetched_at",
        archive_bytes=900,
    )

    restored = sorted(
        read_pages(spark, archive_dir).select("page_id", "html").collect()
    )
    assert restored == sorted((page_id, html or "") for page_id, _, html, _ in rows)
    captures = (
        read_captures(spark, archive_dir).toArrow().sort_by("page_id").to_pylist()
    )
    revisits = {c["page_id"]: c["refers_to"] for c in captures if c["refers_to"]}
    assert revisits == {4: 8, 6: 8, 49: 50}
    assert [(c["url"], c["fetched_at"].year) for c in captures[-3:-1]] == [
        ("http://%C3%A9/%20%0D%0AA:%20b", 2025),
        ("urn:x-page:50", 1970),
    ]
    for capture in captures:
        data = (tmp_path / "archives" / capture["archive"]).read_bytes()
        record = gzip.decompress(data[capture["offset"] :][: capture["length"]])
        header, block = record.split(b"\r\n\r\n", 1)
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and b"<urn:x-page:%d>" % capture["page_id"] in header
        )
        assert b"Content-Length: %d" % (len(block) - 4) in header and block.endswith(
            b"\r\n\r\n"
        )


def test_ignores_orphaned_archives_and_rejects_truncated_archives(spark, tmp_path):
    write_archives(
        make_pages(spark, [(1, "http://example.com", "page")]), str(tmp_path)
    )
    (archive,) = tmp_path.glob("*.warc.gz")
    (tmp_path / "failed-attempt.warc.gz").write_bytes(archive.read_bytes())
    assert read_captures(spark, str(tmp_path)).count() == 1
    archive.write_bytes(
        archive.read_bytes()[:-5]
    )  # Intentionally truncate the archive.
    with pytest.raises(PythonException, match="ends inside a record"):
        read_captures(spark, str(tmp_path)).count()


def make_warc_record(record_type, record_id, day, block, *extra_headers):
    """Build a synthetic WARC record in the format written by third-party crawlers."""
    header_lines = [
        "WARC/1.0",
        f"warc-type:{record_type}",
        f"WARC-Record-ID: <urn:uuid:{record_id}>",
        f"WARC-Date: 2025-03-0{day}T12:00:00Z",
        "WARC-Target-URI:\r\n <http://www.example.com/a>",
        f"Content-Length: {len(block)}",
        *extra_headers,
    ]
    return "\r\n".join([*header_lines, "", ""]).encode() + block + b"\r\n\r\n"


def test_merges_third_party_archives_into_single_capture_history(spark, tmp_path):
    old_digest, new_digest = (
        hashlib.sha1(payload).hexdigest() for payload in (b"old\n\n", b"\xff")
    )
    digest_header = f"WARC-Payload-Digest: sha1:{old_digest}"
    archives = {
        "one.warc.gz": [
            make_warc_record("warcinfo", "i", 1, b"software: none"),
            make_warc_record(
                "response", "c", 3, b"HTTP/1.0 200 OK\nServer: caf\xe9\n\n\xff"
            ),
            make_warc_record(
                "response", "a", 1, b"HTTP/1.1 200 OK\r\n\r\nold\n\n", digest_header
            ),
        ],
        "_late part/two.warc.gz": [
            make_warc_record("request", "q", 2, b"GET /a HTTP/1.1\r\n\r\n"),
            make_warc_record(
                "revisit", "b", 2, b"", "WARC-Refers-To: <urn:uuid:a>", digest_header
            ),
            make_warc_record("revisit", "d", 4, b"", "WARC-Payload-Digest: md5:00"),
        ],
        "empty.warc.gz": [],
        "notes.txt": [b"no archive"],
    }
    (tmp_path / "_late part").mkdir()
    assert index_crawl(spark, str(tmp_path)).count() == 0
    for name, records in archives.items():
        (tmp_path / name).write_bytes(b"".join(map(gzip.compress, records)))

    index = index_crawl(spark, str(tmp_path)).orderBy("index_no").collect()
    assert {row.url_key for row in index} == {"com,example)/a"}
    assert [
        (r.capture_no, r.refers_to, r.payload_bytes, r.payload_digest) for r in index
    ] == [
        (0, None, 5, old_digest),
        (1, index[0].page_id, None, old_digest),
        (2, None, 1, new_digest),
        (3, None, None, None),
    ]
    for row in index:
        member = (tmp_path / row.archive).read_bytes()[row.offset :][: row.length]
        assert gzip.decompress(member) in archives[row.archive]


# Both gzip members have intentionally invalid contents.
@pytest.mark.parametrize(
    "member, message",
    [
        (make_warc_record("response", "a", 1, b"page") * 2, "one whole gzip member"),
        (
            make_warc_record(
                "response", "a", 1, b"page", f"WARC-Payload-Digest: sha1:{'A' * 32}"
            ),
            "digest",
        ),
    ],
    ids=["two records", "wrong digest"],
)
def test_rejects_invalid_gzip_members(spark, tmp_path, member, message):
    (tmp_path / "crawl.warc.gz").write_bytes(gzip.compress(member))
    with pytest.raises(PythonException, match=message):
        read_crawl(spark, str(tmp_path)).count()


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "HTTPS://user@WWW.Example.com:443/A?b=2&a=1#top": "com,example)/a?a=1&b=2",
        "http://m.example.org:8080": "org,example,m:8080)/",
        None: ")/",
    }
    urls = make_pages(spark, enumerate(expected_keys)).select(
        "url", url_key(F.col("url"))
    )
    assert dict(urls.collect()) == expected_keys


def test_orders_captures_across_merges_with_skewed_url(spark, like_a_cluster):
    rng = random.Random(0)
    paths = ["busy"] * 4 + ["a", "a/b", "busy2", "é", "z"]
    rows = [
        (
            i,
            f"http://example.com/{rng.choice(paths)}",
            None,
            NOON + timedelta(rng.randint(0, 9)),
        )
        for i in range(-150, 150)
    ]
    rows += [rows[0], (None, None, None, None), (200, rows[0][1], None, None)]
    merged = merge_captures(make_pages(spark, rows), range_captures=20)
    index = merged.orderBy("url_key", "fetched_at", "page_id", "index_no").collect()
    assert [row.index_no for row in index] == list(range(len(rows)))
    capture_counts = Counter(row.url_key for row in index)
    assert [row.capture_no for row in index] == [
        i for n in capture_counts.values() for i in range(n)
    ]


def test_handles_empty_input(spark, tmp_path):
    make_pages(spark, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert archive_pages(spark, str(tmp_path)).count() == 0

"""Write web pages as WARC 1.1 archives and read WARC archives, including those of other crawlers.

Each record is a separate gzip member, so an index can reference it by offset. Each task writes its
archives directly to shared storage. A manifest committed by Spark lists the valid archives, so
output from failed or duplicate task attempts is never read.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphmill.functions.batches import ddl_to_arrow_schema
from glyphmill.llm.corpus import Batches, prepare_join_side, map_batches
from glyphmill.sources.file_store import list_tree
from glyphmill.sources.filesystem import publish_file, qualify, read_chunks
from glyphmill.sources.scratch import materialize

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 128 << 20
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)

RECORD_ID_PREFIX = "urn:x-page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="

GZIP_FORMAT = 16 + zlib.MAX_WBITS
DECOMPRESS_CHUNK_BYTES = 1 << 14
READ_BATCH_BYTES = 8 << 20

MANIFEST_SCHEMA = "archive string, sha256 string"
CAPTURES_SCHEMA = (
    "page_id long, url string, fetched_at timestamp, record_type string, refers_to long,"
    " payload_bytes long, payload_digest string, archive string, offset long, length long"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    time_column: str | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) into a new folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is written as a response and the others as revisits. A null html becomes an empty payload, a
    missing URL defaults to the record id, and a missing ``time_column`` value to the Unix epoch.
    Duplicate rows are each written, rows with a null id are dropped, and other columns are ignored.
    Empty input produces an empty manifest.
    """
    folder = qualify(pages.sparkSession, folder)
    fetched_at = F.coalesce(time_column or F.lit(None), F.lit(UNKNOWN_TIME)).cast(
        "timestamp"
    )
    payloads = pages.filter(F.col("page_id").isNotNull()).select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.unix_seconds(fetched_at).alias("second"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    revisits = prepare_join_side(_find_revisits(payloads, min_revisit_bytes))
    records = payloads.join(revisits, "page_id", "left")
    manifest = map_batches(
        records, partial(_write_archive_batches, folder, archive_bytes), MANIFEST_SCHEMA
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_captures(
    spark: SparkSession, folder: str, with_payload: bool = False
) -> DataFrame:
    """Parse the archives in a folder's manifest into one ``CAPTURES_SCHEMA`` row per record.

    The size and hex SHA-1 describe the full payload, even for revisits. The read fails if a
    response does not match its digest or an archive is truncated.
    """
    folder = qualify(spark, folder)
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return _read_archives(manifest.select("archive"), folder, with_payload)


def read_crawl(
    spark: SparkSession, folder: str, with_payload: bool = False
) -> DataFrame:
    """Read all ``.warc.gz`` files under a folder like :func:`read_captures`, without a manifest.

    Only responses and revisits are returned. Record ids not generated by :func:`write_archives` are
    hashed into a ``page_id``. Response digests are computed, and verified if the record declares a
    SHA-1 of the stored bytes. A revisit's size, SHA-1 and ``refers_to`` are null unless declared.
    Each record must be a separate gzip member. A folder without archives returns no rows.
    """
    folder = qualify(spark, folder)
    files = list_tree(spark, folder).filter(F.col("file_path").endswith(".warc.gz"))
    archives = materialize(files.selectExpr("substr(file_path, 2) AS archive"))
    return _read_archives(archives, folder, with_payload)


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` per record; revisits use the original's html."""
    columns = "page_id", "url", "refers_to", "string(payload) AS html"
    captures = materialize(
        read_captures(spark, folder, with_payload=True).selectExpr(*columns)
    )
    responses = captures.filter("refers_to IS NULL").drop("refers_to")
    revisits = captures.filter("refers_to IS NOT NULL").drop("html")
    originals = responses.selectExpr("page_id AS refers_to", "html").join(
        prepare_join_side(revisits.select("refers_to").distinct()),
        "refers_to",
        "left_semi",
    )
    originals = prepare_join_side(
        originals.dropDuplicates(["refers_to"]), 32 + F.octet_length("html")
    )
    return responses.unionByName(
        revisits.join(originals, "refers_to").drop("refers_to")
    )


def _read_archives(archives: DataFrame, folder: str, with_payload: bool) -> DataFrame:
    schema = f"{CAPTURES_SCHEMA}, payload binary" if with_payload else CAPTURES_SCHEMA
    read_partition = partial(_read, folder, ddl_to_arrow_schema(schema))
    partitioned = archives.repartitionByRange(max(1, archives.count()), "archive")
    return partitioned.mapInArrow(read_partition, schema)


def _find_revisits(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """Map each duplicate page to the largest ``page_id`` with the same payload.

    Payloads are compared by SHA-256 because SHA-1 is vulnerable to collision attacks.
    """
    candidates = payloads.filter(F.length("payload") >= min_bytes)
    digests = candidates.select(
        "page_id", F.unhex(F.sha2("payload", 256)).alias("digest")
    )
    digests = materialize(digests)
    groups = digests.groupBy("digest").agg(
        F.max("page_id").alias("last"), F.count("*").alias("n")
    )
    duplicates = digests.join(
        prepare_join_side(groups.filter("n > 1"), 80), "digest"
    ).filter("page_id < last")
    return duplicates.groupBy("page_id").agg(F.max("last").alias("refers_to"))


def _write_archive_batches(
    folder: str, archive_bytes: int, batches: Batches
) -> Batches:
    members = (
        zlib.compress(_format_record(**page), 1, GZIP_FORMAT)
        for batch in batches
        for page in batch.to_pylist()
    )
    for first in members:
        name = f"{uuid.uuid4().hex}.warc.gz"
        digest = publish_file(
            f"{folder}/{name}", _take_until_size(archive_bytes, chain([first], members))
        )
        yield pa.record_batch({"archive": [name], "sha256": [digest]})


def _take_until_size(n_bytes: int, members: Iterable[bytes]) -> Iterator[bytes]:
    for member in members:
        yield member
        n_bytes -= len(member)
        if n_bytes <= 0:
            return


def _format_record(
    page_id: int, url: str | None, second: int, payload: bytes, refers_to: int | None
) -> bytes:
    record_id = f"{RECORD_ID_PREFIX}{page_id}"
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_head("HTTP/1.1 200 OK", http_headers) + (
        payload if refers_to is None else b""
    )
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": datetime.fromtimestamp(second, UTC)
        .isoformat()
        .replace("+00:00", "Z"),
        "WARC-Target-URI": quote(url or record_id, URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = f"<{RECORD_ID_PREFIX}{refers_to}>"
    return _format_head("WARC/1.1", headers) + block + b"\r\n\r\n"


def _format_head(first_line: str, headers: dict) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in headers.items()),
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def _read(folder: str, schema: pa.Schema, batches: Batches) -> Batches:
    for archive in chain.from_iterable(
        batch["archive"].to_pylist() for batch in batches
    ):
        captures, n_bytes, offset = [], 0, 0
        for record, length in _gzip_members(read_chunks(f"{folder}/{archive}")):
            if capture := _parse_record(record):
                captures.append(
                    capture | {"archive": archive, "offset": offset, "length": length}
                )
            n_bytes = n_bytes + len(record)
            offset = offset + length
            if n_bytes >= READ_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(captures, schema)
                captures, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(captures, schema)


def _gzip_members(chunks: Iterable[bytes]) -> Iterator[tuple[bytes, int]]:
    """Yield the decompressed content and compressed length of each gzip member."""
    decompressor = zlib.decompressobj(GZIP_FORMAT)
    parts = []
    length = 0
    for remaining in map(memoryview, chunks):
        while remaining:
            chunk = remaining[:DECOMPRESS_CHUNK_BYTES]
            parts.append(decompressor.decompress(chunk))
            consumed = len(chunk) - len(decompressor.unused_data)
            remaining = remaining[consumed:]
            length = length + consumed
            if decompressor.eof:
                yield b"".join(parts), length
                decompressor = zlib.decompressobj(GZIP_FORMAT)
                parts = []
                length = 0
    if length:
        raise ValueError("an archive ends inside a record")


def _parse_record(record: bytes) -> dict | None:
    """Parse a response or revisit record into a capture; return None for other record types."""
    headers, body = _parse_head(record)
    size = int(headers["content-length"])
    record_type = headers["warc-type"]
    if len(body) < size or body[size:].strip():
        raise ValueError(f"{headers['warc-record-id']} is not one whole gzip member")
    if record_type not in ("response", "revisit"):
        return None

    block = body[:size]
    http_headers, payload = (
        _parse_head(block) if block.startswith(b"HTTP/") else ({}, block)
    )
    declared_digest = _parse_sha1_digest(headers.get("warc-payload-digest", ""))
    capture = {
        "page_id": _page_id(headers["warc-record-id"]),
        "url": headers["warc-target-uri"].strip("<>"),
        "fetched_at": datetime.fromisoformat(headers["warc-date"]),
        "record_type": record_type,
    }
    if record_type == "revisit":
        original_id = headers.get("warc-refers-to")
        length = http_headers.get("content-length", "")
        return capture | {
            "refers_to": _page_id(original_id) if original_id else None,
            "payload_bytes": int(length) if length.isdecimal() else None,
            "payload_digest": declared_digest,
        }

    digest = hashlib.sha1(payload).hexdigest()
    is_verifiable = (
        "warc-truncated" not in headers and "transfer-encoding" not in http_headers
    )
    if is_verifiable and declared_digest not in (None, digest):
        raise ValueError(
            f"the payload of {headers['warc-record-id']} does not match its digest"
        )
    return capture | {
        "payload_bytes": len(payload),
        "payload_digest": digest,
        "payload": payload,
    }


def _parse_head(message: bytes) -> tuple[dict[str, str], bytes]:
    """Return headers keyed by lowercase name, and the body. Accepts folded lines and bare LFs."""
    separator = re.search(rb"\n\r?\n|\Z", message)
    head = re.sub(
        r"\r?\n[ \t]+", " ", message[: separator.start()].decode(errors="replace")
    )
    headers = (line.partition(":") for line in head.split("\n")[1:])
    return {name.lower(): value.strip() for name, _, value in headers}, message[
        separator.end() :
    ]


def _parse_sha1_digest(labelled_digest: str) -> str | None:
    """Convert a base32 or base16 SHA-1 to lowercase hex; return None for other algorithms."""
    algorithm, _, value = labelled_digest.lower().partition(":")
    if algorithm not in ("sha1", "sha-1"):
        return None
    return value if len(value) == 40 else base64.b32decode(value, casefold=True).hex()


def _page_id(record_id: str) -> int:
    uri = record_id.strip("<>")
    if uri.startswith(RECORD_ID_PREFIX):
        return int(uri.removeprefix(RECORD_ID_PREFIX))
    return int.from_bytes(xxhash.xxh3_64_digest(uri.encode()), signed=True)

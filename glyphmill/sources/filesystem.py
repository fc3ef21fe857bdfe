"""Byte-level access to shared storage, using the same paths as Spark."""

import hashlib
import os
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator

from pyarrow import fs
from pyspark.sql import SparkSession

CHUNK_BYTES = 8 << 20

_URI = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<authority>[^/]*))?(?P<path>/.*|)", re.S
)

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_connections: dict[str, tuple[fs.FileSystem, str]] = {}


def qualify(spark: SparkSession, path: str | os.PathLike) -> str:
    """Return ``path`` as a fully qualified URI, so Spark and Python tasks resolve it the same."""
    path = os.fspath(path)
    if _URI.fullmatch(path):
        return path.rstrip("/")
    default_fs = spark.sql("SET fs.defaultFS").first().value
    if default_fs.startswith("file:"):
        return f"file:{os.path.abspath(path)}".rstrip("/")
    if not path.startswith("/"):
        raise ValueError(f"a path on {default_fs} must be absolute: {path}")
    return default_fs.rstrip("/") + path.rstrip("/")


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem for a fully qualified URI and the path within it."""
    scheme, authority, path = _URI.fullmatch(uri).groups(default="")
    if scheme == "file":
        return fs.LocalFileSystem(), path or "/"
    root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if root_uri not in _connections:
        _connections[root_uri] = fs.FileSystem.from_uri(root_uri)
    filesystem, base_path = _connections[root_uri]
    return filesystem, base_path.rstrip("/") + path


def exists(uri: str) -> bool:
    """Return whether a file or folder exists at ``uri``."""
    filesystem, path = resolve_filesystem(uri)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def list_folder(uri: str) -> list[fs.FileInfo]:
    """List a folder non-recursively, returning an empty list if it does not exist."""
    filesystem, path = resolve_filesystem(uri)
    return filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))


def read_chunks(
    uri: str, offset: int = 0, length: int | None = None
) -> Iterator[bytes]:
    """Stream only the given byte range of a file, reading to EOF if ``length`` is omitted."""
    filesystem, path = resolve_filesystem(uri)
    with filesystem.open_input_file(path) as file:
        end = file.size() if length is None else offset + length
        if end > file.size():
            raise OSError(f"{uri} has shrunk since it was listed")
        for start in range(offset, end, CHUNK_BYTES):
            yield file.read_at(min(CHUNK_BYTES, end - start), start)


def publish_file(uri: str, chunks: Iterable[bytes]) -> str:
    """Write to a temporary file, rename it to ``uri`` once complete, and return its SHA-256.

    The write is idempotent, so task retries and job restarts are safe. An existing file is never
    overwritten: identical content is a no-op, and different content raises ``FileExistsError``.
    """
    if exists(uri):
        digest = _sha256(chunks)
        if digest != _sha256(read_chunks(uri)):
            raise FileExistsError(f"{uri} already exists with other content")
        return digest

    filesystem, path = resolve_filesystem(uri)
    parent_dir = posixpath.dirname(path)
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    hasher = hashlib.sha256()
    stream = filesystem.open_output_stream(temp_path)
    try:
        with stream:
            for chunk in chunks:
                stream.write(chunk)
                hasher.update(chunk)
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)
    return hasher.hexdigest()


def _sha256(chunks: Iterable[bytes]) -> str:
    hasher = hashlib.sha256()
    for chunk in chunks:
        hasher.update(chunk)
    return hasher.hexdigest()

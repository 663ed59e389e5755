"""Filesystem helpers for accessing Spark's input and output files from Python."""

import io
import os
import posixpath
import re
import shutil
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from datetime import UTC, datetime
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

_URI = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<host>[^/]*))?(?P<path>/.*|)", re.DOTALL
)

# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_READ_BUFFER_BYTES = 1 << 20

# Marker file that Spark writes to a committed output folder.
SUCCESS_MARKER = "_SUCCESS"


def qualify_path(spark: SparkSession, path: str | os.PathLike) -> str:
    """Return a fully qualified URI that Spark and Python resolve to the same location on any node."""
    path = os.fspath(path).rstrip("/")
    uri_match = _URI.fullmatch(path)
    if uri_match:
        return (
            f"file:{posixpath.normpath(uri_match['path'])}"
            if uri_match["scheme"] == "file"
            else path
        )
    default_fs = spark.sql("SET fs.defaultFS").collect()[0].value
    if is_mounted(default_fs):
        return f"file:{os.path.abspath(path)}"
    if not path.startswith("/"):
        raise ValueError(f"{path!r} must be an absolute path on {default_fs}")
    return default_fs.rstrip("/") + path


def is_mounted(uri: str) -> bool:
    """Return whether the URI is accessible with standard file I/O (local disk or network mount)."""
    return uri.startswith("file:")


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified URI to an Arrow filesystem and a path within it."""
    scheme, host, path = _URI.fullmatch(uri).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), path
    filesystem, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host or ''}/"
    )
    return filesystem, root.rstrip("/") + path


def exists(uri: str) -> bool:
    """Return whether a file or folder exists at the URI."""
    filesystem, path = resolve_filesystem(uri)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def open_input(uri: str) -> io.BufferedReader:
    """Open a file for buffered random-access reads."""
    filesystem, path = resolve_filesystem(uri)
    return io.BufferedReader(filesystem.open_input_file(path), _READ_BUFFER_BYTES)


def read_bytes(uri: str) -> bytes:
    """Read an entire file into memory. Use only for small files."""
    with open_input(uri) as stream:
        return stream.read()


def make_folder(uri: str) -> None:
    """Create a folder and its parents if they don't exist."""
    filesystem, path = resolve_filesystem(uri)
    filesystem.create_dir(path)


def open_output(uri: str) -> pa.NativeFile:
    """Open a file for writing, creating parent folders as needed."""
    filesystem, path = resolve_filesystem(uri)
    filesystem.create_dir(posixpath.dirname(path))
    return filesystem.open_output_stream(path, compression=None)


def copy_file(source_uri: str, target_uri: str) -> None:
    """Stream a file to the target URI, which may be on a different filesystem."""
    with open_input(source_uri) as source, open_output(target_uri) as target:
        shutil.copyfileobj(source, target)


def move_folder(source_uri: str, target_uri: str) -> None:
    """Rename a folder within its filesystem. Object stores have no folders, so their files are moved individually."""
    filesystem, source_path = resolve_filesystem(source_uri)
    target_path = resolve_filesystem(target_uri)[1]
    filesystem.create_dir(posixpath.dirname(target_path))
    if filesystem.type_name not in ("s3", "gcs"):
        filesystem.move(source_path, target_path)
        return
    for entry in filesystem.get_file_info(fs.FileSelector(source_path, recursive=True)):
        if entry.is_file:
            filesystem.move(
                entry.path, target_path + entry.path.removeprefix(source_path)
            )


def safe_join(folder: str, relative_path: str) -> str:
    """Join a relative path to a folder URI, rejecting path traversal."""
    if {"", ".", ".."} & set(relative_path.split("/")):
        raise ValueError(
            f"{relative_path!r} is not a plain path below the output folder"
        )
    return f"{folder}/{relative_path}"


def list_folder(uri: str) -> list[fs.FileInfo]:
    """Return a folder's direct children sorted by name, or an empty list if it doesn't exist."""
    filesystem, path = resolve_filesystem(uri)
    entries = filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
    return sorted(entries, key=lambda entry: entry.base_name)


@contextmanager
def publishing(uri: str) -> Iterator[str]:
    """Yield a hidden temporary URI next to ``uri`` and rename it to ``uri`` on success.

    Each attempt gets its own temporary file, so readers never see a partial write and task
    retries and speculative execution are safe.
    """
    temp_uri = f"{posixpath.dirname(uri)}/.draft-{uuid4().hex}"
    filesystem, temp_path = resolve_filesystem(temp_uri)
    filesystem.create_dir(posixpath.dirname(temp_path))
    try:
        yield temp_uri
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, resolve_filesystem(uri)[1])


@contextmanager
def replacing_folder(uri: str) -> Iterator[str]:
    """Yield a folder URI for a job's output, which is committed to ``uri`` on success.

    Existing output, complete or partial, stays in place until then. It is archived in a sibling
    ``_replaced`` folder, never deleted. Raises ``FileExistsError`` if ``uri`` is a non-empty folder
    that is not job output.
    """
    if not exists(uri):
        yield uri
        return
    entry_names = {entry.base_name for entry in list_folder(uri)}
    if entry_names and not entry_names & {SUCCESS_MARKER, "_temporary"}:
        raise FileExistsError(f"{uri} holds something other than the output of a job")
    parent, name = posixpath.split(uri)
    temp_uri = f"{parent}/.draft-{uuid4().hex}"
    yield temp_uri
    move_folder(uri, f"{parent}/_replaced/{name}-{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}")
    move_folder(temp_uri, uri)


def publish_bytes(uri: str, content: bytes) -> None:
    """Write a small file atomically."""
    with publishing(uri) as temp_uri, open_output(temp_uri) as stream:
        stream.write(content)


def escape_glob(uri: str) -> str:
    """Escape characters that Spark's file readers would treat as glob patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", uri)

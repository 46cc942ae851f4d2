"""List, read and move the files in a directory with minimal per-file overhead."""

from __future__ import annotations

import os
import posixpath
from collections.abc import Iterable, Iterator
from contextlib import suppress
from fnmatch import fnmatchcase
from itertools import batched

import pyarrow as pa
from pyarrow import fs

from ordergate.tasks.file_writer import open_storage

LISTING_SCHEMA = pa.schema(
    {"file_name": pa.string(), "size": pa.int64(), "modified_ms": pa.int64()}
)
# `texts` holds the lines that start within the input split at byte offset `split`.
SPLIT_LINES_SCHEMA = pa.schema(
    {"file_name": pa.string(), "split": pa.int64(), "texts": pa.list_(pa.binary())}
)
_BATCH_FILES = 10_000
_BATCH_BYTES = 4 << 20
_READ_AHEAD_BYTES = 1 << 14


def can_reach(uri: str) -> bool:
    """Return whether PyArrow can find the path. It supports fewer file systems than Spark."""
    try:
        storage, path = open_storage(uri)
        return storage.get_file_info(path).type != fs.FileType.NotFound
    except (OSError, pa.ArrowException):
        return False


def list_files(
    uri: str, pattern: str, _: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield LISTING_SCHEMA batches for the files that match `pattern`.

    `uri` may be a single file or a directory, which is listed non-recursively.
    """
    matching = (
        entry
        for entry in _entries(*open_storage(uri))
        if fnmatchcase(entry[0], pattern)
    )
    for entries in batched(matching, _BATCH_FILES):
        yield pa.record_batch(list(map(list, zip(*entries))), schema=LISTING_SCHEMA)


def _entries(storage: fs.FileSystem, path: str) -> Iterator[tuple[str, int, int]]:
    path_info = storage.get_file_info(path)
    if path_info.is_file or storage.type_name != "local":
        for info in (
            [path_info]
            if path_info.is_file
            else storage.get_file_info(fs.FileSelector(path))
        ):
            if info.is_file:
                yield info.base_name, info.size, info.mtime_ns // 10**6
        return
    # A locally mounted directory can be listed lazily, without loading all names into memory.
    with os.scandir(path.encode()) as entries:
        for entry in entries:
            with suppress(FileNotFoundError, UnicodeDecodeError):
                if entry.is_file():
                    status = entry.stat()
                    yield entry.name.decode(), status.st_size, status.st_mtime_ns // 10**6


def read_splits(
    uri: str, split_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read each (`file_name`, `split`) pair and yield SPLIT_LINES_SCHEMA batches.

    File names are those returned by `list_files` for the same `uri`.
    """
    storage, path = open_storage(uri)
    folder = posixpath.dirname(path) if storage.get_file_info(path).is_file else path
    rows, buffered_bytes = [], 0
    for batch in batches:
        for split in batch.to_pylist():
            with storage.open_input_file(f"{folder}/{split['file_name']}") as file:
                text = _read_line_aligned_range(file, split["split"], split_bytes)
            if text:
                rows.append(split | {"texts": text.removesuffix(b"\n").split(b"\n")})
                buffered_bytes += len(text)
            if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_FILES:
                yield pa.RecordBatch.from_pylist(rows, SPLIT_LINES_SCHEMA)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, SPLIT_LINES_SCHEMA)


def _read_line_aligned_range(file: pa.NativeFile, start: int, length: int) -> bytes:
    """Read the complete lines that begin in the byte range [start, start + length)."""
    seek_offset = max(start - 1, 0)
    file.seek(seek_offset)
    text = file.read(min(start + length, file.size()) - seek_offset)
    chunks = [text.partition(b"\n")[2] if start else text]
    while chunks[-1] and not chunks[-1].endswith(b"\n"):
        remainder, newline, _ = file.read(_READ_AHEAD_BYTES).partition(b"\n")
        chunks.append(remainder + newline)
    return b"".join(chunks)


def move_named(
    source_uri: str, target_uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Move each `file_name` to the target directory, skipping files missing or already there.

    Yields the names that cannot be moved with a rename, such as cross-device moves.
    """
    (storage, source_dir), (target_storage, target_dir) = map(
        open_storage, (source_uri, target_uri)
    )

    def move_and_report_failure(name: str) -> bool:
        source, target = storage.get_file_info(
            [f"{source_dir}/{name}", f"{target_dir}/{name}"]
        )
        if source.is_file and target.type == fs.FileType.NotFound:
            try:
                storage.move(source.path, target.path)
            except OSError:
                return True
        return False

    for batch in batches:
        if storage.equals(target_storage):
            batch = batch.filter(
                pa.array(
                    map(move_and_report_failure, batch["file_name"].to_pylist()),
                    pa.bool_(),
                )
            )
        yield batch

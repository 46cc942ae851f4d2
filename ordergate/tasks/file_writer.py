"""Stream a partition's sorted lines to complete output files or part files."""

from __future__ import annotations

import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow import compute, fs

# Published files set `stored_name`. Part files set `draft` (the temp file name) and the header of
# the target file. Each task emits one extra row with its count of complete files in `files`.
MANIFEST_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "origin": pa.int64(),
        "stored_name": pa.string(),
        "piece": pa.int64(),
        "draft": pa.string(),
        "header": pa.binary(),
        "files": pa.int64(),
    }
)
_MAX_NAME_BYTES = 248


def stored_name(name: str, claim: int = 1, forbidden_chars: str = "/\0") -> str:
    """Return `name` if it is a valid file name, else a sanitised prefix plus a hash of `name`.

    A `claim` above 1 is appended to the stem to resolve name collisions.
    """
    safe_name = re.sub(f"[{forbidden_chars}]", "_", name)
    stem, extension = posixpath.splitext(safe_name)
    if (
        safe_name != name
        or name in ("", ".", "..")
        or len(name.encode()) > _MAX_NAME_BYTES
    ):
        stem = f"{stem[:24]}-{hashlib.sha256(name.encode()).hexdigest()}"
        extension = extension[:8]
    return f"{stem}{extension}" if claim == 1 else f"{stem}~{claim}{extension}"


def generate_temp_name() -> str:
    return f".{uuid.uuid4().hex}.tmp"


def open_storage(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    return fs.FileSystem.from_uri(re.sub(r"\As3a:", "s3:", uri))


class OutputFolder:
    """Destination for publishing temp files. Existing files are overwritten only with `replace`."""

    def __init__(self, uri: str, replace: bool):
        self.storage, self.path = open_storage(uri)
        self._forbidden = "/\0:" if self.storage.type_name == "hdfs" else "/\0"
        self._replace = replace

    def names_for(self, name: str) -> Iterator[str]:
        return (stored_name(name, suffix, self._forbidden) for suffix in count(1))

    def publish(self, temp_name: str, candidate_names: Iterator[str]) -> str:
        """Move a temp file to the first available candidate name and return that name.

        If an earlier attempt already published identical content, reuse that file.
        """
        source = f"{self.path}/{temp_name}"
        while True:
            name = next(candidate_names)
            target = f"{self.path}/{name}"
            if (
                self._replace
                or self.storage.get_file_info(target).type == fs.FileType.NotFound
            ):
                self.storage.move(source, target)
                return name
            if self._digest(target) == self._digest(source):
                self.storage.delete_file(source)
                return name

    def _digest(self, path: str) -> bytes:
        with self.storage.open_input_stream(path, compression=None) as file:
            return hashlib.file_digest(file, "sha256").digest()


def write_partition(
    folder_uri: str,
    replace: bool,
    full_manifest: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write lines already sorted by `family` and `group`, and yield the manifest.

    Complete files get their own manifest entries only if `full_manifest` is set.
    """
    folder = OutputFolder(folder_uri, replace)
    staging_dir = generate_temp_name()
    manifest, file_count = [], 0
    # File creation is serialised per directory, so each task stages in its own to avoid contention.
    folder.storage.create_dir(f"{folder.path}/{staging_dir}")
    try:
        for _, family_rows in groupby(
            _merge_adjacent_lines(batches), itemgetter("family")
        ):
            for entry in _write_file_family(
                folder, f"{staging_dir}/draft", family_rows
            ):
                is_complete = "stored_name" in entry
                file_count += is_complete
                if full_manifest or not is_complete:
                    manifest.append(entry)
    finally:
        folder.storage.delete_dir(f"{folder.path}/{staging_dir}")
    yield pa.RecordBatch.from_pylist(
        [*manifest, {"files": file_count}], MANIFEST_SCHEMA
    )


def _write_file_family(
    folder: OutputFolder, staging_file: str, rows: Iterable[dict]
) -> Iterator[dict]:
    """Write each `group` to the file or part given by its first row, and yield a manifest entry."""
    candidates_by_name = {}
    for _, chunks in groupby(rows, itemgetter("group")):
        first = next(chunks)
        name = first["name"]
        part_id = first["piece"]
        header = first["header"]
        temp_name = staging_file if part_id is None else generate_temp_name()
        prefix = (
            [header, first["text"]] if part_id is None and header else [first["text"]]
        )
        path = f"{folder.path}/{temp_name}"
        with folder.storage.open_output_stream(
            path, None, buffer_size=1 << 16
        ) as output:
            output.writelines(chain(prefix, map(itemgetter("text"), chunks)))
        entry = {"name": name, "origin": first["origin"]}
        if part_id is None:
            candidate_names = candidates_by_name.setdefault(
                name, folder.names_for(name)
            )
            yield entry | {"stored_name": folder.publish(temp_name, candidate_names)}
        else:
            yield entry | {"piece": part_id, "draft": temp_name, "header": header}


def _merge_adjacent_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Concatenate consecutive lines of the same `group` within a batch into one row."""
    for batch in batches:
        groups = batch["group"].to_numpy()
        offsets = np.flatnonzero(
            np.append(True, groups[1:] != groups[:-1])[: len(groups)]
        )
        lines = pa.ListArray.from_arrays([*offsets, batch.num_rows], batch["text"])
        first_rows = batch.drop_columns("text").take(offsets)
        yield from first_rows.append_column(
            "text", compute.binary_join(lines, b"")
        ).to_pylist()

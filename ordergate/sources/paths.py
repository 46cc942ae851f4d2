"""Driver-side file system operations, using Spark's Hadoop client."""

from __future__ import annotations

import copy
import re
from collections.abc import Iterable, Sequence
from contextlib import closing

from pyspark.sql import SparkSession

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")

# Hadoop's default local file system writes a `.crc` checksum file next to each file. That fails
# for names containing a colon, and for files that are modified externally.
WITHOUT_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    "fs.AbstractFileSystem.file.impl": "org.apache.hadoop.fs.local.RawLocalFs",
}


def escape_glob(path: str) -> str:
    """Escape glob characters in `path`, because Spark reads every path as a glob pattern."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", str(path))


class StoragePath:
    """A path on any file system that the session is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        for setting in WITHOUT_CHECKSUM_FILES.items():
            self._settings.set(*setting)
        self._new_path = self._hadoop.fs.Path
        self._path = self._new_path(str(path))
        self._files = self._path.getFileSystem(self._settings)

    def child(self, name: str) -> StoragePath:
        return self._at(self._new_path(self._path, f"./{name}"))

    def name(self) -> str:
        return self._path.getName()

    def uri(self) -> str:
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        return self._files.getFileStatus(self._path).getLen()

    def has_matches(self) -> bool:
        """Return whether this glob matches any path, without fetching the names."""
        return bool(self._files.globStatus(self._path))

    def files(self, pattern: str) -> list[StoragePath]:
        """List the files directly in this folder that match `pattern`, sorted by name."""
        statuses = self._files.listStatus(
            self._path, self._hadoop.fs.GlobFilter(pattern)
        )
        files = (self._at(status.getPath()) for status in statuses if status.isFile())
        return sorted(files, key=StoragePath.name)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_bytes(self, content: bytes) -> None:
        """Create a small file; fail if it exists."""
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(content)

    def append_lines(self, parts: Sequence[StoragePath]) -> None:
        """Append the parts to this text file, starting on a new line. Create it if missing."""
        if not self.exists():
            self.write_bytes(b"")
        with closing(self._files.open(self._path)) as stream:
            stream.seek(max(self.size() - 1, 0))
            needs_newline = stream.read() not in (-1, ord("\n"))
        with closing(self._files.append(self._path)) as output:
            output.write(b"\n" * needs_newline)
            self._pour(parts, output)

    def join_drafts(self, parts: Sequence[StoragePath]) -> None:
        """Concatenate newly written temporary parts into this new file, then delete them.

        HDFS only relinks their blocks. File systems without concat support fall back to copying.
        """
        non_empty_parts = [part for part in parts if part.size()]
        if non_empty_parts and self._files.hasPathCapability(
            self._path, "fs.capability.paths.concat"
        ):
            paths = self._gateway.new_array(self._new_path, len(non_empty_parts))
            paths[:] = [part._path for part in non_empty_parts]
            self.write_bytes(b"")
            self._files.concat(self._path, paths)
        else:
            with closing(self._files.create(self._path, False)) as output:
                self._pour(non_empty_parts, output)
        for part in parts:
            self._files.delete(part._path, False)

    def is_hidden(self) -> bool:
        """Return whether the file is hidden. Spark skips such files even when given their path."""
        return self.name().startswith((".", "_"))

    def copy_to(self, target: StoragePath) -> None:
        """Copy this file, preserving its modification time."""
        with closing(target._files.create(target._path, False)) as output:
            self._pour([self], output)
        modified_ms = self._files.getFileStatus(self._path).getModificationTime()
        target._files.setTimes(target._path, modified_ms, -1)

    def rename_to(self, target: StoragePath) -> None:
        """Rename atomically; fail if the target exists."""
        self._files.mkdirs(target._path.getParent())
        no_overwrite = self._gateway.new_array(self._hadoop.fs.Options.Rename, 0)
        context = self._hadoop.fs.FileContext.getFileContext(
            self._files.getUri(), self._settings
        )
        context.rename(self._path, target._path, no_overwrite)

    def move_files(self, names: Iterable[str], target: StoragePath) -> None:
        """Move the named files to `target`, skipping those that are missing or already there."""
        self._files.mkdirs(target._path)
        for name in names:
            source = self.child(name)
            destination = target.child(name)
            should_move = source.exists() and not destination.exists()
            if should_move and not self._files.rename(source._path, destination._path):
                raise OSError(f"Cannot move {source.uri()} to {destination.uri()}")

    def _at(self, path: object) -> StoragePath:
        clone = copy.copy(self)
        clone._path = path
        return clone

    def _pour(self, sources: Sequence[StoragePath], output: object) -> None:
        for source in sources:
            with closing(source._files.open(source._path)) as stream:
                self._hadoop.io.IOUtils.copyBytes(stream, output, self._settings, False)

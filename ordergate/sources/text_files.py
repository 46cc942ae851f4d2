"""Write text files whose names come from the data.

Spark's writers choose their own file names, but the good and bad folders, chunks and reports
are addressed by name. Here Spark shuffles and sorts the lines by name, and each task streams
its files to storage. A file is written under a hidden temporary name and then renamed, so
readers never see a partial file.

A large file is written by multiple tasks as hidden parts, which the file system then
concatenates. It gets the same name and content as if one task had written it.

If a file with the same name and content exists, such as after a retry, it counts as written. If
the content differs, the new file becomes `<name>~2.csv`, unless `replace` is set.
"""

from __future__ import annotations

import posixpath
from functools import partial
from itertools import groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ordergate.functions.logic import named
from ordergate.sources.paths import StoragePath, escape_glob
from ordergate.tasks.file_writer import (
    MANIFEST_SCHEMA,
    OutputFolder,
    generate_temp_name,
    write_partition,
)

PIECE_BITS = 18
_MANIFEST_SPARK_SCHEMA = from_arrow_schema(MANIFEST_SCHEMA)


def needs_multipart_write(line_count: Column) -> Column:
    """Return whether a file has too many lines for one task to write."""
    return line_count > 1 << PIECE_BITS


def get_part_number(
    line_no: Column, line_count: Column, is_appended: Column | bool = False
) -> Column:
    """Return the part number of a line, or null if one task can write the whole file."""
    append_offset = F.shiftleft(F.lit(is_appended).cast("bigint"), 62)
    return F.when(
        needs_multipart_write(line_count),
        F.shiftright(line_no, PIECE_BITS) + append_offset,
    )


def origin_key(origin: Column | None) -> Column:
    """Return the hash stored as a file's `origin` in the manifest."""
    return F.xxhash64(F.lit(origin))


def build_file_lines(
    rows: DataFrame,
    *,
    name: Column,
    text: Column,
    order: Column | None = None,
    header: Column | str | None = None,
    piece: Column | None = None,
    origin: Column | None = None,
    family: Column | None = None,
) -> DataFrame:
    """Convert rows to the line records that `write_files` expects.

    A null `text` creates the file but adds no line. Lines with different `origin` values never
    share a file, even if they have the same name. Files whose names may collide must share a
    `family`, the partitioning key, which defaults to the name.
    """
    newline = F.lit("\n")
    # Send names that could resolve to the same `<name>~2` to one task, which handles the collision.
    stem = F.substring_index(name if family is None else family, "~", 1)
    lines = rows.select(
        *named(
            name=name,
            piece=F.lit(piece).cast("bigint"),
            origin=origin_key(origin),
            header=F.concat(F.lit(header), newline).cast("binary"),
            text=F.coalesce(F.concat(text, newline), F.lit("")).cast("binary"),
            order=F.lit(order),
            family=F.substring_index(stem, ".csv", 1),
        )
    )
    keys = {
        "family": F.xxhash64("family", "piece"),
        "group": F.xxhash64("name", "piece", "origin"),
    }
    return lines.withColumns(keys)


def build_file_lines_with_headers(
    files: DataFrame,
    rows: DataFrame,
    *,
    name: Column,
    header: Column,
    text: Column,
    order: Column,
    origin: Column,
    family: Column,
) -> DataFrame:
    """Like `build_file_lines`, but take `name` and `header` from `files` without a join.

    Both DataFrames must provide `origin` and `family`. Every row must have a matching record in
    `files`, which sorts ahead of it, and no file may need a multipart write.
    """
    null_string = F.lit(None).cast("string")
    file_keys = {"origin": origin, "family": family}
    header_lines = build_file_lines(
        files, name=name, text=null_string, header=header, **file_keys
    )
    data_lines = build_file_lines(
        rows, name=null_string, text=text, order=order, **file_keys
    )
    return data_lines.union(header_lines).withColumn("group", F.col("origin"))


def write_files(
    lines: DataFrame,
    folder: str,
    manifest_path: str | None = None,
    replace: bool = False,
) -> int:
    """Write the output of `build_file_lines` to a folder and return the number of files.

    If `manifest_path` is set, write each file's `name`, `origin` and `stored_name` to it as Parquet.
    """
    partitioned = lines.repartition("family")
    sorted_lines = partitioned.sortWithinPartitions(
        "family", "origin", "group", "order"
    )
    return _write_lines(sorted_lines, str(folder), manifest_path, replace)


def write_sorted_file(
    rows: DataFrame, path: str, text: Column, header: Column | str | None = None
) -> None:
    """Write sorted rows to a single new file without a shuffle, using one part per partition."""
    check_output_paths_available(rows, path)
    folder, name = posixpath.split(str(path))
    # Add a row with null text so that the file is created even if the input is empty.
    sentinel = rows.sparkSession.range(1, numPartitions=1).select(
        F.lit(None).cast("string")
    )
    texts = rows.select(text.alias("text")).union(sentinel)
    part_no = F.spark_partition_id()
    lines = build_file_lines(
        texts, name=F.lit(name), text=F.col("text"), header=header, piece=part_no
    )
    _write_lines(lines, folder or ".", None, False)


def check_output_paths_available(rows: DataFrame, path: str) -> None:
    """Raise FileExistsError if the output path already exists."""
    if StoragePath(rows.sparkSession, path).exists():
        raise FileExistsError(f"{path} exists already")


def _write_lines(
    lines: DataFrame, folder: str, manifest_path: str | None, replace: bool
) -> int:
    spark = lines.sparkSession
    output_dir = StoragePath(spark, folder)
    writer = partial(write_partition, output_dir.uri(), replace, bool(manifest_path))
    write_results = lines.drop("order").mapInArrow(writer, _MANIFEST_SPARK_SCHEMA)
    if manifest_path:
        write_results.write.parquet(manifest_path)
        manifest = spark.read.schema(_MANIFEST_SPARK_SCHEMA).parquet(
            escape_glob(manifest_path)
        )
        write_results = manifest.where(F.isnull("stored_name"))

    # Small enough to collect: one row per task, plus one per part of up to 2^PIECE_BITS lines.
    rows = write_results.collect()
    parts = sorted(
        (row for row in rows if row.draft), key=attrgetter("name", "origin", "piece")
    )
    merged = (
        _merge_parts(parts, output_dir, OutputFolder(output_dir.uri(), replace))
        if parts
        else ()
    )
    if manifest_path and parts:
        spark.createDataFrame(merged).coalesce(1).write.mode("append").parquet(
            manifest_path
        )
    return len(merged) + sum(row.files or 0 for row in rows)


def _merge_parts(
    parts: list[Row], output_dir: StoragePath, folder: OutputFolder
) -> pa.Table:
    manifest_rows = []
    for name, name_group in groupby(parts, attrgetter("name")):
        candidate_names = folder.names_for(name)
        for (origin, header), file_parts in groupby(
            name_group, attrgetter("origin", "header")
        ):
            temp_name = generate_temp_name()
            part_paths = [output_dir.child(part.draft) for part in file_parts]
            if header:
                part_paths.insert(0, output_dir.child(generate_temp_name()))
                part_paths[0].write_bytes(bytes(header))
            output_dir.child(temp_name).join_drafts(part_paths)
            stored_name = folder.publish(temp_name, candidate_names)
            manifest_rows.append(
                {"name": name, "origin": origin, "stored_name": stored_name}
            )
    return pa.Table.from_pylist(manifest_rows, MANIFEST_SCHEMA)


def export_csv(rows: DataFrame, folder: str) -> None:
    """Write a table as CSV part files with headers. Part file names preserve the sort order."""
    rows.write.csv(
        str(folder),
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    )

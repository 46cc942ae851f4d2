"""Read a folder of CSV files, each with its own header, as numbered lines.

Spark's text reader starts a task for every few dozen files, however small they are, and spends
milliseconds opening each one. To avoid that overhead, tasks read thousands of files at a time
through PyArrow. The text reader is the fallback for file systems that PyArrow cannot access.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from fnmatch import fnmatchcase
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ordergate.functions.logic import named, coalesce_zero, total
from ordergate.operators.frames import except_keys, fits_broadcast
from ordergate.session import freeze, unique_work_folder
from ordergate.sources.csv_files import CsvLines
from ordergate.sources.paths import WITHOUT_CHECKSUM_FILES, StoragePath, escape_glob
from ordergate.tasks import folder_files

# Maximum split size, target bytes per task, and the estimated cost of opening a file (equivalent
# to reading one page).
_SPLIT_BYTES = 1 << 20
_TASK_BYTES = 64 << 20
_OPENING_BYTES = 4096

# Spark skips files whose names start with `.` or `_`. Their copies get a prefix to be visible.
_HIDDEN, _SHOWN = "[._]", "+"
# Size of the byte mask that selects the files to read, indexed by file name hash.
_NAME_HASH_BUCKETS = 1 << 17


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    skip: DataFrame | None = None,
    max_files: int | None = None,
    pattern: str = "*.csv",
) -> CsvLines:
    """Read the files directly in `folder` that match `pattern`. `folder` may be a single file.

    Files in `skip` are not opened. `max_files` limits the remaining files, in name order.

    Zero-byte files are listed with a null arrival time. A file must be fully written by the time
    it appears under its final name.
    """
    if max_files is not None and max_files < 1:
        raise ValueError(f"At least one file has to be taken, not {max_files}")

    def select_files(listing: DataFrame) -> DataFrame:
        if skip is not None:
            listing = except_keys(listing, skip, "file_name")
        return (
            listing
            if max_files is None
            else listing.orderBy("file_name").limit(max_files)
        )

    if folder_files.can_reach(uri := StoragePath(spark, folder).uri()):
        return _read_in_splits(spark, uri, pattern, select_files)
    read_all = skip is None and max_files is None
    return _read_as_text(spark, folder, pattern, None if read_all else select_files)


def move_files(files: DataFrame, folder: str, target: str) -> None:
    """Move each `file_name` to `target`, skipping files that are missing or already there.

    Renames run on the executors. The driver moves only the files that the executors cannot.
    """
    spark, names = files.sparkSession, files.select("file_name")
    source = StoragePath(spark, folder)
    destination = StoragePath(spark, target)
    destination.make_folder()
    uris = source.uri(), destination.uri()
    if all(map(folder_files.can_reach, uris)):
        partitioned = names.repartition(
            spark.sparkContext.defaultParallelism, "file_name"
        )
        unmoved = partitioned.mapInArrow(
            partial(folder_files.move_named, *uris), "file_name string"
        )
        names = freeze(unmoved)
    if not names.isEmpty():
        source.move_files((name for (name,) in names.toLocalIterator()), destination)


def _read_in_splits(
    spark: SparkSession,
    uri: str,
    pattern: str,
    select_files: Callable[[DataFrame], DataFrame],
) -> CsvLines:
    """Read each file once through PyArrow, materializing its lines as one row per split."""
    parallelism = spark.sparkContext.defaultParallelism
    size = F.col("size")
    all_files = spark.range(1, numPartitions=1).mapInArrow(
        partial(folder_files.list_files, uri, pattern),
        from_arrow_schema(folder_files.LISTING_SCHEMA),
    )
    listing = freeze(select_files(all_files.repartition("file_name")))
    split_size = min(
        _SPLIT_BYTES,
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
    )
    num_splits, cost_bytes, num_large_files = listing.select(
        total(F.ceil(size / split_size)),
        total(size + _OPENING_BYTES),
        F.count_if(size > split_size),
    ).first()
    num_tasks = max(
        min(num_splits, parallelism), math.ceil(cost_bytes / _TASK_BYTES), 1
    )
    reader = partial(folder_files.read_splits, uri, split_size)
    splits = freeze(
        listing.where(size > 0)
        .select(
            "file_name",
            F.explode(F.sequence(F.lit(0), size - 1, F.lit(split_size))).alias("split"),
        )
        .repartition(num_tasks, "file_name", "split")
        .mapInArrow(reader, from_arrow_schema(folder_files.SPLIT_LINES_SCHEMA))
    )
    if num_large_files:
        splits = _with_line_offsets(splits)
    line_no = (
        F.col("pos").cast("bigint")
        + 1
        + (coalesce_zero("earlier_lines") if num_large_files else 0)
    )
    lines = splits.select("*", F.posexplode("texts")).select(
        "file_name", *named(line_no=line_no, line_text=F.col("col").cast("string"))
    )
    arrived_at = F.when(size > 0, F.timestamp_millis("modified_ms"))
    return CsvLines(listing.select("file_name", arrived_at.alias("arrived_at")), lines)


def _with_line_offsets(splits: DataFrame) -> DataFrame:
    """Add `earlier_lines`: the number of lines in the file before each split, or null if none."""
    window = Window.partitionBy("file_name").orderBy("split")
    line_counts = splits.select("file_name", "split", F.size("texts").alias("lines"))
    offset = (F.sum("lines").over(window) - F.col("lines")).alias("earlier_lines")
    offsets = freeze(
        line_counts.select("file_name", "split", offset).where(
            F.col("earlier_lines") > 0
        )
    )
    if fits_broadcast(offsets, F.octet_length("file_name")):
        return splits.join(F.broadcast(offsets), ["file_name", "split"], "left")
    return freeze(splits.join(offsets, ["file_name", "split"], "left"))


def _read_as_text(
    spark: SparkSession,
    folder: str,
    pattern: str,
    select_files: Callable[[DataFrame], DataFrame] | None,
) -> CsvLines:
    """Read with Spark's text reader. Files starting with `.` or `_` are first copied one by one."""
    is_hidden = F.col("file_name").rlike(f"^{_HIDDEN}")
    text = _read_text(spark, folder, pattern)
    hidden_files = _list_hidden_files(spark, folder, pattern)
    listing = _list_scanned_files(text).where(~is_hidden)
    lines = _with_split_metadata(text).where(~is_hidden)
    if hidden_files:
        listing = listing.union(
            spark.createDataFrame(pa.table({"file_name": list(hidden_files)}))
        )
    if select_files:
        listing = freeze(select_files(listing))
        lines = _filter_listed_files(lines, listing)
    if hidden_files and (to_copy := listing.where(is_hidden).collect()):
        lines = lines.union(
            _read_lines_from_copies(spark, [hidden_files[name] for (name,) in to_copy])
        )

    # `seq` is consecutive within each split. Materialize the scan because Spark would recompute
    # the splits if executors were added or removed.
    scan = freeze(lines.withColumn("seq", F.monotonically_increasing_id()))
    splits = freeze(_compute_split_offsets(scan))
    arrival_times = splits.where(F.col("split") == 0).select("file_name", "arrived_at")
    files = listing.join(arrival_times, "file_name", "left")
    if fits_broadcast(splits, F.octet_length("file_name")):
        return CsvLines(files, _add_line_numbers(scan, F.broadcast(splits)))
    return CsvLines(files, freeze(_add_line_numbers(scan, splits)))


def _read_text(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    reader = spark.read.options(**WITHOUT_CHECKSUM_FILES)
    return reader.text(escape_glob(folder), lineSep="\n", pathGlobFilter=pattern)


def _list_scanned_files(text: DataFrame) -> DataFrame:
    """List the names in a scan's file index, distributing them without passing through Python."""
    spark = text.sparkSession
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        text._jdf.inputFiles()
    )
    context = spark._jsc.sc()
    uris_rdd = context.parallelize(uris, context.defaultParallelism(), encoder.clsTag())
    uris_df = DataFrame(
        spark._jsparkSession.createDataset(uris_rdd, encoder).toDF(), spark
    )
    return uris_df.select(_file_name_from_uri(F.col("value")).alias("file_name"))


def _list_hidden_files(
    spark: SparkSession, path: str, pattern: str
) -> dict[str, StoragePath]:
    source = StoragePath(spark, path)
    files = [source] if source.is_file() else source.files(f"{_HIDDEN}*")
    hidden_files = {file.name(): file for file in files if file.is_hidden()}
    return {
        name: file for name, file in hidden_files.items() if fnmatchcase(name, pattern)
    }


def _read_lines_from_copies(spark: SparkSession, files: list[StoragePath]) -> DataFrame:
    folder = unique_work_folder(spark, "hidden-files")
    temp_dir = StoragePath(spark, folder)
    for file in files:
        file.copy_to(temp_dir.child(_SHOWN + file.name()))
    original_name = F.substr("file_name", F.lit(len(_SHOWN) + 1))
    return _with_split_metadata(_read_text(spark, folder)).withColumn(
        "file_name", original_name
    )


def _with_split_metadata(text: DataFrame) -> DataFrame:
    """Return each line with its file name, arrival time and split start offset."""
    columns = named(
        file_name=_file_name_from_uri(F.col("_metadata.file_path")),
        arrived_at=F.col("_metadata.file_modification_time"),
        split=F.col("_metadata.file_block_start"),
        line_text=F.col("value"),
    )
    return text.select(*columns)


def _filter_listed_files(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Prune the scan to the listed files, using a fixed-size literal mask of name hashes.

    Unlike a join, this filter is pushed down to the file index before any file is opened. On a
    hash collision an extra file is read, but its lines are ignored because it is not listed.
    """
    bucket = F.pmod(F.xxhash64("file_name"), F.lit(_NAME_HASH_BUCKETS)).cast("int")
    mask = bytearray(_NAME_HASH_BUCKETS)
    for (bucket_id,) in listing.select(bucket).distinct().collect():
        mask[bucket_id] = 1
    return lines.where(F.substr(F.lit(mask), bucket + 1, F.lit(1)) == F.lit(b"\1"))


def _compute_split_offsets(scan: DataFrame) -> DataFrame:
    """Compute each split's `shift`, the offset that converts `seq` to a line number in the file."""
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    return (
        scan.groupBy("file_name", "arrived_at", "split")
        .agg(*named(first_seq=F.min("seq"), lines=F.count("*")))
        .withColumn("shift", cumulative_lines - F.col("lines") + 1 - F.col("first_seq"))
    )


def _add_line_numbers(scan: DataFrame, splits: DataFrame) -> DataFrame:
    line_no = (F.col("seq") + F.col("shift")).alias("line_no")
    return scan.join(splits, ["file_name", "split"]).select(
        "file_name", line_no, "line_text"
    )


def _file_name_from_uri(uri: Column) -> Column:
    """Decode the last segment of a URI. Unlike form decoding, this preserves plus signs."""
    return F.url_decode(
        F.replace(F.substring_index(uri, "/", -1), F.lit("+"), F.lit("%2B"))
    )

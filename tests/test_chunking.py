"""Tests for splitting a dataset into files."""

import pytest

from ordergate.jobs import datasets
from ordergate.operators import chunking
from tests.support import (
    ORDERS_SCHEMA,
    as_lines,
    csv,
    create_df,
    read_folder,
    collect_sorted_tuples,
)


def orders(spark, row_count):
    rows = [
        (3 * user_id, user_id, 2, None, 7.0, 1)
        for user_id in reversed(range(row_count))
    ]
    return create_df(spark, rows, ORDERS_SCHEMA)


def make_users_csv(user_ids):
    return csv(*(f"{user_id},2,,7.0,1" for user_id in user_ids))


@pytest.mark.parametrize("size", [25, 20, 1, 0])
def test_chunks_contain_all_input_rows_in_order(spark, tmp_path, size):
    datasets.write_chunks(orders(spark, size), "row_no", str(tmp_path))
    assert read_folder(tmp_path) == {
        f"chunk_{chunk_no:04d}.csv": make_users_csv(range(start, min(start + 10, size)))
        for chunk_no, start in enumerate(range(0, size, 10), start=1)
    }


def test_chunk_numbers_are_not_truncated(spark):
    chunks_df = chunking.into_chunks(spark.range(10_001), "id", size=1)
    file_names = collect_sorted_tuples(
        chunks_df.where("id IN (9998, 10000)"), "file_name"
    )
    assert file_names == [("chunk_10001.csv",), ("chunk_9999.csv",)]


@pytest.mark.parametrize("size", [5_000, 30, 7, 1])
def test_write_n_files_repeats_rows_when_input_is_short(spark, tmp_path, size):
    datasets.write_n_files(
        orders(spark, size), "row_no", str(tmp_path), files=3, stem="shop"
    )
    assert read_folder(tmp_path) == {
        f"shop_part{file_index + 1}.csv": make_users_csv(
            (10 * file_index + offset) % size for offset in range(10)
        )
        for file_index in range(3)
    }


def test_empty_input_produces_no_files(spark):
    assert chunking.split_into_files(orders(spark, 0), "row_no", 3, "shop").count() == 0


def test_rejects_zero_chunk_size(spark):
    with pytest.raises(ValueError, match="at least one row"):
        chunking.into_chunks(orders(spark, 1), "row_no", size=0)


def test_text_columns_are_quoted(spark, tmp_path):
    df = create_df(spark, [(1, 'a,"b"', 2)], "id bigint, note string, size int")
    datasets.write_chunks(df, "id", str(tmp_path))
    assert read_folder(tmp_path) == {"chunk_0001.csv": 'note,size\n"a,""b""",2\n'}


def test_split_csv_preserves_raw_rows(spark, tmp_path):
    source = as_lines(spark, {"any.csv": 'a,b\n07,"x"\n\nNA\n1e1,\n'})
    assert datasets.split_csv(source, str(tmp_path), size=2) == 2
    assert list(read_folder(tmp_path).values()) == ['a,b\n07,"x"\nNA\n', "a,b\n1e1,\n"]

"""Tests that injected errors have the expected type, are uniformly sampled and reproducible."""

import csv
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ordergate.jobs import datasets
from ordergate.layouts import PRODUCT, USER
from ordergate.operators import cell_noise, file_errors
from ordergate.plans import datasets as queries
from ordergate.sources.tables import read_table
from tests.support import (
    LINES_SCHEMA,
    ORDERS_SCHEMA,
    assert_near_expectation,
    create_df,
    read_folder,
    collect_sorted_tuples,
)

ORDER = dict(zip(USER.data_columns, (2**62, 2, 14, 7.5, 1), strict=True))
VALID_LINE = dict(zip(PRODUCT.data_columns, (2, 14, 7.0, 3, 4, 24, 1), strict=True))
VALID_LINE_STRINGS = {name: str(value) for name, value in VALID_LINE.items()}
UPPER_BOUNDS = {field.name: field.bounds[1] for field in PRODUCT.features}
CORRUPTION_CHECKS = {
    "null": lambda column, text: text is None,
    "range": lambda column, text: 10 <= int(text) - UPPER_BOUNDS[column] <= 50,
    "category": lambda column, text: (
        column in ("department_id", "aisle_id")
        and text in ("UNKNOWN", "N/A", "other", "X99")
    ),
    "type": lambda column, text: (
        column in ("order_dow", "order_hour_of_day", "add_to_cart_order")
        and text == "not_a_number"
    ),
    "outlier": lambda column, text: (
        column == "days_since_prior_order" and text in ("999", "-99", "10000")
    ),
}


def orders(spark, num_rows):
    return create_df(
        spark, [(2 * i, *ORDER.values()) for i in range(num_rows)], ORDERS_SCHEMA
    )


def make_five_row_files(spark, num_files):
    rows = [(i, f"f{i // 5}.csv", *VALID_LINE.values()) for i in range(5 * num_files)]
    return create_df(spark, rows, LINES_SCHEMA)


def test_cell_errors_are_uniformly_distributed(spark):
    errors = file_errors.list_cell_errors(make_five_row_files(spark, 1200)).collect()
    for error_type, is_allowed in CORRUPTION_CHECKS.items():
        errors_of_type = [row for row in errors if row.error_type == error_type]
        assert sorted(row.line_id // 5 for row in errors_of_type) == list(range(1200))
        assert all(is_allowed(row.column_name, row.new_value) for row in errors_of_type)
        assert all(
            row.old_value == VALID_LINE[row.column_name] for row in errors_of_type
        )
        assert_near_expectation(
            sum(row.line_id % 5 == 0 for row in errors_of_type), [1 / 5] * 1200
        )
        columns = file_errors.CELL_ERRORS[error_type].columns
        corrupted_columns = [row.column_name for row in errors_of_type]
        for column in columns:
            assert_near_expectation(
                corrupted_columns.count(column), [1 / len(columns)] * 1200
            )


def test_every_cell_error_type_is_injected_into_each_edge_case_file(spark, awkward_dir):
    file_by_line_id = dict(
        collect_sorted_tuples(
            read_table(spark, awkward_dir, "product_lines"), "line_id", "file_name"
        )
    )
    errors = queries.inject_cell_errors(spark, awkward_dir).collect()
    assert Counter(row.file_name for row in errors) == dict.fromkeys(
        file_by_line_id.values(), 5
    )
    assert all(file_by_line_id[row.line_id] == row.file_name for row in errors)


@pytest.mark.parametrize("kind", CORRUPTION_CHECKS)
def test_inject_error_changes_exactly_the_listed_cells(spark, kind):
    lines_df = make_five_row_files(spark, 20)
    changed_cells = [
        (row.line_id, name, row[name])
        for row in file_errors.inject_error(lines_df.repartition(3), kind).collect()
        for name in PRODUCT.feature_names
        if row[name] != VALID_LINE_STRINGS[name]
    ]
    expected_df = file_errors.list_cell_errors(lines_df).where(f"error_type = '{kind}'")
    assert sorted(changed_cells) == collect_sorted_tuples(
        expected_df, "line_id", "column_name", "new_value"
    )


def test_inject_error_rejects_unknown_error_type(spark):
    with pytest.raises(ValueError, match="Unknown error type 'typo'.*outlier"):
        file_errors.inject_error(make_five_row_files(spark, 1), "typo")


def test_injected_error_matches_file_name_suffix(spark, tmp_path):
    result = datasets.write_files_with_errors(
        make_five_row_files(spark, 700), str(tmp_path)
    )
    error_counts, column_counts = Counter(), set()
    for name, text in read_folder(tmp_path).items():
        error_type = name.removesuffix(".csv").partition("_err_")[2]
        rows = list(csv.DictReader(text.splitlines()))
        changed_cells = [
            cell
            for row in rows
            for cell in row.items()
            if cell not in VALID_LINE_STRINGS.items()
        ]
        error_counts[error_type] += 1
        if error_type in CORRUPTION_CHECKS:
            ((column, value),) = changed_cells
            assert CORRUPTION_CHECKS[error_type](column, value or None)
        elif error_type == "schema":
            column_counts.add(len(rows[0]))
            assert changed_cells == (
                [("unexpected_field", "garbage")] * 5 if len(rows[0]) == 8 else []
            )
        else:
            assert rows == [VALID_LINE_STRINGS] * (
                6 if error_type == "duplicate" else 5
            )
    assert (result.files, result.damaged_files, column_counts) == (
        700,
        700 - error_counts[""],
        {6, 8},
    )
    for error_type in file_errors.ERROR_TYPES:
        assert_near_expectation(error_counts[error_type], [0.3 / 7] * 700)


def test_edge_case_files_differ_from_source_only_by_injected_error(spark, awkward_dir):
    def normalize_cells(row):
        return [
            None if row[name] == "NaN" else row[name] for name in PRODUCT.data_columns
        ]

    string_casts = {name: F.col(name).cast("string") for name in PRODUCT.feature_names}
    lines_df = read_table(spark, awkward_dir, "product_lines").withColumns(string_casts)
    source_cells = {row.line_id: normalize_cells(row) for row in lines_df.collect()}
    corrupted_rows = queries.corrupt_chunk_folder(spark, awkward_dir).collect()
    assert sorted(row.line_id for row in corrupted_rows if not row.is_copy) == sorted(
        source_cells
    )
    change_counts = Counter()
    for row in corrupted_rows:
        num_changed = sum(
            new != old
            for new, old in zip(normalize_cells(row), source_cells[row.line_id])
        )
        change_counts[row.file_name, row.error_type] += num_changed + row.is_copy
    for (_, error_type), count in change_counts.items():
        assert error_type == "schema" or count <= (0 if error_type is None else 1)


def test_column_switches_to_categorical_errors_after_first_type_error(spark):
    corrupted = cell_noise.corrupt(orders(spark, 4000), "row_no", 0.4)
    original_rows = corrupted.rows.where("copy_no = 0").orderBy("row_no").collect()
    for name, value in ORDER.items():
        cells = [row[name] for row in original_rows]
        type_error_index = cells.index("WRONG_TYPE")
        assert set(cells[:type_error_index]) <= {None, str(value), str(value * 9999)}
        assert set(cells[type_error_index + 1 :]) == {
            None,
            str(value),
            "INVALID_CATEGORY",
        }
        assert_near_expectation(cells.count(None), [0.1] * 4000)
        assert_near_expectation(
            cells.count("INVALID_CATEGORY"), [0.1] * (3999 - type_error_index)
        )


def test_full_error_rate_adds_duplicates_and_one_malformed_user_id(spark):
    orders_df = orders(spark, 40)
    rows = collect_sorted_tuples(cell_noise.corrupt(orders_df, "row_no", 1.0).rows)
    assert len(rows) == 60
    assert [row[2] for row in rows].count("invalid_user@id") == 1
    assert rows == collect_sorted_tuples(
        cell_noise.corrupt(orders_df.repartition(5), "row_no", 1.0).rows
    )
    assert rows != collect_sorted_tuples(
        cell_noise.corrupt(orders_df, "row_no", 1.0, seed=1).rows
    )


def test_dropped_column_is_not_written(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cell_noise, "DROP_CHANCE", 1.0)
    _, dropped_column = datasets.write_corrupted_dataset(
        orders(spark, 3), "row_no", tmp_path / "copy.csv", 0.0
    )
    text = read_folder(tmp_path)["copy.csv"]
    expected_row = {
        name: str(value) for name, value in ORDER.items() if name != dropped_column
    }
    assert len(expected_row) == 4
    assert list(csv.DictReader(text.splitlines())) == [expected_row] * 3


@pytest.mark.parametrize(
    "coalesced", ["false", "true"], ids=["by many tasks", "by few"]
)
def test_corrupted_dataset_preserves_row_order_and_appends_duplicates(
    spark, tmp_path, settings, coalesced
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", coalesced)
    orders_df = orders(spark, 200).repartition(5)
    corrupted_df, _ = datasets.write_corrupted_dataset(
        orders_df, "row_no", tmp_path / "copy.csv", 1.0
    )
    files = read_folder(tmp_path)
    written_lines = files["copy.csv"].splitlines()[1:]
    sorted_rows = collect_sorted_tuples(corrupted_df, "copy_no", "row_no", *ORDER)
    expected_lines = [",".join(cell or "" for cell in row[2:]) for row in sorted_rows]
    assert list(files) == ["copy.csv"]
    assert written_lines[:200] == expected_lines[:200]
    assert sorted(written_lines[200:]) == sorted(expected_lines[200:])


def test_corrupting_edge_case_orders_preserves_rows_and_missing_values(
    spark, awkward_dir
):
    source_df = read_table(spark, awkward_dir, "user_orders")
    corrupted_df = queries.corrupt_dataset(spark, awkward_dir)
    assert collect_sorted_tuples(
        corrupted_df.where("copy_no = 0"), "row_no"
    ) == collect_sorted_tuples(source_df, "row_no")
    assert corrupted_df.where("copy_no > 0").count() in (
        0,
        round(0.2 * source_df.count()),
    )
    missing_df = source_df.where("days_since_prior IS NULL OR isnan(days_since_prior)")
    assert set(
        collect_sorted_tuples(
            corrupted_df.join(missing_df, "row_no", "semi"), "days_since_prior"
        )
    ) == {(None,)}


def test_duplicate_sampling_is_uniform_with_exact_sample_sizes(spark, shop_dir):
    result_df = queries.inject_duplicate_rows(spark, shop_dir)
    source_df = read_table(spark, shop_dir, "product_lines")
    assert result_df.drop("copy_no").subtract(source_df).isEmpty()
    copies_by_file = defaultdict(dict)
    for name, line_id, copy_no in collect_sorted_tuples(
        result_df, "file_name", "line_id", "copy_no"
    ):
        assert copy_no == copies_by_file[name].get(line_id, -1) + 1
        copies_by_file[name][line_id] = copy_no
    assert sum(map(len, copies_by_file.values())) == source_df.count()

    num_unsampled = 0
    first_half_draws = 0
    unsampled_probs = []
    first_half_probs = []
    for copy_counts in (list(lines.values()) for lines in copies_by_file.values()):
        num_rows = len(copy_counts)
        num_draws = sum(copy_counts)
        assert num_draws == round(0.2 * num_rows)
        num_unsampled = num_unsampled + copy_counts.count(0)
        first_half_draws = first_half_draws + sum(copy_counts[: num_rows // 2])
        unsampled_probs += [(1 - 1 / num_rows) ** num_draws] * num_rows
        first_half_probs += [num_rows // 2 / num_rows] * num_draws
    assert_near_expectation(num_unsampled, unsampled_probs)
    assert_near_expectation(first_half_draws, first_half_probs)

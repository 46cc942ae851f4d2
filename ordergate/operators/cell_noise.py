"""Inject cell-level errors into a dataset and append sampled duplicate rows."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructField

from ordergate.functions.draws import DEFAULT_SEED, random_int_below, draw, bernoulli
from ordergate.functions.logic import named, coalesce_zero
from ordergate.functions.numbers import without_nan
from ordergate.layouts import USER_ID, require_columns
from ordergate.operators.frames import repeat_rows
from ordergate.operators.ordering import RankedRows, number_rows, rank_rows
from ordergate.session import freeze

# Injected values, the probability of dropping a column, and the minimum fraction of duplicates.
OUT_OF_RANGE_FACTOR = 9999
WRONG_TYPE = "WRONG_TYPE"
INVALID_CATEGORY = "INVALID_CATEGORY"
INVALID_USER_ID = "invalid_user@id"
DROP_CHANCE = 0.05
MIN_DUPLICATE_FRACTION = 0.1

_FAULTS = _NULL, _RANGE, _CATEGORY, _TYPE = range(4)
_RANK = "rank_in_file"


class CorruptedData(NamedTuple):
    """`rows` has the order column, `copy_no` and the cells as strings; a dropped column is null.

    Its partitions hold the original rows in order, followed by the duplicates.
    """

    rows: DataFrame
    dropped_column: str | None


def corrupt(
    df: DataFrame, order: str, probability: float, seed: int = DEFAULT_SEED
) -> CorruptedData:
    """Corrupt `df` as a single file, ordered by the unique bigint column `order`.

    One column may be dropped. `probability` applies independently to corrupting each cell,
    appending duplicate rows, and replacing one `user_id` with a malformed value.
    """
    require_columns(df, [order])
    columns = [name for name in df.columns if name != order]
    rng = random.Random(f"{seed}/file")
    dropped_column = rng.choice(columns) if rng.random() < DROP_CHANCE else None
    add_duplicates = rng.random() < probability
    corrupt_user_id = rng.random() < probability

    # Faults are derived from the row key, so a duplicate is corrupted exactly like its original.
    ranked = rank_rows(df, [order], into=_RANK)
    rows = ranked.rows.withColumn("copy_no", F.lit(0))
    if add_duplicates:
        rows = rows.unionByName(
            freeze(
                _sample_with_replacement(ranked, _duplicate_fraction(probability), seed)
            )
        )
    faults = {name: _fault(name, order, probability, seed) for name in columns}
    faults_df = rows.withColumns(
        {f"{name}_fault": fault for name, fault in faults.items()}
    )
    cells = {
        name: _corrupt_cell(
            df.schema[name],
            F.lit(True) if first_error is None else F.col(order) <= first_error,
        )
        for name, first_error in _first_type_error_rows(df, order, faults).items()
    }
    if corrupt_user_id and USER_ID.name in cells:
        random_key = draw(seed, "format", order, "copy_no")
        (min_key,) = rows.select(F.min(random_key)).first()
        cells[USER_ID.name] = F.when(random_key == min_key, INVALID_USER_ID).otherwise(
            cells[USER_ID.name]
        )
    if dropped_column:
        cells[dropped_column] = F.lit(None).cast("string")
    nan_free_df = faults_df.withColumns({name: without_nan(name) for name in columns})
    return CorruptedData(
        nan_free_df.select(order, "copy_no", *named(**cells)), dropped_column
    )


def _sample_with_replacement(ranked: RankedRows, share: float, seed: int) -> DataFrame:
    """Sample a fraction `share` of the rows with replacement; `copy_no` numbers each row's copies."""
    samples = ranked.rows.sparkSession.range(round(ranked.total * share))
    sampled_rank = (
        random_int_below(draw(seed, "sample", "id"), max(ranked.total, 1)) + 1
    )
    copy_counts = samples.groupBy(sampled_rank.alias(_RANK)).agg(
        F.count("*").alias("copy_no")
    )
    return ranked.rows.join(copy_counts, _RANK).withColumn(
        "copy_no", F.explode(F.sequence(F.lit(1), F.col("copy_no").cast("int")))
    )


def _duplicate_fraction(probability: float) -> float:
    if not 0 <= probability <= 1:
        raise ValueError(f"A probability must lie in 0..1, not {probability}")
    return max(probability / 2, MIN_DUPLICATE_FRACTION)


def _first_type_error_rows(
    df: DataFrame, order: str, faults: Mapping[str, Column]
) -> dict[str, int | None]:
    """Return the `order` value of each column's first type error, after which it counts as text.

    Text columns get different faults. The cutoff depends only on the random draws, so each cell
    can then be corrupted independently.
    """
    first_errors = {
        name: F.min(F.when(fault == _TYPE, F.col(order)))
        for name, fault in faults.items()
    }
    return df.agg(*named(**first_errors)).first().asDict()


def _fault(name: str, order: str, probability: float, seed: int) -> Column:
    is_sampled = bernoulli(draw(seed, f"hit/{name}", order), probability)
    fault_type = random_int_below(draw(seed, f"fault/{name}", order), len(_FAULTS))
    return F.when(is_sampled & without_nan(name).isNotNull(), fault_type)


def _corrupt_cell(field: StructField, is_still_numeric: Column) -> Column:
    value = F.col(field.name)
    fault = F.col(f"{field.name}_fault")
    cell = F.when(fault == _NULL, None)
    if not isinstance(field.dataType, NumericType):
        return cell.when(fault == _CATEGORY, INVALID_CATEGORY).otherwise(
            value.cast("string")
        )
    widened = (
        value.cast("decimal(20,0)")
        if isinstance(field.dataType, IntegralType)
        else value
    )
    return (
        cell.when(
            (fault == _RANGE) & is_still_numeric,
            (widened * OUT_OF_RANGE_FACTOR).cast("string"),
        )
        .when((fault == _TYPE) & is_still_numeric, WRONG_TYPE)
        .when((fault == _CATEGORY) & ~is_still_numeric, INVALID_CATEGORY)
        .otherwise(value.cast("string"))
    )


def append_sampled_duplicates(
    rows: DataFrame,
    order: str,
    probability: float,
    groups: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Append duplicates to each group by sampling its rows with replacement.

    The sample fraction is half the probability, but at least MIN_DUPLICATE_FRACTION. `copy_no` is
    0 for the original rows and numbers each row's duplicates from 1.
    """
    fraction = _duplicate_fraction(probability)
    group_size = F.col("count")
    samples = repeat_rows(
        rows.groupBy(*groups).count(), groups, F.rint(group_size * fraction), "draw_no"
    )
    position = (
        random_int_below(draw(seed, "sample", *groups, "draw_no"), group_size) + 1
    )
    copy_counts = samples.groupBy(*groups, position.alias("position")).agg(
        F.count("*").alias("copies")
    )
    return (
        number_rows(rows, order, groups)
        .join(copy_counts, [*groups, "position"], "left")
        .withColumn(
            "copy_no",
            F.explode(F.sequence(F.lit(0), coalesce_zero("copies").cast("int"))),
        )
        .drop("position", "copies")
    )

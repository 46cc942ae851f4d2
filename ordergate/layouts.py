"""User- and product-level column layouts for order data, with the bounds every job validates."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordergate.functions.logic import all_of

LABEL = "reordered"


@dataclass(frozen=True)
class Field:
    """A numeric column. `bounds` are inclusive; identifiers have no bounds."""

    name: str
    sql_type: str
    bounds: tuple[int, int] | None
    example: float

    @property
    def whole(self) -> bool:
        return self.sql_type != "double"

    def within(self, value: Column) -> Column:
        """Check the value against the bounds, if any. The check is null for null, false for NaN."""
        return F.lit(True) if self.bounds is None else value.between(*self.bounds)


@dataclass(frozen=True)
class Layout:
    """A model's ordered features and the accompanying identifier columns.

    `row_id` is the unique bigint column that orders a labelled dataset.
    """

    name: str
    row_id: str
    features: tuple[Field, ...]
    identifiers: tuple[Field, ...] = ()

    @property
    def fields(self) -> tuple[Field, ...]:
        return self.identifiers + self.features

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def feature_names(self) -> list[str]:
        return [field.name for field in self.features]

    @property
    def feature_schema(self) -> str:
        return ", ".join(f"{field.name} {field.sql_type}" for field in self.features)

    @property
    def data_columns(self) -> list[str]:
        """The columns of a labelled dataset."""
        return [*self.required, LABEL]

    def in_bounds(self) -> Column:
        """Return a predicate that is true only if every typed feature is non-null and in bounds."""
        return all_of(field.within(F.col(field.name)) for field in self.features)


USER_ID = Field("user_id", "bigint", None, example=1)
ORDER_DOW = Field("order_dow", "int", (0, 6), example=2)
ORDER_HOUR = Field("order_hour_of_day", "int", (0, 23), example=14)

USER = Layout(
    "user",
    row_id="row_no",
    identifiers=(USER_ID,),
    features=(
        ORDER_DOW,
        ORDER_HOUR,
        Field("days_since_prior", "double", (0, 30), example=7.0),
    ),
)

PRODUCT = Layout(
    "product",
    row_id="line_id",
    features=(
        ORDER_DOW,
        ORDER_HOUR,
        Field("days_since_prior_order", "double", (0, 30), example=7.0),
        Field("add_to_cart_order", "int", (1, 100), example=3),
        Field("department_id", "int", (1, 21), example=4),
        Field("aisle_id", "int", (1, 134), example=24),
    ),
)

LAYOUTS = {layout.name: layout for layout in (USER, PRODUCT)}


def require_columns(df: DataFrame, required_cols: Iterable[str]) -> None:
    """Fail fast with a ValueError listing any required columns missing from `df`."""
    present_cols = set(df.columns)
    missing_cols = [name for name in required_cols if name not in present_cols]
    if missing_cols:
        raise ValueError(f"Missing columns: {', '.join(missing_cols)}")

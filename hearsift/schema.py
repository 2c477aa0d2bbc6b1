"""Declarative table definitions: columns, defaults and constraints."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType


@dataclass(frozen=True)
class Field:
    """A column definition.

    `default` is a SQL expression. `bounds` are inclusive and apply after rounding to the column's
    scale. `references` declares a foreign key to the same-named column of the given table.
    """

    name: str
    data_type: DataType
    required: bool = False
    default: str | None = None
    max_length: int | None = None
    allowed: tuple[str, ...] | None = None
    bounds: tuple[int, int] | None = None
    references: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition.

    The warehouse assigns ids to new rows in `id_column` and sorts each file by `order`.
    """

    name: str
    fields: tuple[Field, ...]
    id_column: str | None = None
    unique: tuple[str, ...] = ()
    order: tuple[str, ...] = ()

    @classmethod
    def shaped_like(cls, name: str, df: DataFrame) -> "Table":
        """Create a table definition from the schema of `df`, with no constraints."""
        return cls(
            name, tuple(Field(field.name, field.dataType) for field in df.schema)
        )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def keys(self) -> list[tuple[str, ...]]:
        """The table's unique keys, each as a tuple of column names."""
        return [key for key in ((self.id_column,), self.unique) if any(key)]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    def in_ranges(self, df: DataFrame, partitions: int | None = None) -> DataFrame:
        """Range-partition `df` by the table's sort key, if any, so file ranges do not overlap."""
        partition_args = [partitions] if partitions else []
        has_sort_key = self.order and set(self.order) <= set(df.columns)
        return (
            df.repartitionByRange(*partition_args, *self.order) if has_sort_key else df
        )

    def conform(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select and cast this table's columns from `df`, followed by `extra_columns`.

        Defaults apply only to missing columns; existing nulls are preserved. Decimals are
        rounded to their column's scale, with ties away from zero.
        """
        input_columns = set(df.columns)

        def build_cast_expr(field: Field) -> str:
            source = (
                f"`{field.name}`"
                if field.name in input_columns
                else field.default or "NULL"
            )
            return (
                f"CAST({source} AS {field.data_type.simpleString()}) AS `{field.name}`"
            )

        return df.selectExpr(*map(build_cast_expr, self.fields), *extra_columns)

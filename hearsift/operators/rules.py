"""Validate table constraints with queries, since Parquet does not enforce them.

Violations are formatted as `column:rule`, where the rule is `not_null`, `domain`, `range`,
`length`, `reference` or `unique`. A null value by itself violates only `not_null`.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearsift.operators.joins import broadcast_if_small, exclude_matching_keys
from hearsift.schema import Field, Table

# The column holding a row's comma-separated violations. Empty for a valid row.
VIOLATIONS = "violations"


def _violation_conditions(field: Field) -> Iterator[tuple[str, str]]:
    """Yield each rule of a field with the SQL predicate that detects a violation."""
    if field.required:
        yield "not_null", f"{field.name} IS NULL"
    if field.allowed:
        yield "domain", f"{field.name} NOT IN ({', '.join(map(repr, field.allowed))})"
    if field.bounds:
        low, high = field.bounds
        yield "range", f"round({field.name}, {field.data_type.scale}) NOT BETWEEN {low} AND {high}"
    if field.max_length:
        yield "length", f"length({field.name}) > {field.max_length}"


def declared_rules(table: Table) -> Iterator[tuple[str, str]]:
    """Yield (column_name, rule) for every rule that `audit_table` checks."""
    for field in table.fields:
        yield from ((field.name, rule) for rule, _ in _violation_conditions(field))
        if field.references:
            yield field.name, "reference"
    yield from (("+".join(key), "unique") for key in table.keys)


def row_violations(table: Table, columns: Sequence[str]) -> Column:
    """Build an expression listing the row-level violations for the table's fields in `columns`."""
    return F.concat_ws(
        ",",
        *(
            F.expr(f"if({condition}, '{field.name}:{rule}', NULL)")
            for field in table.fields
            if field.name in columns
            for rule, condition in _violation_conditions(field)
        ),
    )


def with_violations(
    df: DataFrame, table: Table, parent_dfs: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Validate `df` against the rules of `table` and add the `VIOLATIONS` column.

    Foreign keys are checked against the tables in `parent_dfs`, whose IDs must be unique.
    """
    validated_df = df.withColumn(VIOLATIONS, row_violations(table, df.columns))
    for field in table.fields:
        if parent_dfs and field.references in parent_dfs:
            parent_keys = parent_dfs[field.references].select(
                field.name, F.lit(True).alias("_known")
            )
            reference_violation = F.when(F.isnull("_known"), f"{field.name}:reference")
            all_violations = F.concat_ws(
                ",", F.nullif(VIOLATIONS, F.lit("")), reference_violation
            )
            # Null foreign keys would all be shuffled to one task, so those rows bypass the join.
            validated_df = (
                validated_df.where(F.isnotnull(field.name))
                .join(parent_keys, field.name, "left")
                .select(*df.columns, all_violations.alias(VIOLATIONS))
                .union(validated_df.where(F.isnull(field.name)))
            )
    return validated_df


def filter_valid(validated_df: DataFrame) -> DataFrame:
    """Return the rows without violations, dropping the `VIOLATIONS` column."""
    return validated_df.where(f"{VIOLATIONS} = ''").drop(VIOLATIONS)


def filter_invalid(validated_df: DataFrame) -> DataFrame:
    """Return the rows with at least one violation."""
    return validated_df.where(f"{VIOLATIONS} != ''")


def explode_violations(validated_df: DataFrame, id_col: str) -> DataFrame:
    """Return one (`id_col`, column_name, rule) row per violation."""
    return (
        filter_invalid(validated_df)
        .select(id_col, F.explode(F.split(VIOLATIONS, ",")).alias("violation"))
        .select(
            id_col,
            F.substring_index("violation", ":", 1).alias("column_name"),
            F.substring_index("violation", ":", -1).alias("rule"),
        )
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return duplicate key values with their row_count and `extra_aggs`. Nulls compare as equal."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("row_count"), *extra_aggs)
        .where("row_count > 1")
    )


def audit_table(table: Table, dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Return all violations in a stored table as (table_name, row_id, column_name, rule).

    `dfs_by_name` must contain the table and every table it references. A duplicate key is reported
    once, under the smallest ID among its rows.
    """
    df = dfs_by_name[table.name]
    id_col = table.id_column
    violation_dfs = [explode_violations(with_violations(df, table), id_col)]
    for field in table.fields:
        if field.references:
            # Deduplicate the foreign keys so that each value is looked up only once.
            foreign_keys = df.select(field.name).dropna().distinct()
            missing_keys = exclude_matching_keys(
                foreign_keys, dfs_by_name[field.references], [field.name]
            )
            orphaned_df = df.join(
                broadcast_if_small(missing_keys), field.name, "left_semi"
            )
            violation_dfs.append(
                orphaned_df.select(id_col, F.lit(field.name), F.lit("reference"))
            )
    for key in table.keys:
        duplicate_keys = find_duplicate_keys(df, key, F.min(id_col).alias("row_id"))
        violation_dfs.append(
            duplicate_keys.select("row_id", F.lit("+".join(key)), F.lit("unique"))
        )
    return (
        reduce(DataFrame.union, violation_dfs)
        .select(F.lit(table.name), "*")
        .toDF("table_name", "row_id", "column_name", "rule")
    )

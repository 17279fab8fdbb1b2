"""Column name cleanup, NaN handling and deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, nanvl, transform
from pyspark.sql.types import ArrayType, DataType, DoubleType, FloatType, StructType

from tallyhouse.functions.columns import as_column, quoted
from tallyhouse.operators.joins import join_facts
from tallyhouse.operators.ordering import count_preceding_rows

_FLOATING = (DoubleType, FloatType)


def clean_column_names(df: DataFrame, prefix: str = "") -> DataFrame:
    """Strip surrounding whitespace and an export's ``prefix`` from every column name."""
    return df.toDF(*[name.strip().removeprefix(prefix) for name in df.columns])


def _replace_nan_with_null(value: Column, data_type: DataType) -> Column:
    """Recursively replace NaN with null in floats, arrays and structs; leave other types as is."""
    if isinstance(data_type, _FLOATING):
        return nanvl(value, lit(None).cast(data_type))
    if isinstance(data_type, ArrayType):
        return transform(
            value,
            lambda element: _replace_nan_with_null(element, data_type.elementType),
        )
    if isinstance(data_type, StructType):
        cleaned = value
        for field in data_type:
            cleaned_field = _replace_nan_with_null(value[field.name], field.dataType)
            cleaned = cleaned.withField(quoted(field.name), cleaned_field)
        return cleaned
    return value


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since Spark sorts NaN above every number and propagates it in sums."""
    if not any(isinstance(field.dataType, _FLOATING) for field in df.schema):
        return df
    return df.selectExpr(
        *[
            (
                f"nanvl({quoted(name)}, CAST(NULL AS {dtype})) AS {quoted(name)}"
                if dtype in ("double", "float")
                else quoted(name)
            )
            for name, dtype in df.dtypes
        ]
    )


def nested_nans_to_nulls(df: DataFrame) -> DataFrame:
    """Like :func:`nans_to_nulls`, but also inside arrays and structs."""
    nested_fields = [
        field
        for field in df.schema
        if isinstance(field.dataType, (ArrayType, StructType))
    ]
    return nans_to_nulls(df).withColumns(
        {
            field.name: _replace_nan_with_null(as_column(field.name), field.dataType)
            for field in nested_fields
        }
    )


def deduplicate_with_counts(df: DataFrame, count_column: str = "copies") -> DataFrame:
    """Return the distinct rows with their occurrence counts. Nulls compare as equal."""
    return df.groupBy(*map(quoted, df.columns)).agg(count("*").alias(count_column))


def keep_first(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``. Nulls compare as equal.

    Spark turns the rank filter into a per-group limit that also runs before the shuffle, so even a
    hot key shuffles only one row per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def suffix_duplicate_names(
    df: DataFrame, name_column: str, position_column: str
) -> DataFrame:
    """Disambiguate duplicate names as ``a``, ``a_1``, ``a_2``, ordered by ``position_column``.

    Only names and line positions are ranked, and only the suffixes are joined back. Both steps
    read ``df``, so it should be materialized.
    """
    ranked = count_preceding_rows(
        df.select(position_column, name_column),
        [name_column],
        position_column,
        "_earlier",
    )
    suffixes = ranked.filter("_earlier > 0").select(position_column, "_earlier")
    suffixed_name = concat(name_column, lit("_"), col("_earlier").cast("string"))
    return (
        df.join(suffixes, position_column, "left")
        .withColumn(name_column, coalesce(suffixed_name, name_column))
        .select(*map(quoted, df.columns))
    )


def find_duplicate_key_rows(
    df: DataFrame, key: str, count_column: str = "key_count"
) -> DataFrame:
    """Return every row with a duplicated non-null ``key``, along with the key's row count."""
    duplicate_keys = deduplicate_with_counts(df.select(key), count_column).filter(
        col(count_column) > 1
    )
    return join_facts(df, duplicate_keys, key).select(*df.columns, count_column)

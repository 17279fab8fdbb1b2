"""Read CSV exports by position, by header, or with type inference.

Fields are read as strings and cast with expressions, so an invalid value never affects the other
fields in its row.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tallyhouse.functions.columns import quoted, quote_sql_string
from tallyhouse.functions.dates import ISO_DATE_PATTERN
from tallyhouse.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from tallyhouse.operators.cleaning import clean_column_names, nans_to_nulls
from tallyhouse.operators.reshape import constant_rows, summarize_columns
from tallyhouse.sources.csv_dialect import DEFAULT_DIALECT, Dialect

# Check the format first: Spark's date casts also accept a bare year or trailing characters.
_TIME_PATTERN = r"(?:[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)?"
_TIMESTAMP_PATTERN = quote_sql_string(rf"\A{ISO_DATE_PATTERN}{_TIME_PATTERN}\z")

# A Unicode noncharacter that shouldn't occur in text. With it as the null marker, only unquoted
# empty fields are null, and "" stays an empty string.
_NULL_SENTINEL = chr(0xFFFF)

_INTEGER_PATTERN = quote_sql_string(rf"\A{INTEGER_PATTERN}\z")
_DECIMAL_PATTERN = quote_sql_string(rf"\A{DECIMAL_PATTERN}\z")


class _InferredType(NamedTuple):
    name: str
    stored_as: str


# Candidate types, from narrowest to widest. A column takes the widest type among its values.
_INFERRED_TYPES = (
    _InferredType("integer", "bigint"),
    _InferredType("integer", "string"),
    _InferredType("decimal", "double"),
    _InferredType("text", "string"),
)


def _try_cast_sql(field: StructField) -> str:
    """Build SQL that casts a string column to the field's type, returning null on failure."""
    column_sql = quoted(field.name)
    data_type = field.dataType.simpleString()
    if data_type in ("date", "timestamp_ntz"):
        return f"try_cast(IF({column_sql} RLIKE {_TIMESTAMP_PATTERN}, {column_sql}, NULL) AS {data_type})"
    if data_type.startswith(("array", "map", "struct")):
        return f"from_json({column_sql}, {quote_sql_string(data_type)})"
    if data_type == "binary":
        return f"unhex({column_sql})"
    return f"try_cast({column_sql} AS {data_type})"


def read_positional_csv(
    spark: SparkSession, path: str, schema: str, dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Read headerless CSV, matching columns to ``schema`` by position.

    Empty and unparsable values become null. An added ``malformed`` column flags rows with an
    unparsable value or the wrong number of fields. Arrays use the format ``['a', 'b']``.
    """
    fields = StructType.fromDDL(schema).fields
    raw_schema = ", ".join(f"{quoted(field.name)} string" for field in fields)
    read_options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_ragged"}
    raw_df = dialect.read(spark, path, f"{raw_schema}, _ragged string", **read_options)
    cast_exprs = [f"{_try_cast_sql(field)} AS {quoted(field.name)}" for field in fields]
    # A row contains an unparsable value if casting reduces its non-null count.
    non_null_count_sql = " + ".join(
        f"int({quoted(field.name)} IS NOT NULL)" for field in fields
    )
    return nans_to_nulls(
        raw_df.selectExpr(*cast_exprs, f"{non_null_count_sql} AS _filled", "_ragged")
        .selectExpr(
            "*", f"{non_null_count_sql} < _filled OR _ragged IS NOT NULL AS malformed"
        )
        .drop("_filled", "_ragged")
    )


def read_csv_as_strings(
    spark: SparkSession,
    path: str,
    dialect: Dialect = DEFAULT_DIALECT,
    *,
    prefix: str = "",
) -> DataFrame:
    """Read CSV with a header as strings, stripping padding and ``prefix`` from column names.

    Fails if a file's header differs from the first file's, or a row has the wrong number of fields.
    """
    raw_df = dialect.read(
        spark, path, enforceSchema=False, mode="FAILFAST", nullValue=_NULL_SENTINEL
    )
    return clean_column_names(raw_df, prefix)


def read_exported_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Read CSV written by :meth:`Dialect.write` and cast it back to ``schema``."""
    raw_df = dialect.read(spark, path, mode="FAILFAST", nullValue=_NULL_SENTINEL).toDF(
        *schema.names
    )
    return raw_df.selectExpr(
        *(f"{_try_cast_sql(field)} AS {quoted(field.name)}" for field in schema)
    )


def cast_strict(
    raw_df: DataFrame, schema: str, error_prefix_sql: str = "''"
) -> DataFrame:
    """Select the columns of ``schema`` by name and cast them; an unparsable value fails the job.

    ``error_prefix_sql`` is a SQL expression prepended to the error, such as the source file name.
    """

    def build_cast_sql(field: StructField) -> str:
        column_sql = quoted(field.name)
        message_sql = quote_sql_string(
            f"{field.name} is not a {field.dataType.simpleString()}: "
        )
        error_sql = (
            f"raise_error(concat({error_prefix_sql}, {message_sql}, {column_sql}))"
        )
        return f"coalesce({_try_cast_sql(field)}, IF({column_sql} != '', {error_sql}, NULL)) AS {column_sql}"

    return nans_to_nulls(
        raw_df.selectExpr(*map(build_cast_sql, StructType.fromDDL(schema)))
    )


def infer_types(raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Infer the type of each string column from all its non-empty values, in one pass.

    Returns the typed DataFrame and a report with one row per column. A column is ``integer`` if
    all values are integers, ``decimal`` if all are numeric, and ``text`` otherwise. Integers that
    overflow 64 bits are stored as strings to avoid precision loss.
    """

    def build_aggregations(_: str, column_sql: str) -> dict[str, str]:
        return {
            "widest": f"""max(
                CASE WHEN {column_sql} IS NULL OR {column_sql} = '' THEN NULL
                     WHEN {column_sql} RLIKE {_INTEGER_PATTERN} THEN IF(try_cast({column_sql} AS bigint) IS NULL, 1, 0)
                     WHEN {column_sql} RLIKE {_DECIMAL_PATTERN} THEN 2 ELSE 3 END)""",
            "row_count": "count(*)",
            "filled_count": f"count_if({column_sql} != '')",
        }

    column_stats = (
        summarize_columns(raw_df, raw_df.columns, build_aggregations)
        .fillna(len(_INFERRED_TYPES) - 1)
        .collect()
    )
    typed_df = raw_df.selectExpr(
        *[
            f"CAST(nullif({quoted(name)}, '') AS {_INFERRED_TYPES[type_index].stored_as}) AS {quoted(name)}"
            for name, type_index, *_ in column_stats
        ]
    )
    report_df = constant_rows(
        raw_df.sparkSession,
        column_name=[stats.column_name for stats in column_stats],
        inferred_type=[_INFERRED_TYPES[stats.widest].name for stats in column_stats],
        row_count=[stats.row_count for stats in column_stats],
        filled_count=[stats.filled_count for stats in column_stats],
    )
    return typed_df, report_df

"""Row-level inserts, updates and deletes, expressed as DataFrame transformations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, raise_error, struct, when
from pyspark.sql.types import IntegralType

from tallyhouse.operators.cleaning import keep_first
from tallyhouse.operators.joins import flag_orphans, join_facts
from tallyhouse.workspace import materialize

PUT, DELETE = "put", "delete"


def delete_where(table: DataFrame, condition: Column) -> DataFrame:
    """Remove the rows where ``condition`` is true. Rows where it is null are kept."""
    return table.filter(~condition.eqNullSafe(True))


def update_where(
    table: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Set columns where ``condition`` is true. All expressions use the pre-update values."""
    return table.withColumns(
        {
            name: when(condition, value.cast(table.schema[name].dataType)).otherwise(
                col(name)
            )
            for name, value in assignments.items()
        }
    )


def validate_inserts(
    table: DataFrame, new_rows: DataFrame, key: str, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ``new_rows`` with a rejection reason in ``refusal``, which is null for valid rows.

    The key must be non-null, absent from ``table`` and unique among the new rows. ``parents`` maps
    each foreign key column to the table that must contain its value in a column of the same name.
    """
    existing_keys = table.join(new_rows.select(key), key, "left_semi").select(key)
    duplicate_keys = new_rows.groupBy(key).count().filter("count > 1").select(key)
    flagged_rows = flag_orphans(new_rows, parents)
    for flag, keys in {
        "_taken": existing_keys.distinct(),
        "_repeated": duplicate_keys,
    }.items():
        flagged_keys = keys.withColumn(flag, lit(True))
        flagged_rows = join_facts(
            flagged_rows, flagged_keys, key, "left", sample_of=new_rows
        )
    rejection_reason = (
        when(col(key).isNull(), f"missing {key}")
        .when(col("_taken"), f"existing {key}")
        .when(col("_repeated"), f"repeated {key}")
    )
    for column in parents:
        rejection_reason = rejection_reason.when(
            col(f"unknown_{column}"), f"unknown {column}"
        )
    return flagged_rows.select(*new_rows.columns, rejection_reason.alias("refusal"))


def merge_changes(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Apply a change log to a table with a unique ``key``, recording each row's ``outcome``.

    A change has the table's columns, a ``sequence`` number and an ``operation``: ``put`` upserts
    the whole row and ``delete`` removes it. Only the highest sequence per key is applied. The
    outcome is ``kept``, ``inserted``, ``updated`` or ``deleted``; deleted rows are still returned
    so the caller can count them before filtering them out. The table is joined only with the log's
    materialized keys, so its rows aren't shuffled as long as those are small enough to broadcast.
    """
    value_columns = [column for column in table.columns if column != key]
    is_valid = col("operation").isin(PUT, DELETE) & col(key).isNotNull()
    operation = when(is_valid, col("operation")).otherwise(
        raise_error(
            lit(f"every change needs a {key} and the operation {PUT} or {DELETE}")
        )
    )
    change_log = changes.select(
        key,
        "sequence",
        operation.alias("operation"),
        struct(*value_columns).alias("_new"),
    )
    # Also order by content to break sequence ties deterministically.
    latest_changes = materialize(
        keep_first(change_log, [key], desc("sequence"), "operation", "_new"), "changes"
    )
    existing_rows = (
        table.join(
            materialize(latest_changes.drop("sequence", "_new"), "changed_keys"),
            key,
            "left",
        )
        .filter(~col("operation").eqNullSafe(PUT))
        .withColumn(
            "outcome", when(col("operation").isNull(), "kept").otherwise("deleted")
        )
    )
    upserted_rows = (
        latest_changes.filter(col("operation") == PUT)
        .join(table.select(key, lit("updated").alias("outcome")), key, "left")
        .select(key, "_new.*", coalesce("outcome", lit("inserted")).alias("outcome"))
    )
    return existing_rows.select(*table.columns, "outcome").unionByName(upserted_rows)


def widen_integers(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast integer columns to ``bigint``. Other types are rejected: the cast could change values."""
    for name in columns:
        data_type = table.schema[name].dataType
        if not isinstance(data_type, IntegralType):
            raise TypeError(
                f"{name} is {data_type.simpleString()}, not an integer column"
            )
    return table.withColumns({name: col(name).cast("bigint") for name in columns})

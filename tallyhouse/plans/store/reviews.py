"""Maintenance jobs for the stored reviews table.

Each job publishes the updated table as a single snapshot of plain Parquet, so any tool can read it
and the changes are committed atomically.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count_if, isnull, lit

from tallyhouse.operators import changes
from tallyhouse.plans.store.model import REVIEW_COUNTERS
from tallyhouse.sources.csv_dialect import DEFAULT_DIALECT, Dialect
from tallyhouse.sources.csv_files import cast_strict, read_csv_as_strings
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.workspace import materialize

log = logging.getLogger(__name__)

KEY = "review_id"


@dataclass(frozen=True)
class Delete:
    """Delete the reviews that match a condition."""

    where: Column


@dataclass(frozen=True)
class Insert:
    """Insert reviews, subject to primary and foreign key constraints."""

    rows: DataFrame


@dataclass(frozen=True)
class Update:
    """Update columns of the reviews that match a condition."""

    where: Column
    values: Mapping[str, Column]


Correction = Delete | Insert | Update


@dataclass(frozen=True)
class CorrectionResult:
    """The corrected table, and the rejected inserts with their rejection reasons."""

    reviews: DataFrame
    refused: DataFrame


@dataclass(frozen=True)
class MergeResult:
    """The merged table, and the counts of inserted, updated and deleted rows."""

    reviews: DataFrame
    inserted: int
    updated: int
    deleted: int


def store_reviews(table: VersionedTable, reviews: DataFrame) -> DataFrame:
    """Overwrite the table with ``reviews`` and return it. A null review id fails the load."""
    null_key_metrics = Observation()

    def check_no_null_keys() -> None:
        if null_key_count := null_key_metrics.get["rows"]:
            raise ValueError(f"{null_key_count} rows have no {KEY}")

    observed_df = reviews.observe(null_key_metrics, count_if(isnull(KEY)).alias("rows"))
    return table.publish(observed_df, before_commit=check_no_null_keys)


def load_reviews_csv(
    table: VersionedTable, path: str, dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Load CSV files with headers, such as an earlier export, using :func:`store_reviews`."""
    raw_df = read_csv_as_strings(table.spark, path, dialect)
    return store_reviews(table, cast_strict(raw_df, SCHEMAS["game_reviews"]))


def apply_corrections(
    table: VersionedTable, games: DataFrame, corrections: Sequence[Correction]
) -> CorrectionResult:
    """Apply corrections in order, rewriting the table once without shuffling its rows.

    An inserted row is rejected if its id is null or already exists, or if its game is unknown.
    """
    reviews = table.read()
    rejected_df = reviews.withColumn("refusal", lit("")).filter(lit(False))
    for correction in corrections:
        match correction:
            case Delete(condition):
                reviews = changes.delete_where(reviews, condition)
            case Update(condition, assignments):
                if {KEY, "game_id"} & set(assignments):
                    raise ValueError(
                        "to change a review's keys, delete it and insert it anew"
                    )
                reviews = changes.update_where(reviews, condition, assignments)
            case Insert(rows):
                inserts_df = rows.to(reviews.schema)
                validated_df = changes.validate_inserts(
                    reviews, inserts_df, KEY, {"game_id": games}
                )
                validated_df = materialize(validated_df, "inserts")
                reviews = reviews.unionByName(
                    validated_df.filter("refusal IS NULL").drop("refusal")
                )
                rejected_df = rejected_df.unionByName(
                    validated_df.filter("refusal IS NOT NULL")
                )
            case _:
                raise TypeError(f"not a correction: {correction!r}")
    if rejected_count := rejected_df.count():
        log.warning("refused %d inserted reviews", rejected_count)
    return CorrectionResult(table.publish(reviews), rejected_df)


def merge_batch(table: VersionedTable, batch: DataFrame) -> MergeResult:
    """Merge a batch of upserts and deletes into the table by review id; see ``merge_changes``."""
    merge_metrics = Observation()
    outcomes = ("inserted", "updated", "deleted")
    merged_df = changes.merge_changes(table.read(), batch, KEY).observe(
        merge_metrics,
        *[count_if(col("outcome") == name).alias(name) for name in outcomes],
    )
    published_df = table.publish(
        merged_df.filter("outcome != 'deleted'").drop("outcome")
    )
    result = MergeResult(published_df, *(merge_metrics.get[name] for name in outcomes))
    log.info(
        "%d inserted, %d updated, %d deleted",
        result.inserted,
        result.updated,
        result.deleted,
    )
    return result


def widen_counters(
    table: VersionedTable, columns: Sequence[str] = REVIEW_COUNTERS
) -> DataFrame:
    """Widen the counter columns to 64-bit integers, skipping the rewrite if no type changes."""
    current_df = table.read()
    widened_df = changes.widen_integers(current_df, columns)
    return (
        current_df
        if widened_df.dtypes == current_df.dtypes
        else table.publish(widened_df)
    )

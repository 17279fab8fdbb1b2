"""Join accident reports to the persons involved."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, inline

from tallyhouse.functions.dates import parse_timestamp
from tallyhouse.operators.cleaning import deduplicate_with_counts, nans_to_nulls
from tallyhouse.operators.joins import join_many_to_many
from tallyhouse.workspace import materialize

REPORT_SCHEMA = """
    id bigint, datetime string, category string, weather string, light string,
    road_conditions string, participants_count int, injured_count int"""
PERSON_SCHEMA = """
    id bigint, role string, gender string, health_status string,
    years_of_driving_experience double"""


@dataclass(frozen=True)
class Accidents:
    """Accident reports and the persons involved, with the accident ``id`` as the join key."""

    reports: DataFrame
    persons: DataFrame

    @classmethod
    def from_nested(cls, accidents: DataFrame) -> Accidents:
        """Split a nested table into reports and persons by exploding ``participants``."""
        persons = nans_to_nulls(accidents.select("id", inline("participants")))
        return cls(accidents.drop("participants"), persons)

    def merged(self) -> DataFrame:
        """Return distinct report-person pairs with their occurrence count in ``copies``.

        Reports without persons are kept, with null person columns. Both sides are deduplicated and
        counted before the join, since n duplicates on each side would produce n² rows. Skewed
        ids with many distinct persons are distributed across multiple tasks.
        """
        reports = deduplicate_with_counts(self.reports, "_reports")
        persons = materialize(deduplicate_with_counts(self.persons), "persons")
        return _multiply_duplicate_counts(
            join_many_to_many(reports, persons, ["id"], "left")
        )

    def prepared(self) -> DataFrame:
        """Return the study's base table, with one row per distinct report-person pair."""
        return with_accident_date(self.merged().drop("copies"))

    def combinations(self, columns: Sequence[str]) -> DataFrame:
        """Return the distinct combinations of ``id`` and ``columns`` in :meth:`prepared`.

        This is enough to count distinct accidents, so the other columns are pruned from the scan.
        """
        reports, persons = (
            _select_available_columns(df, columns)
            for df in (self.reports, self.persons)
        )
        return _join_persons(reports.distinct(), persons.distinct())

    def tally(self, columns: Sequence[str]) -> DataFrame:
        """Count the rows of :meth:`prepared` by ``columns``, returning the counts as ``copies``.

        Both sides are pre-aggregated on these columns to avoid join fan-out for ids with many
        distinct reports and persons.
        """
        reports, persons = (
            _select_available_columns(df.distinct(), columns)
            for df in (self.reports, self.persons)
        )
        joined = _join_persons(
            deduplicate_with_counts(reports, "_reports"),
            deduplicate_with_counts(persons),
        )
        return (
            _multiply_duplicate_counts(joined)
            .groupBy(*columns)
            .agg(F.sum("copies").alias("copies"))
        )


def _select_available_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select("id", *[name for name in columns if name in df.columns])


def _join_persons(reports: DataFrame, persons: DataFrame) -> DataFrame:
    # Use a sort-merge join: persons is the larger side, but the planner underestimates its size
    # when it is exploded from compressed arrays.
    return reports.join(persons.hint("merge"), "id", "left")


def _multiply_duplicate_counts(joined: DataFrame) -> DataFrame:
    """Set ``copies`` to the product of the report and person occurrence counts."""
    return joined.withColumn("copies", expr("_reports * coalesce(copies, 1)")).drop(
        "_reports"
    )


def with_accident_date(df: DataFrame) -> DataFrame:
    """Replace the ``datetime`` string with ``accident_date``, which is null if parsing fails."""
    accident_date = parse_timestamp("datetime").cast("date")
    return df.withColumn("datetime", accident_date).withColumnRenamed(
        "datetime", "accident_date"
    )

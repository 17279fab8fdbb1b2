"""Build profiling reports for the experiment, accident and startup studies from raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.operators.profiling import REVIEW, review
from tallyhouse.operators.reshape import union_all
from tallyhouse.plans.accidents.jobs import profile_merged
from tallyhouse.plans.accidents.preparation import Accidents
from tallyhouse.plans.experiments.jobs import EXPORT_SCHEMAS
from tallyhouse.plans.experiments.records import is_record_kind
from tallyhouse.plans.startups import cleaning
from tallyhouse.plans.startups.jobs import profile_export
from tallyhouse.sources.tables import load_tables
from tallyhouse.sources.versioned import publish_all
from tallyhouse.workspace import materialize


def review_study_inputs(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Write each study's profiling report under ``<output_dir>/<study>``, as its own job would.

    Returns the union of the three reports, with one row per input and column.
    """
    records, accidents, raw_startups = load_tables(
        spark, data_dir, "ab_records", "accidents", "startups"
    )
    experiment_exports = {
        kind: records.filter(is_record_kind(kind)).select(
            StructType.fromDDL(schema).names
        )
        for kind, schema in EXPORT_SCHEMAS.items()
    }

    def profile_accidents() -> DataFrame:
        return profile_merged(
            materialize(Accidents.from_nested(accidents).merged(), "merged")
        )

    def profile_startups() -> DataFrame:
        return profile_export(
            raw_startups,
            materialize(cleaning.clean(cleaning.parse_export(raw_startups)), "clean"),
        )

    report_builders = {
        f"ab_test_evaluation/{REVIEW}": lambda: review(experiment_exports),
        f"accident_study/{REVIEW}": profile_accidents,
        f"startup_funding_study/{REVIEW}": profile_startups,
    }
    return union_all(publish_all(spark, output_dir, report_builders).values())

"""Batch job that evaluates one experiment from the shop's CSV exports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import profiling
from tallyhouse.operators.reshape import union_labelled
from tallyhouse.plans.experiments import outcomes, split
from tallyhouse.plans.experiments.records import (
    DEFAULT_EXPERIMENT,
    NEW_USER,
    PARTICIPANT,
    PURCHASE,
    SESSION,
)
from tallyhouse.sources.csv_dialect import DEFAULT_DIALECT, Dialect
from tallyhouse.sources.csv_files import cast_strict, read_csv_as_strings
from tallyhouse.sources.versioned import publish_all
from tallyhouse.workspace import materialize, run_concurrently

# Each export is a file or directory named ``<kind>.csv`` whose header contains these columns.
EXPORT_SCHEMAS = {
    PARTICIPANT: "user_id string, ab_test string, test_group string",
    NEW_USER: "user_id string, first_date date, device string, region string",
    SESSION: "user_id string, session_start timestamp_ntz",
    PURCHASE: "user_id string, event_dt timestamp_ntz, revenue double",
}


def load_exports(
    spark: SparkSession, input_dir: str, dialect: Dialect = DEFAULT_DIALECT
) -> dict[str, DataFrame]:
    """Parse and materialize each export once. A malformed date or timestamp fails the load."""

    def load_export(kind: str) -> DataFrame:
        raw_export = read_csv_as_strings(spark, f"{input_dir}/{kind}.csv", dialect)
        return materialize(cast_strict(raw_export, EXPORT_SCHEMAS[kind]), kind)

    return run_concurrently(
        spark, {kind: partial(load_export, kind) for kind in EXPORT_SCHEMAS}
    )


def evaluate_experiment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    experiment: str = DEFAULT_EXPERIMENT,
    alpha: float = 0.05,
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Publish the input profiles, split checks and outcome reports, and return the test result."""
    exports = load_exports(spark, input_dir, dialect)
    records = union_labelled(exports, "record_kind")
    published = publish_all(
        spark,
        output_dir,
        {
            "missing_values": lambda: profiling.missing_values(exports),
            "duplicate_rows": lambda: profiling.duplicate_rows(exports),
            profiling.REVIEW: lambda: profiling.review(exports),
            "ab_arm_overlap": lambda: split.arm_overlap(records, experiment),
            "ab_group_sizes": lambda: split.group_sizes(records, experiment),
            "ab_balance": lambda: split.covariate_balance(records, experiment),
            "ab_daily_sessions": lambda: split.daily_sessions(records, experiment),
            "ab_conversion": lambda: outcomes.conversion(records, experiment),
            "ab_cumulative_curves": lambda: outcomes.cumulative_curves(
                records, experiment
            ),
            "ab_test_evaluation": lambda: outcomes.evaluate(records, experiment, alpha),
        },
    )
    return published["ab_test_evaluation"]

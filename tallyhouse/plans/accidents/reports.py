"""Reports on prepared accident data. With one row per person, larger accidents carry more weight.

Reports that accept a ``weight`` column can also run on a frequency table of the prepared rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, dense_rank, desc_nulls_last, when

from tallyhouse.functions.aggregates import share_of_partition
from tallyhouse.operators import association, outliers
from tallyhouse.operators.categories import merge_rare_categories
from tallyhouse.operators.crosstab import Crosstab
from tallyhouse.operators.reshape import stack_columns
from tallyhouse.workspace import materialize

# Source data labels for the role "driver", the gender "male" and the health status "uninjured".
DRIVER_ROLE = "Водитель"
MALE = "Мужской"
UNINJURED = "Не пострадал"

PERSON_COUNT_COLUMNS = ("participants_count", "injured_count")
CATEGORICAL = ("category", "gender", "health_status", "light", "road_conditions")
NUMERIC = (*PERSON_COUNT_COLUMNS, "years_of_driving_experience")
FACTORS = ("weather", "light", "gender", "category", "road_conditions")


def _count_distinct_accidents(df: DataFrame, *keys: str) -> DataFrame:
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(count_distinct("id").alias("accidents"))
    )


def box_stats(prepared: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for the participant and injured counts."""
    return outliers.box_stats(prepared, PERSON_COUNT_COLUMNS, weight).select(
        "column_name",
        "value_count",
        "q1",
        "median",
        "q3",
        "lower_whisker",
        "upper_whisker",
        (col("below_fence") + col("above_fence")).alias("outlier_count"),
    )


def pair_chi_square(prepared: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute the chi-square statistic for each pair of the study's eight columns."""
    return association.pair_chi_square(prepared, CATEGORICAL, NUMERIC, weight=weight)


def phi_k_matrix(prepared: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute the phi-K correlation for each pair of the study's eight columns."""
    return association.phi_k_matrix(prepared, CATEGORICAL, NUMERIC, weight=weight)


def weather_crosstab(accidents: DataFrame) -> Crosstab:
    """Count distinct accidents by weather and category, from raw reports or prepared rows."""
    counts = materialize(_count_distinct_accidents(accidents, "weather", "category"))
    return Crosstab(counts, "weather", "category", "accidents")


def gender_shares_by_light(prepared: DataFrame) -> DataFrame:
    """Compute accident shares by driver gender per lighting condition, ranked by male share."""
    counts = _count_distinct_accidents(
        prepared.filter(col("role") == DRIVER_ROLE), "light", "gender"
    )
    male_share = F.max(when(col("gender") == MALE, col("share")))
    # An unpartitioned window is safe here: there is only one row per lighting condition and gender.
    rank_window = Window.orderBy(desc_nulls_last("male_share"), "light")
    return (
        counts.withColumn("share", share_of_partition("accidents", "light"))
        .withColumn("male_share", male_share.over(Window.partitionBy("light")))
        .withColumn("light_position", dense_rank().over(rank_window))
        .drop("male_share")
    )


def cohort_comparison(
    prepared: DataFrame, factors: Sequence[str] = FACTORS, min_percent: float = 5
) -> DataFrame:
    """Compare accident counts for uninjured persons and all others across ``factors``.

    A null health status falls in the ``rest`` cohort. An accident can appear in both cohorts.
    """
    cohort = when(col("health_status") == UNINJURED, "uninjured").otherwise("rest")
    unpivoted = stack_columns(
        prepared.withColumn("cohort", cohort),
        factors,
        ["cohort", "id"],
        name="dimension",
    )
    counts = _count_distinct_accidents(unpivoted, "cohort", "dimension", "value")
    return merge_rare_categories(
        counts, ["cohort", "dimension"], "value", "accidents", min_percent
    )

"""Two-proportion z-test for comparing conversion rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyhouse.functions.probability import normal_cdf

# The normal approximation requires each arm's success and failure counts to exceed this.
MIN_OUTCOMES = 10

_POOLED = "try_divide(m_a + m_b, n_a + n_b)"
_VARIANCE = f"{_POOLED} * (1 - {_POOLED}) * (try_divide(1, n_a) + try_divide(1, n_b))"
_Z = f"IF({_VARIANCE} > 0, (try_divide(m_a, n_a) - try_divide(m_b, n_b)) / sqrt({_VARIANCE}), NULL)"


def two_proportion_test(counts: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Add the results of a pooled z-test, one-sided in each direction, to every row of ``counts``.

    Arm A has ``m_a`` successes in ``n_a`` trials, and arm B ``m_b`` in ``n_b``. ``p_smaller`` tests
    whether A's rate is below B's and ``p_larger`` the opposite. The p-values are rounded to 4
    decimals, but ``verdict`` compares the unrounded values with ``alpha``. If the variance is zero,
    ``z``, the p-values and ``verdict`` are null.
    """
    if not 0 < alpha <= 0.5:
        raise ValueError(
            f"the significance level must be above 0 and at most 0.5, not {alpha}"
        )
    verdict = (
        when(col("p_smaller") < alpha, "b_better")
        .when(col("p_larger") < alpha, "b_worse")
        .when(col("z").isNotNull(), "no_difference")
    )
    enough_data = f"least(m_a, n_a - m_a, m_b, n_b - m_b) > {MIN_OUTCOMES}"
    return (
        counts.selectExpr("*", f"{enough_data} AS enough_data", f"{_Z} AS z")
        .withColumn("p_smaller", normal_cdf("z"))
        .withColumn("p_larger", 1 - col("p_smaller"))
        .withColumn("verdict", verdict)
        .withColumns({name: F.round(name, 4) for name in ("p_smaller", "p_larger")})
    )

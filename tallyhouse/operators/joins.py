"""Joins that handle skewed join keys."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import quoted
from tallyhouse.workspace import (
    Materializer,
    estimated_bytes,
    materialize,
    run_concurrently,
    shuffle_partitions,
)

MAX_BROADCAST_ROWS = 500_000
# Maximum output rows per input row before a join key is spread across multiple tasks.
MAX_FAN_OUT = 256
_SAMPLE_FRACTION = 0.02
_COPIES_PER_TASK = 2**16


def join_facts(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    sample_of: DataFrame | None = None,
    exploded: bool = False,
) -> DataFrame:
    """Run an inner, left or semi join that spreads the hot keys of ``facts`` across tasks.

    If either side is within the broadcast threshold, this is a plain join. Otherwise hot keys are
    detected by sampling and salted. The sample affects only partitioning, never the result. If
    ``facts`` is expensive to compute, pass a cheaper DataFrame with the same keys as ``sample_of``.

    Spark estimates the size of a lookup ``exploded`` from arrays using its source files, ignoring
    array length, so its row count is also checked before it may be broadcast.
    """
    if how not in ("inner", "left", "left_semi"):
        raise ValueError(
            f"copies of lookup rows would change the result of a {how} join"
        )
    can_broadcast_lookup = _is_broadcastable(lookup)
    if can_broadcast_lookup and exploded and lookup.count() > MAX_BROADCAST_ROWS:
        can_broadcast_lookup = False
        lookup = lookup.hint("merge")
    if can_broadcast_lookup or _is_broadcastable(facts):
        return facts.join(lookup, key, how)
    num_salts = _salts_per_key(facts if sample_of is None else sample_of, col(key))
    salted, replicated = _with_salt(facts, lookup, num_salts)
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a materialized per-group summary with a null-safe inner or left join.

    The summary is broadcast if it is within the broadcast threshold. Otherwise hot keys are salted.
    """
    if _is_broadcastable(summary):
        return join_null_safe(rows, broadcast(summary), keys, how)
    key_hash = xxhash64(*[col(key).cast(summary.schema[key].dataType) for key in keys])
    salted, replicated = _with_salt(rows, summary, _salts_per_key(rows, key_hash))
    return join_null_safe(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether the planner's size estimate is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def _with_salt(
    facts: DataFrame, lookup: DataFrame, num_salts: Column
) -> tuple[DataFrame, DataFrame]:
    # Salt by input partition ID, which, unlike a random number, is stable across task retries.
    salted = facts.withColumn("_salt", spark_partition_id() % num_salts)
    return salted, lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))


def _salts_per_key(facts: DataFrame, key: Column) -> Column:
    """Return an expression for the number of salts per key, scaled by row count for hot keys.

    A key is hot if it has at least half the rows of an average partition, so there are at most
    twice as many hot keys as partitions. The null key gets one salt per partition.
    """
    num_partitions = shuffle_partitions(facts.sparkSession)
    sample = facts.select(key.alias("key")).sample(_SAMPLE_FRACTION, seed=0)
    # The rollup's grand total is the largest count, so it sorts first.
    top_counts = (
        sample.rollup("key").count().orderBy(desc("count")).take(2 * num_partitions + 1)
    )
    keys_by_salt_count = defaultdict(list)
    for value, count in top_counts:
        half_partitions = 2 * num_partitions * count // top_counts[0]["count"]
        if half_partitions and value is not None:
            keys_by_salt_count[2 << half_partitions.bit_length()].append(value)
    num_salts = when(key.isNull(), num_partitions)
    for salt_count, values in keys_by_salt_count.items():
        num_salts = num_salts.when(key.isin(values), salt_count)
    return num_salts.otherwise(1)


def _repeated(df: DataFrame, copies: Column) -> DataFrame:
    return df.withColumn("_copy", explode(sequence(lit(1), copies))).drop("_copy")


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    weight: str | None = None,
    store: Materializer = materialize,
) -> DataFrame:
    """Run an inner or left join that balances its output across tasks, whichever side is skewed.

    Adaptive query execution detects skew from input size, so it misses keys with few input rows
    but many output rows. Keys with many rows on the right are found by an exact count and joined
    with grid salting. ``weight`` names a frequency weight column on the right, which is dropped
    from the output. ``right`` is read several times, so it should be materialized.
    """
    keys = list(keys)
    right = right.withColumn("_weight", col(weight) if weight else lit(1)).drop(
        weight or ""
    )
    counts = right.groupBy(*keys).agg(
        F.count("*").alias("_right"), F.sum("_weight").alias("_out")
    )
    hot_keys = store(
        counts.filter(col("_out") > MAX_FAN_OUT).drop("_out"), "heavy_keys"
    )

    def join_unsalted(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        joined = left_df.join(right_df, keys, how)
        return _repeated(joined, coalesce("_weight", lit(1))).drop("_weight")

    if hot_keys.isEmpty():
        return join_unsalted(left, right)
    unskewed = join_unsalted(
        left.join(hot_keys, keys, "left_anti"), right.join(hot_keys, keys, "left_anti")
    )
    return unskewed.unionByName(
        _join_with_grid_salting(left, right, keys, hot_keys, store)
    )


def _join_with_grid_salting(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    hot_keys: DataFrame,
    store: Materializer,
) -> DataFrame:
    """Join the rows of ``hot_keys`` on a 2D grid of salts, carrying duplicates as counts."""
    num_partitions = shuffle_partitions(left.sparkSession)
    distinct_left = left.join(hot_keys, keys, "left_semi").groupBy(
        *map(quoted, left.columns)
    )
    distinct_left = store(
        distinct_left.agg(F.count("*").alias("_copies")), "heavy_rows"
    )
    n_left, n_right = col("_left"), col("_right")
    tile_size = greatest(
        sqrt(n_left / (4 * num_partitions) * n_right), lit(MAX_FAN_OUT // 2)
    )
    grid = (
        distinct_left.groupBy(*keys)
        .agg(F.count("*").alias("_left"))
        .join(hot_keys, keys)
        .select(
            *keys,
            ceil(n_left / tile_size).alias("_rows"),
            ceil(n_right / tile_size).alias("_cols"),
        )
    )

    def add_grid_salts(df: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        return (
            df.join(grid, keys)
            .withColumn(hash_axis, pmod(xxhash64(*map(quoted, df.columns)), hash_axis))
            .withColumn(replica_axis, explode(sequence(lit(0), col(replica_axis) - 1)))
            # An explicit partition count stops AQE from coalescing small partitions.
            .repartition(num_partitions, *keys, "_rows", "_cols")
        )

    joined = add_grid_salts(distinct_left, "_rows", "_cols").join(
        add_grid_salts(right, "_cols", "_rows").hint("merge"), [*keys, "_rows", "_cols"]
    )
    columns = joined.drop("_rows", "_cols", "_copies", "_weight").columns
    copies = col("_copies") * col("_weight")
    chunks = (
        joined.filter(copies > _COPIES_PER_TASK)
        .withColumn(
            "_done", explode(sequence(lit(0), copies - 1, lit(_COPIES_PER_TASK)))
        )
        .repartition(num_partitions, *map(quoted, columns), "_done")
    )
    high_fan_out = _repeated(
        chunks, least(copies - col("_done"), lit(_COPIES_PER_TASK))
    )
    low_fan_out = _repeated(joined.filter(copies <= _COPIES_PER_TASK), copies)
    return low_fan_out.select(*map(quoted, columns)).union(
        high_fan_out.select(*map(quoted, columns))
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping only the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(
            f"{quoted(key)} <=> {quoted(alias)}" for key, alias in right_aliases.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def missing_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the non-null values of ``key`` that occur in ``child`` but not in ``parent``.

    Only distinct keys are shuffled. The result is usually small, and materializing it gives Spark
    accurate size statistics, so it can be broadcast to find orphans without shuffling ``child``.
    """
    keys = child.select(key, lit(False).alias("_known")).union(
        parent.select(key, lit(True))
    )
    missing = (
        keys.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(bool_or("_known").alias("_known"))
        .filter("NOT _known")
    )
    return materialize(missing.select(key), "missing_keys")


def flag_orphans(child: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``unknown_<key>`` per foreign key in ``parents``, true if the parent row is missing."""
    jobs = {
        key: partial(missing_keys, child, parent, key)
        for key, parent in parents.items()
    }
    flagged = child
    for key, missing in run_concurrently(child.sparkSession, jobs).items():
        orphan_keys = missing.withColumn(f"unknown_{key}", lit(True))
        flagged = join_facts(flagged, orphan_keys, key, "left", sample_of=child)
    flag_columns = [f"unknown_{key}" for key in parents]
    return flagged.select(*child.columns, *flag_columns).fillna(False, flag_columns)

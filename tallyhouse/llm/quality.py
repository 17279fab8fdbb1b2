"""Rank documents by quality with a model trained on pairwise preferences.

In the Bradley-Terry model (1952), the probability that one document is preferred to another is the
logistic function of the difference in their strengths. A strength is a weighted sum of the text's
quality signals, so the weights are fitted by logistic regression on pairwise signal differences.
Preferences only give a relative order, so the pass threshold is a quantile of the corpus strengths.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    explode,
    lit,
    pmod,
    sequence,
    signum,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm import batches
from tallyhouse.llm.documents import DOC_KEY_TYPE, select_keyed_rows, select_keyed_texts
from tallyhouse.llm.text_signals import SIGNALS, compute_signals
from tallyhouse.llm.totals import join_totals
from tallyhouse.operators.ordering import with_running_totals
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.sources import files
from tallyhouse.workspace import materialize, ship_library, working_tables

# Minimum passing score, assigned to a document whose strength equals the strength threshold.
PASS_THRESHOLD = 0.3
PAIRS_PER_LABEL = 2
RIDGE_PENALTY = 0.1

_MAX_STEPS = 100
# The fit has converged when a Newton step's predicted relative loss reduction is below this value.
_TOLERANCE = 1e-3

Derivatives = tuple[float, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class QualityRanker:
    """A linear ranking model with one weight per signal in ``SIGNALS``."""

    weights: tuple[float, ...]

    def strengths(self, signals: DataFrame) -> DataFrame:
        """Return ``doc``, ``doc_id`` and ``strength`` per :func:`compute_quality_signals` row."""
        terms = (col("signals")[i] * weight for i, weight in enumerate(self.weights))
        return signals.select("doc", "doc_id", sum(terms).alias("strength"))

    def agreement(self, signals: DataFrame, preferences: DataFrame) -> float | None:
        """Return the pairwise accuracy on ``preferences``, counting ties as half correct.

        Pairs with a null or unknown id are ignored. Returns None if no valid pairs remain.
        """
        margin = sum(
            col("difference")[i] * weight for i, weight in enumerate(self.weights)
        )
        return (
            _compute_signal_differences(signals, preferences)
            .agg(avg((signum(margin) + 1) / 2))
            .first()[0]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights to a new JSON file, keyed by signal name."""
        files.write_text(
            spark, path, json.dumps(dict(zip(SIGNALS, self.weights)), indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityRanker:
        weights = json.loads(files.read_text(spark, path))
        if unmatched := sorted(set(weights) ^ set(SIGNALS)):
            raise ValueError(
                f"{path} was fitted on other signals: {', '.join(unmatched)}"
            )
        return cls(tuple(weights[name] for name in SIGNALS))


def compute_quality_signals(docs: DataFrame) -> DataFrame:
    """Materialize ``doc``, ``doc_id`` and the quality ``signals`` of each row's full text.

    Null text is treated as empty. Null ids and duplicate rows are preserved, and other columns are
    ignored.
    """

    def compute_batch(batch: pa.RecordBatch) -> batches.Columns:
        matrix = np.column_stack(list(compute_signals(batch["text"]).values())).astype(
            np.float32
        )
        vectors = batches.to_list_array(matrix.ravel(), [len(SIGNALS)] * len(batch))
        return [batch["doc"], batch["doc_id"], vectors]

    schema = f"doc {DOC_KEY_TYPE}, doc_id long, signals array<float>"
    return materialize(
        batches.map_batches(select_keyed_texts(docs), compute_batch, schema), "signals"
    )


def _resolve_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate labels to one ``good`` flag per ``doc_id``. Conflicts resolve to low quality."""
    return (
        labels.select(col("doc_id").cast("long"), col("quality").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("quality").alias("good"))
    )


def preferences_from_labels(
    labels: DataFrame, opponents: int = PAIRS_PER_LABEL
) -> DataFrame:
    """Pair each labelled id with ``opponents`` ids sampled from the opposite ``quality`` class.

    Returns ``winner_id`` and ``loser_id``. Rows are numbered within each class and sampled by
    hashing to a row number, so the pair count is linear in the number of labels. Null ids and
    labels are ignored, and no pairs are produced if only one class is present.
    """
    order = [xxhash64("doc_id"), "doc_id"]
    numbered = with_running_totals(
        _resolve_labels(labels), ["good"], order, {"number": lit(1)}
    )
    numbered = materialize(numbered, "classes")
    sizes = dict(numbered.groupBy("good").count().collect())
    n_candidates = when(col("good"), sizes.get(False, 1)).otherwise(sizes.get(True, 1))
    samples = numbered.withColumn(
        "draw", explode(sequence(lit(1), lit(opponents)))
    ).select(
        col("doc_id").alias("challenger"),
        (~col("good")).alias("good"),
        (pmod(xxhash64("doc_id", "draw"), n_candidates) + 1).alias("number"),
    )
    return samples.join(numbered, ["good", "number"]).selectExpr(
        "IF(good, doc_id, challenger) AS winner_id",
        "IF(good, challenger, doc_id) AS loser_id",
    )


def _compute_signal_differences(
    signals: DataFrame, preferences: DataFrame
) -> DataFrame:
    """Subtract the loser's signals from the winner's for each preference pair."""
    by_id = signals.groupBy("doc_id").agg(F.min("signals").alias("signals"))
    pairs = preferences.select("winner_id", "loser_id")
    for side in ("winner", "loser"):
        pairs = join_totals(pairs, by_id.toDF(f"{side}_id", side), f"{side}_id")
    return pairs.select(
        zip_with("winner", "loser", lambda a, b: a - b).alias("difference")
    )


def _logistic_loss(differences: DataFrame, weights: np.ndarray) -> Derivatives:
    """Compute the loss, gradient and Hessian over all pairs, collecting only sums to the driver."""
    dim = len(weights)

    def sum_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + dim + dim**2)
        for batch in record_batches:
            features = batch[0].flatten().to_numpy().astype(np.float64).reshape(-1, dim)
            losses = np.logaddexp(0, -features @ weights)
            error_probs = -np.expm1(-losses)
            hessian = (features.T * (error_probs * (1 - error_probs))) @ features
            sums += np.concatenate(
                [[losses.sum()], -error_probs @ features, hessian.ravel()]
            )
        yield pa.record_batch({"cell": np.arange(len(sums)), "part": sums})

    partial_sums = differences.mapInArrow(sum_partition, "cell long, part double")
    sums = (
        partial_sums.groupBy("cell").sum("part").toArrow().sort_by("cell")[1].to_numpy()
    )
    return sums[0], sums[1 : 1 + dim], sums[1 + dim :].reshape(dim, dim)


def _minimise(
    objective: Callable[[np.ndarray], Derivatives], ridge: float
) -> np.ndarray:
    """Minimise a ridge-penalised loss by Newton's method, halving any step that increases it."""
    weights = np.zeros(len(SIGNALS))
    step = np.zeros(len(SIGNALS))
    best_loss = math.inf
    for _ in range(_MAX_STEPS):
        candidate = weights - step
        loss, gradient, hessian = objective(candidate)
        loss = loss + ridge * candidate @ candidate / 2
        gradient = gradient + ridge * candidate
        if loss > best_loss:
            step = step / 2
            continue
        weights, best_loss = candidate, loss
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        if gradient @ step / 2 <= _TOLERANCE * loss:
            return weights - step
    raise RuntimeError(f"the fit did not settle in {_MAX_STEPS} steps")


def fit_ranker(
    signals: DataFrame, preferences: DataFrame, ridge: float = RIDGE_PENALTY
) -> QualityRanker:
    """Fit a ranker on ``preferences``, whose ``winner_id`` and ``loser_id`` refer to ``signals``.

    Each Newton step is one pass over the materialized differences. Duplicate pairs count each time,
    contradictory pairs offset each other, and pairs with a null or unknown id are ignored. If an id
    has several texts, only one is used. With no pairs, all documents get the same strength.
    """
    ship_library(signals.sparkSession)
    with working_tables(signals.sparkSession, "ranker") as store:
        differences = store(
            _compute_signal_differences(signals, preferences), "differences"
        )
        weights = _minimise(
            lambda candidate: _logistic_loss(differences, candidate), ridge
        )
    # Round away floating-point noise caused by the nondeterministic order of the partial sums.
    return QualityRanker(tuple(weights.round(6).tolist()))


def _quantile(strengths: DataFrame, probability: float) -> float:
    row = exact_quantiles(strengths, [], "strength", {"limit": probability}).first()
    return row["limit"] if row else 0.0


def estimate_low_quality_fraction(strengths: DataFrame, labels: DataFrame) -> float:
    """Estimate the fraction of low-quality documents in the corpus; 0 if no label is negative.

    The negative label rate is subject to sampling error, so it is not used directly. Instead, take
    the strength at that quantile of the labelled rows and return the corpus fraction below it.
    """
    labelled = materialize(
        join_totals(strengths, _resolve_labels(labels), "doc_id"), "labelled"
    )
    (negative_rate,) = labelled.agg(avg((~col("good")).cast("int"))).first()
    if not negative_rate:
        return 0.0
    is_below_threshold = col("strength") < _quantile(labelled, negative_rate)
    return strengths.agg(avg(is_below_threshold.cast("int"))).first()[0]


def _calibrated_score(threshold: float) -> Column:
    """Map strength to a logistic score, calibrated so ``threshold`` maps to ``PASS_THRESHOLD``."""
    inverse_odds = exp(lit(threshold) - col("strength"))
    return PASS_THRESHOLD / (PASS_THRESHOLD + (1 - PASS_THRESHOLD) * inverse_odds)


def score_by_quantile(strengths: DataFrame, reject_fraction: float) -> DataFrame:
    """Add a ``score`` from 0 to 1 and a ``passes`` flag for scores of at least ``PASS_THRESHOLD``.

    The threshold corresponds to the exact ``reject_fraction`` quantile of all strengths. Rows tied
    at the threshold all pass, so identical texts always get the same result.
    """
    scored = strengths.withColumn(
        "score", _calibrated_score(_quantile(strengths, reject_fraction))
    )
    return scored.withColumn("passes", col("score") >= PASS_THRESHOLD)


def score_quality(
    docs: DataFrame, labels: DataFrame, reject_fraction: float | None = None
) -> DataFrame:
    """Fit a ranker on ``quality`` labels and score every row of ``docs``.

    Returns ``doc_id``, ``strength``, ``score`` and ``passes``. ``reject_fraction`` defaults to the
    result of :func:`estimate_low_quality_fraction`. Each text is scored as a whole, with null
    treated as empty. Null ids and duplicate rows are preserved, other columns are ignored, and
    empty input produces no rows. All rows pass if the labels do not include both classes.
    """
    signals = compute_quality_signals(docs)
    ranker = fit_ranker(signals, preferences_from_labels(labels))
    strengths = materialize(ranker.strengths(signals).drop("doc"), "strengths")
    if reject_fraction is None:
        reject_fraction = estimate_low_quality_fraction(strengths, labels)
    return score_by_quantile(strengths, reject_fraction)


def remove_low_quality(
    docs: DataFrame, ranker: QualityRanker, reject_fraction: float
) -> DataFrame:
    """Filter ``docs`` to the rows that pass :func:`score_by_quantile`, keeping all columns."""
    scored = score_by_quantile(
        ranker.strengths(compute_quality_signals(docs)), reject_fraction
    )
    rejected = materialize(
        scored.filter(~col("passes")).select("doc").distinct(), "rejected"
    )
    return select_keyed_rows(docs).join(rejected, "doc", "left_anti").select("row.*")

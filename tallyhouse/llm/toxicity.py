"""Toxicity scoring based on the likelihood ratio of toxic and non-toxic language models."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from tallyhouse.llm import batches
from tallyhouse.llm.documents import select_keyed_texts, text_or_empty
from tallyhouse.llm.kneser_ney import (
    NGRAM_ORDER,
    LogLikelihoodRatio,
    evidence,
    word_ngrams,
)
from tallyhouse.workspace import Materializer, ship_library, working_tables

THRESHOLD = 0.5

_COUNT_BATCH_BYTES = 1 << 20
_SAMPLING_BUCKETS = 1 << 40
# Multipliers of min_evidence tried in model selection. Large samples do better with higher ones.
_EVIDENCE_FACTORS = (1, 2, 4, 8, 16)
# Added to the size of each text so that the byte limit also bounds the row count.
_ROW_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class Training:
    """Limits and thresholds for model training.

    Each class is downsampled to about ``sample_bytes`` of text, which also bounds the counts
    collected to the driver. Any n-gram whose G statistic reaches ``min_evidence`` can be
    class-specific. Each adds a kilobyte to the broadcast model, so training fails if there are more
    than ``max_ngrams``.
    """

    sample_bytes: int = 16 << 20
    min_evidence: float = 15.0
    max_ngrams: int = 100_000


@dataclass(frozen=True)
class ToxicityModel:
    """Two language models and the logistic calibration that maps their ratio to a probability."""

    ratio: LogLikelihoodRatio
    slope: float
    intercept: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return _logistic(self.slope * self.ratio.per_word(texts) + self.intercept)


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _build_score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    """Build an expression that scores the ``text`` column, broadcasting the model to executors."""
    ship_library(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        chunks = [
            broadcast_model.value.probabilities(texts[rows])
            for rows in batches.slices_by_text_bytes(texts)
        ]
        return pa.array(np.concatenate([np.zeros(0), *chunks]))

    return score(text_or_empty())


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, config: Training, materialize: Materializer
) -> DataFrame:
    """Sample distinct labelled texts, with ``weight`` set to the inverse class sampling rate."""
    labels = (
        labels.filter(col("toxic").isNotNull())
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    )
    texts = select_keyed_texts(docs).drop("doc")
    size = octet_length("text").cast("long") + _ROW_OVERHEAD_BYTES
    doc_sizes = materialize(
        texts.select("doc_id", size.alias("size")).join(labels, "doc_id"), "labelled"
    )
    class_bytes = dict(doc_sizes.groupBy("toxic").agg(F.sum("size")).collect())
    non_toxic_weight, toxic_weight = (
        max(class_bytes.get(label, 0) / config.sample_bytes, 1.0)
        for label in (False, True)
    )
    hash_fraction = pmod(xxhash64("doc_id"), lit(_SAMPLING_BUCKETS)) / _SAMPLING_BUCKETS
    weight = when(col("toxic"), toxic_weight).otherwise(non_toxic_weight)
    sampled = doc_sizes.filter(hash_fraction * weight < 1).select(
        "doc_id", "toxic", weight.alias("weight")
    )
    return texts.join(broadcast(sampled.distinct()), "doc_id").drop("doc_id").distinct()


def _count_ngrams(batch: pa.RecordBatch) -> batches.Columns:
    """Return each n-gram with its occurrence and document counts, non-toxic before toxic."""
    words = batches.EncodedWords.of(batch["text"]).terms()
    vocab_ngrams, lengths = word_ngrams(words.spellings)
    ngrams, codes = np.unique(vocab_ngrams, return_inverse=True)
    ngrams_per_word = lengths[words.codes]
    codes = codes[
        batches.concat_ranges(
            batches.lengths_to_offsets(lengths)[words.codes], ngrams_per_word
        )
    ]
    pairs, pair_counts = np.unique(
        codes * len(batch) + words.rows.repeat(ngrams_per_word), return_counts=True
    )
    codes, rows = np.divmod(pairs, len(batch))
    cell_indices = 2 * codes + batch["toxic"].to_numpy(zero_copy_only=False)[rows]
    occurrences = np.bincount(
        cell_indices, pair_counts, minlength=2 * len(ngrams)
    ).astype(np.int64)
    doc_counts = np.bincount(cell_indices, minlength=2 * len(ngrams))
    return [
        ngrams.view(np.int64),
        *occurrences.reshape(-1, 2).T,
        *doc_counts.reshape(-1, 2).T,
    ]


def _build_candidate_ratios(
    ngram_counts: pa.Table, config: Training
) -> list[LogLikelihoodRatio]:
    """Fit a pair of language models for each evidence threshold."""
    ngrams, *counts = (column.to_numpy() for column in ngram_counts.columns)
    order = ngrams.view(np.uint64).argsort()
    ngrams, counts = ngrams.view(np.uint64)[order], np.column_stack(counts)[order]
    g_stats = evidence(counts[:, 2:])
    if (n_significant := (g_stats >= config.min_evidence).sum()) > config.max_ngrams:
        raise ValueError(
            f"{n_significant} n-grams are class-specific: raise max_ngrams or min_evidence"
        )
    return [
        LogLikelihoodRatio.fit(
            ngrams, counts[:, :2], g_stats >= factor * config.min_evidence
        )
        for factor in _EVIDENCE_FACTORS
    ]


def _fit_logistic_regression(
    ratios: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float, float]:
    """Fit by Newton's method with step halving, and return the loss, slope and intercept.

    One non-toxic example with a ratio of 0 is added, so a model fit on no data accepts every text.
    """
    features = np.column_stack([np.append(ratios, 0), np.ones(len(ratios) + 1)])
    labels, weights = np.append(labels, 0), np.append(weights, 1)
    ridge = np.array([1e-4, 1e-2])

    def loss(coefs: np.ndarray) -> float:
        logits = features @ coefs
        return (
            weights @ (np.logaddexp(0, logits) - labels * logits) + ridge @ coefs**2 / 2
        )

    coefs = np.zeros(2)
    for _ in range(50):
        probs = _logistic(features @ coefs)
        gradient = features.T @ (weights * (probs - labels)) + ridge * coefs
        hessian = (features.T * (weights * probs * (1 - probs))) @ features + np.diag(
            ridge
        )
        step = np.linalg.solve(hessian, gradient)
        coefs = min((coefs - step / 2**halvings for halvings in range(8)), key=loss)
    return float(loss(coefs)), float(coefs[0]), float(coefs[1])


def _select_best_model(
    sample: DataFrame, candidates: list[LogLikelihoodRatio]
) -> ToxicityModel:
    """Calibrate each candidate and return the best by the Akaike information criterion (AIC).

    The contexts within one word are correlated, so they count as a single parameter.
    """
    broadcast_candidates = sample.sparkSession.sparkContext.broadcast(candidates)
    schema = ", ".join(f"ratio_{i} double" for i in range(len(candidates)))

    def compute_ratios(batch: pa.RecordBatch) -> batches.Columns:
        ratios = [
            candidate.per_word(batch["text"])
            for candidate in broadcast_candidates.value
        ]
        return [batch["toxic"], batch["weight"], *ratios]

    scores = batches.map_batches(
        sample, compute_ratios, f"toxic int, weight double, {schema}"
    ).toArrow()
    sorted_scores = scores.sort_by(
        [(name, "ascending") for name in scores.column_names]
    )
    labels, weights, *ratios = (column.to_numpy() for column in sorted_scores.columns)
    fits = []
    for candidate, candidate_ratios in zip(candidates, ratios):
        loss, *coefs = _fit_logistic_regression(candidate_ratios, labels, weights)
        fits.append(
            (
                loss + len(candidate.contexts) / NGRAM_ORDER,
                ToxicityModel(candidate, *coefs),
            )
        )
    return min(fits, key=lambda fit: fit[0])[1]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: Training = Training()
) -> ToxicityModel:
    """Fit a model on the documents for which ``labels`` has a ``doc_id`` and a ``toxic`` flag.

    Null ids and null flags are ignored, an id with conflicting flags is treated as toxic, and texts
    are deduplicated within each class. Without toxic examples the model flags nothing as toxic.
    """
    count_columns = "ordinary", "toxic", "ordinary_documents", "toxic_documents"
    schema = ", ".join(f"{name} long" for name in ("ngram", *count_columns))
    with working_tables(docs.sparkSession, "toxicity") as materialize:
        sample = materialize(
            _sample_training_data(docs, labels, config, materialize), "sample"
        )
        ngram_counts = (
            batches.map_batches(sample, _count_ngrams, schema, _COUNT_BATCH_BYTES)
            .groupBy("ngram")
            .agg(*(F.sum(name).cast("int") for name in count_columns))
        )
        return _select_best_model(
            sample, _build_candidate_ratios(ngram_counts.toArrow(), config)
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its full text is toxic.

    The score depends only on the text. Null and blank texts are scored with a log ratio of 0. Null
    ids and duplicate rows pass through, other columns are ignored, and empty input returns no rows.
    """
    return docs.select(
        "doc_id", _build_score_column(docs.sparkSession, model).alias("score")
    )


def remove_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, preserving all columns."""
    return docs.filter(_build_score_column(docs.sparkSession, model) < threshold)

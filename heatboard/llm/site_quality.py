"""Document quality classifier with hierarchical site-level priors.

A logistic regression on text features provides the document-level evidence. The prior comes from
a hierarchical beta-binomial model: a path's rate of good documents is shrunk towards its host's,
and the host's towards the corpus rate, with prior strengths estimated from the corpus itself.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    xxhash64,
)

from heatboard.llm.batches import (
    matrix_to_list_array,
    map_texts,
    to_padded_matrix,
    slice_batches,
)
from heatboard.llm.columns import is_sample_candidate, null_safe_key, text_or_empty
from heatboard.operators.skew import salted_join
from heatboard.workspace import stage_to_table

BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
N_FEATURES = len(BYTE_CLASSES) + 6
RAMPS_PER_FEATURE = 6
RIDGE = 0.1

# Minimum and maximum prior strength, as a pseudo-count of documents.
PRIOR_STRENGTHS = (1.0, 10_000.0)


def extract_text_features(text: bytes) -> list[float]:
    """Compute language-independent text features. All are 0 if the text has no words."""
    words = text.split()
    if not words:
        return [0.0] * N_FEATURES
    lines = [line for line in text.split(b"\n") if line.strip()]
    trigrams = set(zip(words, words[1:], words[2:]))
    return [
        math.log1p(len(words)),
        math.log(len(text) / len(words)),
        1 - len(set(words)) / len(words),
        sum(map(eq, words, words[1:])) / len(words),
        (max(len(words) - 2, 0) - len(trigrams)) / len(words),
        1 - len(set(lines)) / len(lines),
        *(
            1 - len(text.translate(None, byte_class)) / len(text)
            for byte_class in BYTE_CLASSES
        ),
    ]


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | str,
    path: Column | str,
    min_probability: float = 0.5,
    max_training_rows: int = 20_000,
) -> DataFrame:
    """Return each document's `doc_id`, its `probability` of being good and a `kept` flag.

    `text_probability` is the text-only prediction; `host_prior` and `path_prior` are the site's
    leave-one-out posterior rates of good documents. The classifier is trained on at most
    `max_training_rows` documents with a `quality` of 0 or 1 in `labels`; the site statistics
    cover all documents.

    Null or blank texts get probability 0, are not kept and are excluded from the site statistics.
    A null host or path forms its own group. If the training sample lacks either class, no model is
    fitted and all non-blank texts get probability 1. Duplicate rows are each counted and scored,
    `min_probability` is inclusive, and other columns are ignored.
    """
    doc_features = stage_to_table(_extract_document_features(docs, host, path))
    has_words = col("shape")[0] > 0
    non_blank = doc_features.filter(has_words)
    features, is_good = _collect_training_sample(non_blank, labels, max_training_rows)
    if 0 < is_good.sum() < len(is_good):
        scored = non_blank.withColumn("logit", _fit_logit(features, is_good)).drop(
            "shape"
        )
        predictions = with_site_posteriors(
            stage_to_table(scored), float(is_good.mean())
        )
    else:
        predictions = _with_constant_probability(non_blank, 1.0)
    meets_threshold = col("probability") >= min_probability
    blank = _with_constant_probability(doc_features.filter(~has_words), 0.0).withColumn(
        "kept", lit(False)
    )
    return predictions.withColumn("kept", meets_threshold).unionByName(blank)


def with_site_posteriors(scored: DataFrame, training_prior: float) -> DataFrame:
    """Combine each `logit` with the posteriors of its non-null `host` and `path`.

    The site prior replaces `training_prior`, the positive class rate already built into the logits.
    """
    scored = scored.withColumn("good", _sigmoid(col("logit")))
    path_stats = stage_to_table(
        scored.groupBy("host", "path").agg(
            count("*").alias("path_n"), F.sum("good").alias("path_good")
        )
    )
    host_stats = path_stats.groupBy("host").agg(
        F.sum("path_n").alias("host_n"), F.sum("path_good").alias("host_good")
    )
    n_docs, total_good = (
        path_stats.agg(F.sum("path_n"), F.sum("path_good")).fillna(0).first()
    )
    base_rate = (total_good + 1) / (n_docs + 2)
    site_stats = stage_to_table(salted_join(path_stats, host_stats, ["host"], ["path"]))
    totals = {"all_n": lit(n_docs), "all_good": lit(total_good)}
    host_strength = _estimate_prior_strength(
        host_stats.withColumns(totals), "host", "all", base_rate
    )
    path_strength = _estimate_prior_strength(site_stats, "path", "host", base_rate)

    def smooth_rate(level: str, strength: float, prior_mean: Column) -> Column:
        leave_one_out_sum = col(f"{level}_good") - col("good")
        return (leave_one_out_sum + strength * prior_mean) / (
            col(f"{level}_n") - 1 + strength
        )

    host_prior = smooth_rate("host", host_strength, lit(base_rate))
    path_prior = smooth_rate("path", path_strength, host_prior)
    log_likelihood_ratio = col("logit") - _logit(lit(training_prior))
    return salted_join(scored, site_stats, ["host", "path"], ["doc_id"]).select(
        "doc_id",
        _sigmoid(log_likelihood_ratio + _logit(path_prior)).alias("probability"),
        col("good").alias("text_probability"),
        host_prior.alias("host_prior"),
        path_prior.alias("path_prior"),
    )


def _estimate_prior_strength(
    groups: DataFrame, level: str, parent: str, base_rate: float
) -> float:
    """Estimate the parent prior's pseudo-count using the beta-binomial method of moments.

    The more overdispersed the group rates are around their parent's rate, the weaker the prior.
    """
    size = col(f"{level}_n")
    parent_size = col(f"{parent}_n")
    diff = col(f"{level}_good") / size - col(f"{parent}_good") / parent_size
    dof = 1 - size / parent_size
    excess_dispersion, max_excess = groups.agg(
        F.sum(size * diff * diff / (base_rate * (1 - base_rate)) - dof),
        F.sum((size - 1) * dof),
    ).first()
    min_strength, max_strength = PRIOR_STRENGTHS
    if not max_excess or excess_dispersion <= 0:
        return max_strength
    return min(max(max_excess / excess_dispersion - 1, min_strength), max_strength)


def _extract_document_features(
    docs: DataFrame, host: Column | str, path: Column | str
) -> DataFrame:
    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            features = np.array(
                [extract_text_features(text) for text in batch["text"].to_pylist()],
                np.float32,
            )
            yield batch.drop_columns("text").append_column(
                "shape", matrix_to_list_array(features)
            )

    texts = docs.select("doc_id", host, path, text_or_empty()).toDF(
        "id", "host", "path", "text"
    )
    typed = texts.selectExpr(
        "bigint(id) doc_id",
        "string(host) host",
        "string(path) path",
        "binary(text) text",
    )
    features = map_texts(
        typed, featurize, "doc_id long, host string, path string, shape array<float>"
    )
    return features.withColumns(
        {name: null_safe_key(name) for name in ("host", "path")}
    )


def _collect_training_sample(
    doc_features: DataFrame, labels: DataFrame, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    valid_labels = (
        labels.select("doc_id", "quality").filter(col("quality").isin(0, 1)).distinct()
    )
    labelled = doc_features.join(valid_labels, "doc_id")
    sample_hash = xxhash64("doc_id")
    candidates = labelled.filter(
        is_sample_candidate(sample_hash, labelled.count(), max_rows)
    )
    sampled_rows = candidates.orderBy(sample_hash, "quality", "shape").limit(max_rows)
    sample = sampled_rows.select("shape", "quality").toArrow()
    return (
        to_padded_matrix(sample["shape"], N_FEATURES).astype(float),
        sample["quality"].to_numpy(),
    )


def _fit_logit(features: np.ndarray, is_good: np.ndarray) -> Column:
    """Fit an additive piecewise linear model and return its log-odds expression over `shape`.

    Each basis function is a ramp between two quantiles, so values are clipped to the training range.
    """
    quantiles = np.linspace(0, 1, RAMPS_PER_FEATURE + 1)
    ramps = [
        (feature, low, high - low)
        for feature, values in enumerate(features.T)
        for low, high in pairwise(np.unique(np.quantile(np.unique(values), quantiles)))
    ]
    basis = [
        np.clip((features[:, feature] - low) / width, 0, 1)
        for feature, low, width in ramps
    ]
    intercept, *weights = _fit_newton(
        np.column_stack([np.ones(len(features)), *basis]), is_good
    )
    terms = [
        f"{weight:.17e} * least(greatest((shape[{feature}] - {low:.17e}) / {width:.17e}, 0), 1)"
        for weight, (feature, low, width) in zip(weights, ramps, strict=True)
    ]
    return expr(" + ".join([f"{intercept:.17e}", *terms]))


def _fit_newton(
    design: np.ndarray, labels: np.ndarray, max_iter: int = 100
) -> np.ndarray:
    """Fit a ridge logistic regression using Newton's method with backtracking line search."""

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + RIDGE * weights @ weights / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(max_iter):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (design.T * (probs * (1 - probs))) @ design + RIDGE * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, design.T @ (labels - probs) - RIDGE * weights)
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-6:
            return weights
    raise ArithmeticError("The quality classifier did not converge")


def _with_constant_probability(docs: DataFrame, probability: float) -> DataFrame:
    constant = lit(probability)
    null_prior = lit(None).cast("double")
    columns = ("doc_id", "probability", "text_probability", "host_prior", "path_prior")
    return docs.select("doc_id", constant, constant, null_prior, null_prior).toDF(
        *columns
    )


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))


def _logit(probability: Column) -> Column:
    clipped = least(greatest(probability, lit(1e-9)), lit(1 - 1e-9))
    return log(clipped / (1 - clipped))

"""Predict the probability that an instrument becomes overheated within its next few records."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    lead,
    least,
    lit,
    tanh,
    try_divide,
)

from heatboard.functions.signals import is_overheated
from heatboard.operators.export import drop_incomplete
from heatboard.operators.indicators import DEFAULT_PERIODS, record_series_window
from heatboard.schemas import INDICATORS, RECORD_KEY

FEATURES = (
    *INDICATORS,
    "rsi_squared",
    "pct_b_squared",
    "staying_balance",
    "leaving_balance",
)
WEIGHTS_SCHEMA = "term string, weight double"
PENALTY = 0.001

# Log-odds are clipped to this magnitude, which keeps probabilities about 1/3,000 away from 0 and 1.
MAX_LOG_ODDS = 8.0


def label_examples(records: DataFrame, horizon: int = 5) -> DataFrame:
    """Build labelled examples from complete, non-overheated records with `horizon` later records.

    `label` indicates whether any of those later records is overheated, and `known_on` is the date
    of the last one. The features use no future data.
    """
    window = record_series_window()

    def net_change_ratio(start: int, end: int) -> Column:
        """Divide the net change over a row frame by the total absolute change in the RSI window."""
        abs_change = F.sum(F.abs("change_pct")).over(
            window.rowsBetween(1 - DEFAULT_PERIODS.rsi, 0)
        )
        net_change = F.sum("change_pct").over(window.rowsBetween(start, end))
        return coalesce(try_divide(net_change, abs_change), lit(0.0))

    # A simple-average RSI also rises when past losses leave its window, which is known in advance.
    last_expiring_offset = horizon - DEFAULT_PERIODS.rsi
    window_columns = {
        "label": F.max(is_overheated().cast("int")).over(
            window.rowsBetween(1, horizon)
        ),
        "known_on": lead("trade_date", horizon).over(window),
        "staying_balance": net_change_ratio(min(last_expiring_offset + 1, 0), 0),
        "leaving_balance": net_change_ratio(
            1 - DEFAULT_PERIODS.rsi, min(last_expiring_offset, 0)
        ),
    }
    # Bounded transforms prevent a single outlier from dominating the fit.
    rsi = tanh((col("rsi") - 50) / 50)
    pct_b = tanh(col("pct_b") - 0.5)
    features = {
        **{name: tanh(col(name) / 10) for name in INDICATORS},
        "rsi": rsi,
        "pct_b": pct_b,
        "rsi_squared": rsi * rsi,
        "pct_b_squared": pct_b * pct_b,
    }
    return (
        drop_incomplete(records.withColumns(window_columns), [*INDICATORS, "known_on"])
        .filter(~is_overheated())
        .withColumns(features)
        .select(*RECORD_KEY, "known_on", "label", *FEATURES)
    )


def fit_overheating(examples: DataFrame) -> DataFrame:
    """Fit a logistic regression and return its weights, one row per term.

    If either class is missing, no regression can be fitted, so this falls back to an
    intercept-only model of the Laplace-smoothed positive rate.
    """
    n_positive, n_total = examples.agg(count_if(col("label") == 1), count("*")).first()
    if 0 < n_positive < n_total:
        vectors = examples.select(
            "label", array_to_vector(array(*FEATURES)).alias("features")
        )
        model = LogisticRegression(regParam=PENALTY, maxIter=30, tol=1e-4).fit(vectors)
        weights = [model.intercept, *model.coefficients.toArray().tolist()]
    else:
        weights = [
            math.log((n_positive + 1) / (n_total - n_positive + 1)),
            *(0.0 for _ in FEATURES),
        ]
    terms = list(zip(("intercept", *FEATURES), weights, strict=True))
    return examples.sparkSession.createDataFrame(terms, WEIGHTS_SCHEMA).repartition(1)


def score_overheating(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add each example's predicted `probability`, using the weights from `fit_overheating`."""
    weights = dict(model.select("term", "weight").collect())
    log_odds = sum(
        (col(name) * weights[name] for name in FEATURES), lit(weights["intercept"])
    )
    clipped = least(greatest(log_odds, lit(-MAX_LOG_ODDS)), lit(MAX_LOG_ODDS))
    return examples.withColumn("probability", 1 / (1 + exp(-clipped)))

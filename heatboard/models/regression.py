"""Least-squares models, fitted from sufficient statistics that Spark aggregates in one pass."""

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    lag,
    lead,
    lit,
    log,
    max_by,
    pandas_udf,
    regr_avgy,
    struct,
    try_divide,
    var_pop,
    when,
    zip_with,
)

from heatboard.functions.dates import month_start
from heatboard.operators.backtest import with_forward_returns
from heatboard.operators.indicators import record_series_window
from heatboard.schemas import INDICATORS, SERIES_KEY


def fit_reversion(records: DataFrame, min_pairs: int = 25) -> DataFrame:
    """Fit an AR(1) model of `dev_25` per series, with its half-life and one-step forecast."""
    current = col("dev_25")
    lagged = col("earlier")
    slope = col("slope")
    half_life = when((slope > 0) & (slope < 1), try_divide(log(lit(0.5)), log(slope)))
    return (
        records.withColumn(
            "earlier",
            when(current.isNotNull(), lag(current).over(record_series_window())),
        )
        .groupBy(*SERIES_KEY)
        .agg(
            count(lagged).alias("n_pairs"),
            try_divide(covar_pop(current, lagged), var_pop(lagged)).alias("slope"),
            avg(lagged).alias("mean_earlier"),
            regr_avgy(current, lagged).alias("mean_later"),
            (F.min(lagged) < F.max(lagged)).alias("varies"),
            max_by(current, "trade_date").alias("newest"),
        )
        .where((col("n_pairs") >= min_pairs) & col("varies"))
        .withColumn("intercept", col("mean_later") - slope * col("mean_earlier"))
        .select(
            *SERIES_KEY,
            "n_pairs",
            "slope",
            "intercept",
            half_life.alias("half_life"),
            (col("intercept") + slope * col("newest")).alias("forecast"),
        )
    )


def fit_monthly_ridge(
    records: DataFrame, horizon: int = 5, penalty: float = 0.01, min_examples: int = 100
) -> DataFrame:
    """Fit a ridge regression of forward returns for each month, using outcomes known before it.

    Cross-products of all terms are pre-aggregated by the month in which the outcome became known.
    Each month's expanding training window then sums the earlier months' aggregates, so no example
    is read twice.
    """
    target = f"return_{horizon}"
    terms = [lit(1.0), *(col(name) for name in (*INDICATORS, target))]
    cross_products = [F.sum(x * y) for x, y in combinations_with_replacement(terms, 2)]
    outcome_month = month_start(
        lead("trade_date", horizon).over(record_series_window())
    )
    monthly_moments = (
        with_forward_returns(
            records.withColumn("outcome_month", outcome_month), [horizon]
        )
        .groupBy(
            month_start("trade_date").alias("month"),
            when(sum(terms).isNotNull(), col("outcome_month")).alias("known_in"),
        )
        .agg(array(*cross_products).alias("moments"))
    )

    known_moments = F.filter("sums", lambda x: x["known_in"] < col("month_start"))[
        "moments"
    ]
    training_moments = aggregate(
        known_moments,
        array_repeat(lit(0.0), len(cross_products)),
        lambda acc, x: zip_with(acc, x, lambda a, b: a + b),
    )
    fit_columns = ("intercept", *(f"w_{name}" for name in INDICATORS), "rmse")
    # Collecting into one row is safe: its size depends on the number of months, not of instruments.
    return (
        monthly_moments.agg(collect_list(struct("*")).alias("sums"))
        .select("sums", explode(array_distinct("sums.month")).alias("month_start"))
        .withColumn("moments", training_moments)
        .withColumn("n_train", col("moments")[0].cast("long"))
        .where(col("n_train") >= min_examples)
        .withColumn("fit", _solve_ridge("moments", len(terms), penalty))
        .select(
            "month_start",
            "n_train",
            *(col("fit")[i].alias(name) for i, name in enumerate(fit_columns)),
        )
    )


def _solve_ridge(moments_col: str, n_terms: int, penalty: float) -> Column:
    """Compute the intercept, weights and RMSE from the summed cross-products of (1, x, y)."""

    def solve(upper_triangle: np.ndarray) -> list[float]:
        moments = np.zeros((n_terms, n_terms))
        moments[np.triu_indices(n_terms)] = upper_triangle / upper_triangle[0]
        moments += np.triu(moments, 1).T
        means = moments[0, 1:]
        covariance = moments[1:, 1:] - np.outer(means, means)
        regularised_cov = covariance[:-1, :-1] + penalty * np.eye(n_terms - 2)
        weights = np.linalg.solve(regularised_cov, covariance[:-1, -1])
        residual = np.append(-weights, 1.0)
        return [
            means @ residual,
            *weights,
            np.sqrt(max(residual @ covariance @ residual, 0.0)),
        ]

    @pandas_udf("array<double>")
    def solve_batch(training_moments: pd.Series) -> pd.Series:
        return training_moments.map(solve)

    return solve_batch(moments_col)

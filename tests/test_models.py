"""Tests for models and approximate searches, using held-out data and known ground truth.

The random-walk price series are synthetic.
"""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, lit, when

from heatboard.models import anomalies, overheating, regimes
from heatboard.models.factor import compute_leading_factor
from heatboard.models.regimes import fit_regimes
from heatboard.operators.lookalikes import find_similar_pairs
from heatboard.plans.learning.jobs import indicator_regimes
from heatboard.schemas import INDICATORS
from heatboard.sources.tables import read_current_records
from heatboard.workspace import materialize
from tests.brute_force import check_job
from tests.compare import collect_rows
from tests.market import weekdays, write_tables

DAYS = weekdays(date(2023, 1, 2), date(2023, 12, 29))


def make_long_df(spark, **matrices: np.ndarray):
    """Build a DataFrame with one row per code and day from (n_codes, n_days) matrices."""
    n_codes, n_days = next(iter(matrices.values())).shape
    codes = np.repeat([f"{n:03d}" for n in range(n_codes)], n_days)
    columns = {name: matrix.ravel() for name, matrix in matrices.items()}
    pdf = pd.DataFrame(
        {"code": codes, "trade_date": DAYS[:n_days] * n_codes, **columns}
    )
    return materialize(spark.createDataFrame(pdf))


def test_forecast_beats_base_rate_on_holdout_set(spark, sample_dir):
    labeled_df = materialize(
        overheating.label_examples(read_current_records(spark, sample_dir))
    )
    train_df = labeled_df.where("known_on < '2022-03-01'")
    test_df = labeled_df.where("trade_date >= '2022-03-01'")
    scored_pdf = overheating.score_overheating(
        test_df, overheating.fit_overheating(train_df)
    ).toPandas()

    def log_loss(probability) -> float:
        return -np.log(np.where(scored_pdf.label, probability, 1 - probability)).mean()

    assert log_loss(scored_pdf.probability) <= 0.9 * log_loss(
        train_df.agg(avg("label")).first()[0]
    )


@pytest.mark.parametrize("n_rare", [0, 2, 5])
def test_outliers_are_assigned_separate_regimes(spark, n_rare):
    rsi = when(col("id") < n_rare, 10.0 * col("id")).otherwise(50.1)
    records_df = spark.range(60_000).withColumns(
        {**dict.fromkeys(INDICATORS, lit(0.1)), "rsi": rsi}
    )
    assigned_df = (
        fit_regimes(records_df).assign(records_df).select("rsi", "regime").distinct()
    )
    assert [row.regime for row in sorted(assigned_df.collect())] == list(
        range(n_rare + 1)
    )


def test_regimes_converge_to_compact_clusters_on_many_distinct_points(spark, tmp_path):
    rng = np.random.default_rng(11)
    points = rng.normal(size=(15_000, 7)) + rng.normal(size=(15_000, 1))
    points[:, INDICATORS.index("rsi")] = 50 + 10 * points[:, INDICATORS.index("rsi")]
    records = [
        (n, 1, str(n), "name", DAYS[0], 1.0, *point, None)
        for n, point in enumerate(points)
    ]
    data_dir = write_tables(tmp_path, {"archived_records": records})
    check_job(
        "indicator_regimes", collect_rows(indicator_regimes(spark, data_dir)), data_dir
    )


def test_fit_regimes_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(regimes, "MAX_PASSES", 1)
    monkeypatch.setattr(regimes, "SETTLED_SHARE", -1)
    with pytest.raises(ArithmeticError, match="did not settle"):
        fit_regimes(
            spark.range(50).withColumns(dict.fromkeys(INDICATORS, col("id") * 1.0))
        )


def test_detects_injected_anomalies_using_historical_profiles(spark):
    rng = np.random.default_rng(8)
    volatility = np.geomspace(0.003, 0.04, 20)[:, None]
    anomaly_types = np.zeros((20, len(DAYS)), dtype=int)
    anomaly_types[:, 170], anomaly_types[:, 220] = 1, 2
    log_close = (rng.normal(size=anomaly_types.shape) * volatility).cumsum(axis=1)
    bars_df = make_long_df(
        spark,
        close_price=np.exp(log_close + 14 * volatility * (anomaly_types == 1)),
        volume=np.exp(
            rng.normal(9, 0.3, anomaly_types.shape) + 6 * (anomaly_types == 2)
        ).astype(int),
    )
    features_df = materialize(anomalies.with_moves(bars_df))
    profiles_df = anomalies.fit_profiles(
        features_df.where(col("trade_date") < DAYS[150])
    )
    scored_df = anomalies.score_bars(
        features_df.where(col("trade_date") >= DAYS[150]), profiles_df
    )
    anomaly_counts_df = (
        scored_df.where("is_suspect").groupBy("trade_date", "reason").count()
    )
    assert sorted(map(tuple, anomaly_counts_df.collect())) == [
        (DAYS[170], "price", 20),
        (DAYS[220], "volume", 20),
    ]


def test_finds_similar_pairs_near_similarity_threshold(spark):
    rng = np.random.default_rng(9)
    base_returns = rng.normal(0, 0.01, (60, 120))
    returns = np.vstack(
        [base_returns, base_returns + rng.normal(0, 0.0046, base_returns.shape)]
    )
    returns[:, 0] = 0
    normalized = returns / np.linalg.norm(returns, axis=1, keepdims=True)
    expected = {
        (f"{a:03d}", f"{b:03d}")
        for a, b in np.argwhere(np.triu(normalized @ normalized.T, 1) >= 0.9)
    }
    bars_df = make_long_df(spark, close_price=(1 + returns).cumprod(axis=1))
    actual = {
        (row["code_a"], row["code_b"])
        for row in collect_rows(find_similar_pairs(bars_df))
    }
    assert 20 < len(expected) < 60
    assert actual <= expected and len(actual) >= 0.95 * len(expected)


def test_leading_factor_with_more_codes_than_dates(spark):
    rng = np.random.default_rng(10)
    changes = np.outer(rng.uniform(-1, 2, 90), rng.normal(size=8)) + rng.normal(
        size=(90, 8)
    )
    records_df = make_long_df(spark, change_pct=changes).withColumn(
        "universe_id", lit(1).cast("long")
    )
    actual_pdf = (
        compute_leading_factor(records_df, block_size=10).sort("code").toPandas()
    )
    eigenvalues, eigenvectors = np.linalg.eigh(np.corrcoef(changes))
    np.testing.assert_allclose(actual_pdf.explained_share, eigenvalues[-1] / 90)
    np.testing.assert_allclose(
        actual_pdf.loading, eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum())
    )

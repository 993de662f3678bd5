"""Train models. Scoring jobs save their model first, then score with the saved copy."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from heatboard.models import anomalies, factor, overheating, regimes, regression
from heatboard.operators.export import drop_incomplete
from heatboard.schemas import INDICATORS, RECORD_KEY
from heatboard.sources.store import publish
from heatboard.sources.tables import read_current_bars, read_current_records
from heatboard.workspace import materialize, resolve_output_dir

FORECAST_START_DATE = datetime.date(2022, 3, 1)


def overheat_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    forecast_from: datetime.date = FORECAST_START_DATE,
) -> DataFrame:
    """Predict the probability of overheating within five records.

    The model is trained only on outcomes known before `forecast_from`.
    """
    examples = materialize(
        overheating.label_examples(read_current_records(spark, data_dir))
    )
    weights = overheating.fit_overheating(
        examples.filter(col("known_on") < forecast_from)
    )
    model = publish(weights, f"{resolve_output_dir(spark, out_dir)}/model")
    holdout = examples.filter(col("trade_date") >= forecast_from)
    predictions = overheating.score_overheating(holdout, model)
    return predictions.select(*RECORD_KEY, "label", "probability")


def forward_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit a linear model of the five-day forward return each month, without look-ahead bias."""
    return regression.fit_monthly_ridge(read_current_records(spark, data_dir))


def series_reversion_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit mean reversion per instrument and forecast its deviation from the 25-bar average."""
    return regression.fit_reversion(read_current_records(spark, data_dir))


def indicator_regimes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster complete records into six indicator regimes, finer than the three statuses."""
    records = read_current_records(spark, data_dir).select(*RECORD_KEY, *INDICATORS)
    complete_records = materialize(drop_incomplete(records, INDICATORS))
    model_df = regimes.fit_regimes(complete_records).to_table(spark)
    model = regimes.Regimes.from_table(
        publish(model_df, f"{resolve_output_dir(spark, out_dir)}/model")
    )
    return model.assign(complete_records).select(*RECORD_KEY, "regime")


def universe_leading_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the leading common factor of each universe's returns and each code's loading."""
    return factor.compute_leading_factor(read_current_records(spark, data_dir))


def bad_bar_detector(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a baseline of price and volume moves per code and score every bar for anomalies."""
    moves = materialize(anomalies.with_moves(read_current_bars(spark, data_dir)))
    profiles = publish(
        anomalies.fit_profiles(moves), f"{resolve_output_dir(spark, out_dir)}/profiles"
    )
    return anomalies.score_bars(moves, profiles)

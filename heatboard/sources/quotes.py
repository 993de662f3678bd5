"""Fetch bars from a quote service, isolating failures per instrument."""

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    when,
)

from heatboard import schemas
from heatboard.functions.dates import run_timestamp
from heatboard.functions.numeric import finite_or_null
from heatboard.functions.text import ticker
from heatboard.operators.versions import dedup_latest, latest_values
from heatboard.workspace import materialize

ATTEMPT_ORDER = ("requested_at", "response_id")
PRICE_FIELDS = ("open_price", "high_price", "low_price", "close_price")
QUOTE_FIELDS = ("trade_date", *PRICE_FIELDS, "volume")

_QUOTE_ARROW_SCHEMA = pa.schema(
    [
        ("trade_date", pa.date32()),
        *((name, pa.float64()) for name in PRICE_FIELDS),
        ("volume", pa.int64()),
    ]
)

Fetcher = Callable[[str], pd.DataFrame]


def fetch_responses(
    instruments: DataFrame, fetch: Fetcher, parallelism: int = 5
) -> DataFrame:
    """Call `fetch(ticker)` on the executors and return rows in the `quote_responses` schema.

    `fetch` must return the `QUOTE_FIELDS` columns, oldest bar first; any exception is captured in
    that ticker's `error_text`. `parallelism` limits concurrent requests. Responses are materialized
    eagerly so that downstream actions or executor loss do not trigger repeat requests.
    """

    def fetch_ticker(symbol: str) -> pa.RecordBatch:
        bars, error = [], None
        try:
            history = fetch(symbol)
            if len(history):
                bars = pa.Table.from_pandas(
                    history, _QUOTE_ARROW_SCHEMA, preserve_index=False
                ).to_pylist()
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
        return pa.record_batch(
            {
                "ticker": [symbol],
                "error_text": pa.array([error], pa.string()),
                "bars": pa.array([bars], pa.list_(pa.struct(_QUOTE_ARROW_SCHEMA))),
            }
        )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(fetch_ticker, batch["ticker"].to_pylist())

    response_schema = (
        f"ticker string, error_text string, bars array<struct<{schemas.QUOTE_SCHEMA}>>"
    )
    tickers = instruments.select(ticker().alias("ticker")).repartition(
        parallelism, "ticker"
    )
    responses = tickers.mapInArrow(fetch_partition, response_schema).select(
        monotonically_increasing_id().alias("response_id"),
        "ticker",
        run_timestamp().alias("requested_at"),
        "error_text",
        "bars",
    )
    return materialize(responses)


def fetch_bars(
    instruments: DataFrame, fetch: Fetcher, parallelism: int = 5
) -> DataFrame:
    """Fetch bars for all instruments from a live service. See `explode_responses` for the output."""
    responses = fetch_responses(instruments, fetch, parallelism)
    return explode_responses(get_latest_responses(responses, instruments))


def get_latest_responses(responses: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return each instrument's latest response, with no fallback to an earlier one on failure."""
    latest_responses = dedup_latest(responses, ["ticker"], ATTEMPT_ORDER)
    instrument_tickers = instruments.select(
        "code", "sector_name", ticker().alias("ticker")
    )
    return instrument_tickers.join(latest_responses, "ticker")


def explode_responses(responses: DataFrame) -> DataFrame:
    """Return one row per bar with a 1-based `bar_no`, and one row per failure with `bar_no` 0."""
    bars = when(isnull("error_text"), col("bars"))
    return (
        responses.select("*", posexplode_outer(bars).alias("at", "bar"))
        .where(isnotnull("at") | isnotnull("error_text"))
        .select(
            "code",
            coalesce(col("at") + 1, lit(0)).alias("bar_no"),
            "ticker",
            "bar.trade_date",
            *(finite_or_null(f"bar.{name}").alias(name) for name in PRICE_FIELDS),
            "bar.volume",
            "error_text",
            "sector_name",
            "requested_at",
        )
    )


def extract_fetched_bars(responses: DataFrame) -> DataFrame:
    """Explode successful responses into bars, repartitioning by code first to shuffle fewer rows."""
    return explode_responses(
        responses.where(isnull("error_text")).repartition("code")
    ).drop("error_text")


def summarise_attempts(responses: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return the latest fetch outcome, attempt count and error count for each instrument."""
    n_bars = when(isnull("error_text"), array_size("bars"))
    outcome = (
        when(isnotnull("error_text"), "failed")
        .when(n_bars > 0, "ok")
        .otherwise("empty")
    )
    attempt_stats = (
        responses.select(
            "ticker", *ATTEMPT_ORDER, outcome.alias("outcome"), n_bars.alias("n_bars")
        )
        .distinct()
        .groupBy("ticker")
        .agg(
            latest_values(["outcome", "n_bars"], ATTEMPT_ORDER).alias("latest"),
            count("*").alias("n_attempts"),
            count_if(col("outcome") == "failed").alias("n_errors"),
            F.max(when(col("outcome") == "ok", col("requested_at"))).alias(
                "last_good_at"
            ),
        )
    )
    return (
        instruments.withColumn("ticker", ticker())
        .join(attempt_stats, "ticker", "left")
        .select(
            "code",
            "universe_id",
            "latest.outcome",
            "n_attempts",
            "n_errors",
            "latest.n_bars",
            "last_good_at",
        )
        .fillna({"outcome": "unanswered", "n_attempts": 0, "n_errors": 0, "n_bars": 0})
    )

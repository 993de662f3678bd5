"""Cross-sectional aggregates and rankings, within a universe or across the whole market."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    inline_outer,
    isnotnull,
    lag,
    lit,
    max_by,
    percentile_approx,
    struct,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from heatboard.functions.dates import month_start
from heatboard.functions.numeric import pct_change, ratio_or_zero
from heatboard.functions.rolling import cumulative_window
from heatboard.functions.signals import (
    OVERHEATED,
    UNDERVALUED,
    classify_status,
    is_overheated,
    status_counts,
)
from heatboard.operators.skew import top_n_per_group, with_ranks
from heatboard.schemas import INDICATORS, RECORD_KEY, SERIES_KEY

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# 2**14 HyperLogLog registers estimate a distinct count with a standard error below 1%.
SKETCH_BITS = 14


def measure_breadth(records: DataFrame) -> DataFrame:
    """Compute status and direction counts and the advance-decline line per universe and date."""
    window = Window.partitionBy("universe_id").orderBy("trade_date")
    return (
        records.withColumn("status", classify_status())
        .groupBy("universe_id", "trade_date")
        .agg(
            count("*").alias("n_codes"),
            *status_counts(OVERHEATED, UNDERVALUED),
            count_if(col("change_pct") > 0).alias("n_up"),
            count_if(col("change_pct") < 0).alias("n_down"),
            count_if(col("dev_75") > 0).alias("n_above_75"),
            avg("rsi").alias("mean_rsi"),
        )
        .withColumn(
            "advance_decline",
            F.sum(col("n_up") - col("n_down")).over(cumulative_window(window)),
        )
    )


def roll_up_statuses(records: DataFrame) -> DataFrame:
    """Aggregate signals over a cube of sector name and month; `grain` identifies the level.

    The cube duplicates its input for each grouping set, so records are pre-aggregated to monthly
    totals per code.
    """
    count_columns = ("n_overheated", "n_undervalued")
    monthly_totals = (
        records.withColumn("status", classify_status())
        .groupBy("sector_name", month_start("trade_date").alias("month_start"), "code")
        .agg(
            count("*").alias("n_records"),
            *status_counts(OVERHEATED, UNDERVALUED),
            F.sum("rsi").alias("rsi_total"),
            count("rsi").alias("rsi_count"),
        )
    )
    grain = get(lit(["name_month", "name", "month", "all"]), grouping_id().cast("int"))
    return (
        monthly_totals.cube("sector_name", "month_start")
        .agg(
            grain.alias("grain"),
            F.sum("n_records").alias("n_records"),
            count_distinct("code").alias("n_codes"),
            *(F.sum(name).alias(name) for name in count_columns),
            try_divide(F.sum("rsi_total"), F.sum("rsi_count")).alias("mean_rsi"),
        )
        .select(
            "grain",
            "sector_name",
            "month_start",
            "n_records",
            "n_codes",
            *count_columns,
            "mean_rsi",
        )
    )


def top_movers(records: DataFrame, k: int = 3) -> DataFrame:
    """Return the top k gainers and losers per universe and date, breaking ties by lowest code."""
    group_keys = ["universe_id", "trade_date", "side"]
    change = col("change_pct")
    side = when(change > 0, "gainer").otherwise("loser")
    movers = records.filter(change != 0).withColumn("side", side)
    return top_n_per_group(
        movers, group_keys, [F.abs(change).desc(), "code"], k, "rank_no"
    ).select(
        *group_keys, "rank_no", "code", "sector_name", "change_pct", "volume_ratio"
    )


def rank_monthly_returns(records: DataFrame) -> DataFrame:
    """Rank series by monthly return within each universe, with the month-over-month rank change."""
    window = Window.partitionBy(*SERIES_KEY).orderBy("month_start")

    def lag_one_month(column: str) -> Column:
        is_adjacent = lag("month_start").over(window) == add_months("month_start", -1)
        return when(is_adjacent, lag(column).over(window))

    returns = (
        records.filter(col("close_price") > 0)
        .groupBy(*SERIES_KEY, month_start("trade_date").alias("month_start"))
        .agg(max_by("close_price", "trade_date").alias("close"))
        .withColumn("return_pct", pct_change("close", lag_one_month("close")))
        .filter(isnotnull("return_pct"))
    )
    return (
        with_ranks(
            returns, ["universe_id", "month_start"], {"place": -col("return_pct")}
        )
        .select(
            *SERIES_KEY,
            "month_start",
            "return_pct",
            col("place.rank").cast("int").alias("rank_no"),
            col("place.peers").cast("int").alias("n_ranked"),
        )
        .withColumn("previous_rank", lag_one_month("rank_no"))
        .withColumn("rank_gain", col("previous_rank") - col("rank_no"))
    )


def percentile_ranks(
    records: DataFrame, indicators: Sequence[str] = ("rsi", "dev_25", "volume_ratio")
) -> DataFrame:
    """Compute each indicator's percent rank: the fraction of that date's other values below it."""
    scores = {name: col(name) for name in indicators}
    percent_ranks = [
        ratio_or_zero(col(name)["rank"] - 1, col(name)["peers"] - 1).alias(
            f"{name}_rank"
        )
        for name in indicators
    ]
    ranked = with_ranks(
        records.select(*RECORD_KEY, *indicators), ["trade_date"], scores
    )
    return ranked.select(*RECORD_KEY, *percent_ranks)


def monthly_quantiles(records: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Approximate each indicator's monthly quantiles to within a relative `rank_error`."""
    probabilities = list(QUANTILES.values())
    summaries = [
        struct(
            lit(name).alias("indicator"),
            count(name).alias("n_values"),
            percentile_approx(name, probabilities, int(1 / rank_error)).alias(
                "quantiles"
            ),
        )
        for name in INDICATORS
    ]
    return (
        records.groupBy(month_start("trade_date").alias("month_start"))
        .agg(array(*summaries).alias("summaries"))
        .select("month_start", inline_outer("summaries"))
        .filter(col("n_values") > 0)
        .withColumns({name: col("quantiles")[i] for i, name in enumerate(QUANTILES)})
        .drop("quantiles")
    )


def daily_code_sketches(records: DataFrame) -> DataFrame:
    """Build mergeable HyperLogLog sketches of all codes and of overheated codes for each date."""
    # Hash the codes first, because sketches ignore empty strings.
    code_hash = xxhash64("code")
    return records.groupBy("trade_date").agg(
        hll_sketch_agg(code_hash, SKETCH_BITS).alias("codes"),
        hll_sketch_agg(when(is_overheated(), code_hash), SKETCH_BITS).alias(
            "overheated"
        ),
    )


def estimate_distinct_codes(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into approximate distinct counts per day, week, month and year."""
    period_starts = {
        "day": col("trade_date"),
        **{grain: trunc("trade_date", grain) for grain in ("week", "month", "year")},
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
        for name in ("codes", "overheated")
    ]
    exploded = sketches.select("codes", "overheated", inline(array(*periods)))
    return exploded.groupBy("grain", "period_start").agg(*estimates)

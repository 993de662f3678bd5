"""Data quality checks on bars and records, to diagnose wrong or missing signals before publishing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_min,
    array_position,
    bool_or,
    call_function,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    equal_null,
    explode,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from heatboard.functions.dates import month_start
from heatboard.functions.signals import classify_status
from heatboard.operators.indicators import DEFAULT_PERIODS, bar_series_window
from heatboard.operators.skew import aggregate_with_single_shuffle, salted_join
from heatboard.operators.timeline import aggregate_runs, with_universe_date_axis
from heatboard.operators.versions import (
    clean_bars,
    current_bars,
    dedup_latest,
    latest_values,
    validate_records,
)
from heatboard.schemas import BAR_KEY, BAR_VERSION, RECORD_KEY, RECORD_VERSION
from heatboard.workspace import materialize

JUMP_FACTOR = 1.5


def profile_feed(deliveries: DataFrame, instruments: DataFrame) -> DataFrame:
    """Profile each code's deliveries for duplicates, revisions, late arrivals and missing values."""
    profile = aggregate_with_single_shuffle(
        clean_bars(deliveries), ["code"], _profile_codes
    )
    return profile.join(instruments, "code", "left").select(
        "code", isnotnull("universe_id").alias("is_listed"), *profile.columns[1:]
    )


def _profile_codes(deliveries: DataFrame) -> DataFrame:
    daily_stats = (
        deliveries.groupBy(*BAR_KEY, *BAR_VERSION, "close_price", "volume")
        .count()
        .groupBy(*BAR_KEY)
        .agg(
            F.sum("count").alias("n_rows"),
            count("*").alias("n_deliveries"),
            F.min("fetched_at").cast("date").alias("first_seen"),
            latest_values(["close_price", "volume"], BAR_VERSION).alias("bar"),
        )
    )
    return daily_stats.groupBy("code").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_deliveries").alias("n_deliveries"),
        count("*").alias("n_dates"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        count_if(col("n_deliveries") > 1).alias("n_revised"),
        count_if(col("first_seen") > col("trade_date")).alias("n_late"),
        count_if(isnull("bar.close_price")).alias("n_missing_close"),
        count_if(col("bar.close_price") <= 0).alias("n_nonpositive_close"),
        count_if(isnull("bar.volume")).alias("n_missing_volume"),
        count_if(col("bar.volume") == 0).alias("n_zero_volume"),
    )


def find_calendar_gaps(deliveries: DataFrame, instruments: DataFrame) -> DataFrame:
    """Find runs of universe trading days that an instrument is missing after its first bar."""
    dates_by_code = (
        deliveries.groupBy("code")
        .agg(collect_set("trade_date").alias("dates"))
        .join(instruments.select("code", "universe_id"), "code")
    )
    missing_dates = (
        with_universe_date_axis(dates_by_code, "dates")
        .withColumns({"first_date": array_min("dates"), "axis_end": array_max("axis")})
        .select(
            "*", posexplode(array_except("axis", "dates")).alias("missing_no", "day")
        )
        .filter(col("day") > col("first_date"))
    )
    # Gaps and islands: axis position minus position among missing dates is constant within a gap.
    gap_id = array_position("axis", col("day")) - col("missing_no")
    return (
        missing_dates.groupBy("code", "universe_id", gap_id.alias("gap"))
        .agg(
            F.min("day").alias("gap_start"),
            F.max("day").alias("gap_end"),
            count("*").alias("n_dates"),
            bool_or(col("day") == col("axis_end")).alias("is_open"),
        )
        .select("code", "gap_start", "gap_end", "universe_id", "n_dates", "is_open")
    )


def find_stale_prices(
    bars: DataFrame, min_bars: int = DEFAULT_PERIODS.rsi + 1
) -> DataFrame:
    """Find runs of unchanged closes, by default those long enough to leave the RSI undefined."""
    zero_volume_count = count_if(col("volume") == 0).alias("n_idle")
    return (
        aggregate_runs(bars, ["code"], "close_price", zero_volume_count)
        .withColumnRenamed("length", "n_bars")
        .filter((col("n_bars") >= min_bars) & isnotnull("close_price"))
        .select(
            "code",
            "start_date",
            "end_date",
            "n_bars",
            "close_price",
            "n_idle",
            "is_open",
        )
    )


def with_jump_kind(bars: DataFrame, factor: float = JUMP_FACTOR) -> DataFrame:
    """Add each positive close's `ratio` to the previous one, and a `kind` if it jumped by `factor`.

    A `spike` reverts on the next bar, which is labelled `return`. A `shift` persists, as after an
    unadjusted split. A jump on a code's latest bar is `unconfirmed`.
    """

    def differs_by_factor(left: str, right: str) -> Column:
        return (col(left) >= factor * col(right)) | (col(right) >= factor * col(left))

    lag_columns = {
        f"{prefix}_close": lag("close_price", offset).over(bar_series_window())
        for prefix, offset in (("earlier", 2), ("previous", 1), ("next", -1))
    }
    kind = (
        when(~differs_by_factor("earlier_close", "close_price"), "return")
        .when(isnull("next_close"), "unconfirmed")
        .when(~differs_by_factor("next_close", "previous_close"), "spike")
        .otherwise("shift")
    )
    jump_columns = {
        "ratio": col("close_price") / col("previous_close"),
        "kind": when(differs_by_factor("close_price", "previous_close"), kind),
    }
    return bars.withColumns(lag_columns).withColumns(jump_columns)


def find_price_jumps(bars: DataFrame, factor: float = JUMP_FACTOR) -> DataFrame:
    """Find bars whose close rose or fell from the previous close by a ratio of at least `factor`."""
    jumps = with_jump_kind(bars, factor).filter(isnotnull("kind"))
    return jumps.select(*BAR_KEY, "close_price", "previous_close", "ratio", "kind")


def reconcile_feeds(deliveries: DataFrame, backup_lines: DataFrame) -> DataFrame:
    """Return mismatches between the main feed and valid backup lines on the backup's dates."""
    backup = materialize(dedup_latest(backup_lines, BAR_KEY, ["line_id"]))
    # Collect the few backup dates as literals to avoid scanning the main feed's full history.
    backup_dates = backup.agg(collect_set("trade_date")).first()[0]
    main = current_bars(deliveries.filter(col("trade_date").isin(backup_dates)))
    main, backup = (
        feed.select(*BAR_KEY, struct("close_price", "volume").alias(name))
        for name, feed in (("main", main), ("backup", backup))
    )
    issue = (
        when(isnull("backup"), "only_main")
        .when(isnull("main"), "only_backup")
        .when(~equal_null("main.close_price", "backup.close_price"), "close")
        .when(~equal_null("main.volume", "backup.volume"), "volume")
    )
    return (
        main.join(backup, list(BAR_KEY), "full")
        .filter(issue.isNotNull())
        .select(
            *BAR_KEY,
            issue.alias("issue"),
            col("main.close_price").alias("main_close"),
            col("backup.close_price").alias("backup_close"),
            col("main.volume").alias("main_volume"),
            col("backup.volume").alias("backup_volume"),
        )
    )


def find_heavy_codes(deliveries: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Find codes with at least `min_share` of a month's rows, using a monthly frequent-items sketch.

    The estimation error is well under 10% of `min_share`. Codes up to 10% below the threshold are
    also returned to avoid false negatives.
    """
    relaxed_share = 0.9 * min_share
    sketch = call_function(
        "approx_top_k",
        col("code"),
        lit(int(2 / relaxed_share)),
        lit(int(200 / min_share)),
    )
    return (
        deliveries.groupBy(month_start("fetched_at").alias("month_start"))
        .agg(sketch.alias("frequent"), count("*").alias("month_rows"))
        .select(
            "month_start", inline("frequent").alias("code", "approx_rows"), "month_rows"
        )
        .filter(col("approx_rows") >= relaxed_share * col("month_rows"))
    )


def find_name_clashes(records: DataFrame) -> DataFrame:
    """Find names shared by multiple codes in a universe on one date, with their codes and dates."""
    name_key = ["universe_id", "sector_name"]
    name_date_key = ["universe_id", "sector_name", "trade_date"]

    def filter_to_duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
        duplicate_keys = df.groupBy(*keys).count().filter("count > 1")
        return salted_join(df, duplicate_keys, keys, ["code"], "left_semi")

    series = records.groupBy(*name_key, "code").agg(
        collect_list("trade_date").alias("dates")
    )
    candidates = filter_to_duplicate_keys(materialize(series), name_key)
    candidates = candidates.select(
        *name_key, "code", explode("dates").alias("trade_date")
    )
    return (
        filter_to_duplicate_keys(materialize(candidates), name_date_key)
        .groupBy(*name_key)
        .agg(
            sort_array(collect_set("code")).alias("codes"),
            size(collect_set("trade_date")).cast("long").alias("n_dates"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
        )
    )


def find_status_flips(versions: DataFrame) -> DataFrame:
    """Find records whose status differs between the first published version and the final one."""
    output_columns = ("record_id", "status", "rsi", "pct_b")
    return (
        validate_records(versions)
        .withColumn("status", classify_status())
        .groupBy(*RECORD_KEY)
        .agg(
            F.min(struct(*output_columns)).alias("first"),
            latest_values(output_columns, RECORD_VERSION).alias("final"),
        )
        .filter(col("first.status") != col("final.status"))
        .select(
            *RECORD_KEY,
            *(
                col(version)[name].alias(f"{version}_{name}")
                for version in ("first", "final")
                for name in output_columns
            ),
        )
    )

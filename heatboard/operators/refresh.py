"""Incremental refresh of indicator records."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_compact,
    array_except,
    array_min,
    arrays_zip,
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    datediff,
    equal_null,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    isnull,
    lead,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from heatboard.functions.rolling import unbounded_window
from heatboard.operators.export import (
    RECORDS_PER_CODE,
    as_of_date,
    attach_names,
    lookback_cutoff,
    is_complete,
    filter_to_lookback,
    select_latest_complete,
    to_records,
)
from heatboard.operators.indicators import bar_series_window, with_indicators
from heatboard.operators.skew import transform_by_skew
from heatboard.operators.versions import clean_bars, dedup_latest, dedup_latest_per_day
from heatboard.schemas import BAR_KEY, INDICATORS, MEASURES
from heatboard.workspace import stage_to_table

# Updates take precedence over bars from the initial load, regardless of timestamp.
MERGE_VERSION = ("is_update", "fetched_at", "arrival_id")

# Refresh state for each code with bars: the name its records are stored under (null if unlisted),
# its latest record's date and window start, the oldest bar in use, whether trimmed records still
# need to be backfilled, and the dates of all its stored records, newest first.
CODE_SUMMARY_SCHEMA = (
    "code string, sector_name string, last_bar_date date, newest_date date, newest_window date, "
    "oldest_window date, is_short boolean, held array<struct<trade_date date, window_start date>>"
)
RECORD_VALUES_SCHEMA = ", ".join(
    ["trade_date date", "window_start date", *(f"{name} double" for name in MEASURES)]
)
CODE_CHANGES_SCHEMA = f"{CODE_SUMMARY_SCHEMA}, fresh array<struct<{RECORD_VALUES_SCHEMA}>>, stale array<date>"

# Maximum number of changed codes to push down to the scan as an IN filter.
MAX_PUSHDOWN_CODES = 200

# Larger sets of codes are hashed into this many buckets to bound the broadcast size.
NUM_CODE_BUCKETS = 1 << 20


class RefreshScope(NamedTuple):
    """A plan's as-of date, whether any code is due, and the count and `sections` of changed codes."""

    as_of: Column
    is_due: bool
    n_touched: int
    sections: list[int]


def prepare_bars_for_merge(deliveries: DataFrame) -> DataFrame:
    """Return the latest row per bar of `daily_bars` or `bar_updates` in the common merge schema."""
    return dedup_latest_per_day(
        _to_merge_schema(deliveries), ["code"], MERGE_VERSION[1:]
    )


def plan_refresh(
    summaries: DataFrame, incoming_bars: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Add the current name and refresh `action` to each code's summary, without reading records.

    Codes with new or corrected bars `continue` from their last record before the change. Codes
    with a changed listing, a removed historical value or too few records `rebuild`, since trimmed
    records may need to be restored. All other codes `keep` the records that are still within the
    lookback.
    """
    changed_ranges = incoming_bars.groupBy("code").agg(
        F.min("trade_date").alias("changed_from"),
        F.max("trade_date").alias("changed_to"),
        F.min(when(~is_complete(["close_price", "volume"]), col("trade_date"))).alias(
            "gap"
        ),
    )
    is_relisted = ~equal_null("sector_name", "held_name")
    action = (
        when(
            is_relisted | col("is_short") | (col("gap") <= col("newest_date")),
            "rebuild",
        )
        .when(isnull("changed_from"), "keep")
        .otherwise("continue")
    )
    return (
        summaries.drop("held")
        .withColumnRenamed("sector_name", "held_name")
        .join(changed_ranges, "code", "full")
        .join(instruments.select("code", "sector_name"), "code", "left")
        .withColumn("last_bar_date", greatest("last_bar_date", "changed_to"))
        .withColumns({"action": action, "is_relisted": is_relisted})
    )


def filter_due_codes(plan: DataFrame, as_of: Column) -> DataFrame:
    """Filter the plan to codes that changed or have an expiring record."""
    return plan.filter(
        (col("action") != "keep") | (col("oldest_window") <= lookback_cutoff(as_of))
    )


def materialize_plan_with_scope(
    plan: DataFrame, section: Column
) -> tuple[DataFrame, RefreshScope]:
    """Stage the plan to a table and derive its scope from metrics observed during the write.

    Codes that only have expiring records need no bars, so they contribute no section.
    """
    is_changed = col("action") != "keep"
    latest_bar_date = F.max("last_bar_date")
    observation = Observation()
    observed_plan = plan.observe(
        observation,
        latest_bar_date.alias("as_of"),
        (F.min("oldest_window") <= lookback_cutoff(latest_bar_date)).alias(
            "some_expire"
        ),
        count_if(is_changed).alias("n_touched"),
        collect_set(when(is_changed, section)).alias("sections"),
    )
    staged_plan = stage_to_table(observed_plan)
    as_of, has_expired_records, n_changed, sections = observation.get.values()
    is_due = bool(n_changed or has_expired_records)
    return staged_plan, RefreshScope(
        lit(as_of).cast("date"), is_due, n_changed, sections
    )


def push_down_code_filter(
    bars: DataFrame, plan: DataFrame, scope: RefreshScope
) -> DataFrame:
    """Filter bars to the changed codes if there are few enough for predicate pushdown."""
    if scope.n_touched > MAX_PUSHDOWN_CODES:
        return bars
    changed_codes = plan.filter("action != 'keep'").select("code").collect()
    return bars.filter(col("code").isin([code for (code,) in changed_codes]))


def prefilter_bars(bars: DataFrame, resume_points: DataFrame) -> DataFrame:
    """Drop bars before the earliest `resume_at` in their code's bucket, without shuffling them."""
    bucket = pmod(xxhash64("code"), lit(NUM_CODE_BUCKETS))
    earliest = when(bool_and(isnotnull("resume_at")), F.min("resume_at"))
    bucket_cutoffs = resume_points.groupBy(bucket.alias("slot")).agg(
        earliest.alias("earliest")
    )
    is_in_range = expr("earliest IS NULL OR trade_date >= earliest")
    return bars.join(
        broadcast(bucket_cutoffs), (bucket == col("slot")) & is_in_range, "left_semi"
    )


def join_bars_from_resume_points(
    bars: DataFrame, resume_points: DataFrame
) -> DataFrame:
    """Join each code in `resume_points` to its bars from `resume_at` on, or all bars if it is null.

    A per-bucket date filter drops most unneeded bars before the shuffle.
    """
    return (
        prefilter_bars(bars, resume_points)
        .join(resume_points.hint("shuffle_hash"), "code")
        .filter("resume_at IS NULL OR trade_date >= resume_at")
    )


def with_resume_points(due: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add the stored records (`held`) and, for `continue` codes, the last one before the change.

    `resume_date` is that record's date and `resume_at` is its window start. Both are null if there
    is no such record, in which case the code is recomputed from all of its bars.
    """
    before_change = F.filter(
        "held", lambda record: record.trade_date < col("changed_from")
    )
    unchanged = when(expr("changed_from > newest_date"), col("held")).otherwise(
        before_change
    )
    resume_record = when(col("action") == "continue", get(unchanged, 0))
    return due.join(summaries.select("code", "held"), "code", "left").withColumns(
        {
            "resume_date": resume_record.trade_date,
            "resume_at": resume_record.window_start,
        }
    )


def find_earliest_resume_points(plan: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return each code's earliest `resume_at` across all batches of a backlog's `plan`.

    A batch only resumes before a code's last unchanged record if it introduces a gap or that record
    is trimmed in the meantime. Codes where either is possible need all their bars.
    """
    changed_codes = plan.filter((col("action") != "keep") & isnotnull("sector_name"))
    is_retained = datediff("last_bar_date", "resume_date") < RECORDS_PER_CODE
    resume_at = when(isnull("gap") & is_retained, col("resume_at"))
    return with_resume_points(changed_codes, summaries).select(
        "code", resume_at.alias("resume_at")
    )


def refresh_records(
    summaries: DataFrame, bars: DataFrame, due: DataFrame, as_of: Column
) -> DataFrame:
    """Compute the changes that make the `due` codes' records match a full export of `bars`.

    Returns each code's new summary, `fresh` records to upsert and `stale` dates to delete. `bars`
    uses the `prepare_bars_for_merge` schema and may contain several versions of a bar. A code that
    drops below a full set of records after a correction is flagged `is_short` and is due again.
    """
    action = col("action")
    due = stage_to_table(with_resume_points(due, summaries))
    changed_codes = due.filter((action != "keep") & isnotnull("sector_name"))
    required_bars = join_bars_from_resume_points(
        filter_to_lookback(bars, as_of),
        changed_codes.select("code", "sector_name", "resume_at"),
    )
    current_bars = dedup_latest(
        required_bars.repartition("code"), BAR_KEY, MERGE_VERSION
    )
    exported = select_latest_complete(
        with_indicators(current_bars), bar_series_window(), INDICATORS
    )
    sorted_records = sort_array(
        collect_list(struct("trade_date", "window_start", *MEASURES)), False
    )
    computed = (
        to_records(exported, "window_start")
        .groupBy("code")
        .agg(sorted_records.alias("computed"))
    )

    def is_still_valid(record: Column) -> Column:
        is_unchanged = (action == "keep") | (record.trade_date < col("resume_date"))
        return is_unchanged & (record.window_start > lookback_cutoff(as_of))

    def needs_upsert(record: Column) -> Column:
        # Before the first change, all complete records in the stored date range already exist.
        oldest_date, newest_date = (
            try_element_at("held", lit(index)).trade_date for index in (-1, 1)
        )
        is_stored = (size("held") > 0) & record.trade_date.between(
            oldest_date, newest_date
        )
        return (
            col("is_relisted") | (record.trade_date >= col("changed_from")) | ~is_stored
        )

    recomputed_dates = arrays_zip("computed.trade_date", "computed.window_start")
    target_dates = F.slice(
        concat(recomputed_dates, F.filter("held", is_still_valid)), 1, RECORDS_PER_CODE
    )
    needs_backfill = (
        isnotnull("resume_at")
        & (size("held") == RECORDS_PER_CODE)
        & (size("wanted") < RECORDS_PER_CODE)
        & (col("oldest_window") > lookback_cutoff(as_of))
    )
    return (
        due.join(computed, "code", "left")
        .withColumns({name: coalesce(name, array()) for name in ("computed", "held")})
        .withColumn("wanted", target_dates)
        .withColumn("is_short", needs_backfill)
        .select(
            "code",
            "sector_name",
            "last_bar_date",
            get("wanted", 0).trade_date.alias("newest_date"),
            get("wanted", 0).window_start.alias("newest_window"),
            array_min("wanted.window_start").alias("oldest_window"),
            "is_short",
            "wanted",
            F.filter("computed", needs_upsert).alias("fresh"),
            array_except("held.trade_date", "wanted.trade_date").alias("stale"),
        )
        .withColumnRenamed("wanted", "held")
    )


def compute_pending_changes(
    deliveries: DataFrame, updates: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Return one row per record that `updates` insert, delete or update, with the changed fields.

    Bars within the lookback are shuffled once, by code. The old export is computed for codes with
    updates or expiring bars, and the new export only for codes with updates.
    """
    old_as_of = as_of_date(deliveries)
    new_as_of = greatest(old_as_of, as_of_date(updates))
    trade_date = col("trade_date")
    new_cutoff = lookback_cutoff(new_as_of)
    all_bars = _to_merge_schema(deliveries).unionByName(_to_merge_schema(updates))
    recent_bars = all_bars.filter(
        trade_date > lookback_cutoff(coalesce(old_as_of, new_as_of))
    )
    partially_deduped = transform_by_skew(
        recent_bars,
        ["code"],
        lambda non_skewed: non_skewed,
        lambda skewed: dedup_latest(skewed, [*BAR_KEY, "is_update"], MERGE_VERSION[1:]),
    )
    old_and_new_bars = _expand_old_and_new_bars(
        attach_names(partially_deduped.repartition("code"), instruments), new_cutoff
    )

    series_window = Window.partitionBy("code", "side").orderBy("trade_date")
    exported = select_latest_complete(
        with_indicators(old_and_new_bars, series_window), series_window, INDICATORS
    )
    candidates = exported.filter(
        col("is_touched") | (col("window_start") <= new_cutoff)
    )
    measures_by_side = [
        any_value(when(col("side") == side, struct(*MEASURES)), True).alias(side)
        for side in ("old", "new")
    ]
    return _diff_records(
        to_records(candidates, "side").groupBy(*BAR_KEY).agg(*measures_by_side)
    )


def with_update_outcome(updates: DataFrame, initial_load: DataFrame) -> DataFrame:
    """Classify each update against the initial load as `inserted`, `confirmed` or `corrected`."""
    values = struct("close_price", "volume")
    outcome = (
        when(isnull("loaded"), "inserted")
        .when(col("loaded") == values, "confirmed")
        .otherwise("corrected")
    )
    # Semi join first: it can broadcast `updates`, whereas a left join cannot broadcast its left side.
    matched_bars = initial_load.join(updates, list(BAR_KEY), "left_semi")
    return (
        updates.join(
            matched_bars.select(*BAR_KEY, values.alias("loaded")), list(BAR_KEY), "left"
        )
        .withColumn("outcome", outcome)
        .drop("loaded")
    )


def _to_merge_schema(deliveries: DataFrame) -> DataFrame:
    is_update = "update_id" in deliveries.columns
    renamed = deliveries.withColumnRenamed(
        "update_id" if is_update else "bar_id", "arrival_id"
    )
    return clean_bars(renamed).withColumn("is_update", lit(is_update))


def _expand_old_and_new_bars(versions: DataFrame, new_cutoff: Column) -> DataFrame:
    """Emit each bar version once per `side` (old or new) on which it is current and required."""
    code_window = Window.partitionBy("code").orderBy("trade_date", *MERGE_VERSION)
    trade_date = col("trade_date")
    is_update = col("is_update")
    has_updates = col("is_touched")
    window_columns = {
        "is_last": ~equal_null(lead(trade_date).over(code_window), trade_date),
        "precedes_update": lead(is_update, 1, False).over(code_window),
        "is_touched": F.max(is_update).over(unbounded_window(code_window)),
        "first_day": F.min(trade_date).over(unbounded_window(code_window)),
    }
    is_old = ~is_update & (col("is_last") | col("precedes_update"))
    sides = array(
        when(is_old & (has_updates | (col("first_day") <= new_cutoff)), "old"),
        when(col("is_last") & has_updates & (trade_date > new_cutoff), "new"),
    )
    exploded = versions.withColumns(window_columns).withColumn("side", explode(sides))
    return exploded.filter(isnotnull("side"))


def _diff_records(records: DataFrame) -> DataFrame:
    changed_fields = [
        when(col("old")[name] != col("new")[name], name) for name in MEASURES
    ]
    change_kind = (
        when(isnull("old"), "insert")
        .when(isnull("new"), "delete")
        .when(col("old") != col("new"), "update")
    )
    return records.filter(change_kind.isNotNull()).select(
        *BAR_KEY,
        change_kind.alias("change_kind"),
        array_compact(array(*changed_fields)).alias("changed_fields"),
        col("old.close_price").alias("old_close"),
        col("new.close_price").alias("new_close"),
        col("old.rsi").alias("old_rsi"),
        col("new.rsi").alias("new_rsi"),
    )

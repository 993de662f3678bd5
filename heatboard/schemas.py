"""Input table schemas and column groups shared across jobs."""

INDICATORS = ("change_pct", "dev_5", "dev_25", "dev_75", "rsi", "pct_b", "volume_ratio")
MEASURES = ("close_price", *INDICATORS)
RECORD_FIELDS = ("code", "sector_name", "trade_date", *MEASURES, "updated_at")

BAR_KEY = ("code", "trade_date")
SERIES_KEY = ("universe_id", "code")
RECORD_KEY = ("universe_id", "code", "trade_date")

# Deduplication order: for each key, the row with the highest values in these columns is current.
BAR_VERSION = ("fetched_at", "bar_id")
RECORD_VERSION = ("updated_at", "record_id")

BAR_SCHEMA = "code string, trade_date date, close_price double, volume bigint"
MERGED_BAR_SCHEMA = (
    f"{BAR_SCHEMA}, is_update boolean, fetched_at timestamp_ntz, arrival_id bigint"
)
QUOTE_SCHEMA = (
    "trade_date date, open_price double, high_price double, low_price double, "
    "close_price double, volume bigint"
)
RECORD_SCHEMA = (
    "code string, sector_name string, trade_date date, close_price double, change_pct double, "
    "dev_5 double, dev_25 double, dev_75 double, rsi double, pct_b double, volume_ratio double, "
    "updated_at timestamp_ntz"
)

TABLE_SCHEMAS = {
    "universes": "universe_id bigint, title string, page_id bigint",
    "instruments": "code string, sector_name string, universe_id bigint",
    "daily_bars": f"bar_id bigint, {BAR_SCHEMA}, fetched_at timestamp_ntz",
    "bar_updates": f"update_id bigint, {BAR_SCHEMA}, fetched_at timestamp_ntz",
    "quote_responses": (
        "response_id bigint, ticker string, requested_at timestamp_ntz, error_text string, "
        f"bars array<struct<{QUOTE_SCHEMA}>>"
    ),
    "bar_lines": "line_id bigint, file_name string, raw_line string",
    "archived_records": f"record_id bigint, universe_id bigint, {RECORD_SCHEMA}",
    "record_files": "file_id bigint, universe_id bigint, written_at timestamp_ntz, body string",
    "corporate_actions": (
        "action_id bigint, code string, ex_date date, split_factor double, "
        "announced_at timestamp_ntz"
    ),
}

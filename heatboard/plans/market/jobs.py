"""Market breadth, leadership, performance and correlation jobs."""

from pyspark.sql import DataFrame, SparkSession

from heatboard.operators import correlation, cross_section, performance
from heatboard.operators.export import as_of_date
from heatboard.operators.lookalikes import find_similar_pairs
from heatboard.operators.versions import priced_bars, validate_records
from heatboard.sources.store import publish
from heatboard.sources.tables import read_current_records, read_priced_bars, read_table
from heatboard.workspace import resolve_output_dir


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market breadth and signal counts per universe and day."""
    return cross_section.measure_breadth(read_current_records(spark, data_dir))


def status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up signal counts by sector name and month, with subtotals and a grand total."""
    return cross_section.roll_up_statuses(read_current_records(spark, data_dir))


def daily_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top three gainers and losers per universe and trading day."""
    return cross_section.top_movers(read_current_records(spark, data_dir))


def sector_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each universe's sectors by monthly return to track sector rotation."""
    return cross_section.rank_monthly_returns(read_current_records(spark, data_dir))


def indicator_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market-wide percentile ranks of each record's RSI, medium trend and volume."""
    return cross_section.percentile_ranks(read_current_records(spark, data_dir))


def indicator_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each indicator's monthly quantiles to show how extreme the thresholds are."""
    return cross_section.monthly_quantiles(read_current_records(spark, data_dir))


def overheated_codes_approx(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate how many codes were ever reported overheated per day, week, month and year."""
    records = validate_records(read_table(spark, data_dir, "archived_records"))
    path = f"{resolve_output_dir(spark, out_dir)}/daily_sketches"
    sketches = publish(cross_section.daily_code_sketches(records), path)
    return cross_section.estimate_distinct_codes(sketches)


def trailing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's 1, 3, 6, 12 and 24-month returns, ranked within its universe."""
    deliveries = read_table(spark, data_dir, "daily_bars")
    instruments = read_table(spark, data_dir, "instruments")
    as_of = as_of_date(deliveries)
    return performance.rank_trailing_returns(
        priced_bars(deliveries), instruments, as_of
    )


def universe_composite_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an equal-weight index per universe, chain-linked to handle constituent changes."""
    instruments = read_table(spark, data_dir, "instruments")
    return performance.build_composite_index(
        read_priced_bars(spark, data_dir), instruments
    )


def benchmark_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each code's relative strength and rolling beta against the market benchmark."""
    return performance.compare_to_benchmark(read_table(spark, data_dir, "daily_bars"))


def pair_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the instruments of each universe."""
    return correlation.correlate_pairs(read_current_records(spark, data_dir))


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster correlated instruments to identify redundant signals."""
    return correlation.cluster_codes(read_current_records(spark, data_dir))


def correlation_spanning_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the maximum spanning tree of each universe's correlation graph."""
    return correlation.spanning_trees(read_current_records(spark, data_dir))


def lookalike_series_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes across the market with near-identical returns, such as secondary listings."""
    return find_similar_pairs(read_priced_bars(spark, data_dir))

"""Export records directly from quote service responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, isnotnull

from heatboard.operators.export import records_from_quotes
from heatboard.sources import quotes
from heatboard.sources.record_json import write_records
from heatboard.sources.store import VersionedOutput, publish
from heatboard.workspace import materialize


def export_responses(
    responses: DataFrame, instruments: DataFrame, out_dir: str
) -> DataFrame:
    """Write records from the latest responses to `export` and failed codes to `errors`.

    Returns the exported records.
    """
    latest_responses = materialize(quotes.get_latest_responses(responses, instruments))
    failures = latest_responses.filter(isnotnull("error_text")).select(
        "code", "ticker", "error_text"
    )
    publish(failures, f"{out_dir}/errors")
    records = materialize(
        records_from_quotes(quotes.extract_fetched_bars(latest_responses))
    )
    export = VersionedOutput(records.sparkSession, f"{out_dir}/export")
    write_records(records, export, tie_break=[desc("bar_no")])
    return records

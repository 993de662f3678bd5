"""Per-series streaming state, stored in a table instead of a per-key stateful function.

A stateful function receives all rows for a key in one task. With a table, a batch can first be
reduced to one row per series and date, so a skewed code stays distributed across all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, inline, sort_array, struct
from pyspark.sql.types import StructType

from heatboard.operators.export import tail_per_series
from heatboard.sources.store import KeyedTable


class SeriesTailStore:
    """The latest `length` rows of each series. A batch reads and writes only its own series."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        length: int,
    ):
        row_schema = StructType.fromDDL(schema)
        self.key = list(key)
        self.length = length
        self.values = [
            "trade_date",
            *(name for name in row_schema.names if name not in (*key, "trade_date")),
        ]
        key_schema, value_schema = (
            StructType([row_schema[name] for name in names])
            for names in (key, self.values)
        )
        state_schema = (
            f"{key_schema.toDDL()}, newest_first array<{value_schema.simpleString()}>"
        )
        self.table = KeyedTable(spark, path, state_schema, key)

    def of(self, batch_df: DataFrame) -> DataFrame:
        """Return the stored rows for the series present in `batch_df`."""
        batch_keys_df = batch_df.select(*self.key).distinct()
        state_df = self.table.read(
            lambda df: df.join(batch_keys_df, self.key, "left_semi")
        )
        return state_df.select(*self.key, inline("newest_first"))

    def save(self, df: DataFrame, label: str) -> None:
        """Replace the tails of the series in `df`, which must have one row per series and date."""
        tail_array = sort_array(collect_list(struct(*self.values)), asc=False)
        tails_df = tail_per_series(df, self.length, self.key)
        self.table.upsert(
            tails_df.groupBy(*self.key).agg(tail_array.alias("newest_first")), label
        )

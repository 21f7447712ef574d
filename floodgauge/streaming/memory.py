"""Per-key streaming state that can't be expressed as a plain aggregation of the input.

The batch handler computes the new state and writes it to a small directory. The same query reads
that directory as a second source and aggregates it to keep the latest row per key. The state thus
lives in Spark's state store, and a batch loads only the keys it contains, regardless of the total
state size. Input rows reach the handler unshuffled, so hot keys are pre-aggregated in each task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit, max_by
from pyspark.sql.types import StructType

from floodgauge.sources.versioned import VersionedTable


class KeyedStateStore:
    """Stores one row per key with the given `schema`. `table` retains only two batches of updates."""

    def __init__(self, table: VersionedTable, key: Sequence[str], schema: StructType):
        self._saved = table
        self._key = list(key)
        self._layout = schema
        table.folder.make_folder()

    def beside(self, stream: DataFrame) -> DataFrame:
        """Union the stream's rows, marked `is_new`, with the stored state for their keys.

        Requires update output mode. Newly saved rows are emitted again in the next batch.
        """
        schema = StructType(list(self._layout)).add("saved_in", "long")
        state_updates = stream.sparkSession.readStream.schema(schema).parquet(
            str(self._saved.folder)
        )
        value_columns = [name for name in self._layout.names if name not in self._key]
        latest_state = (
            state_updates.unionByName(
                stream.select(self._key), allowMissingColumns=True
            )
            .groupBy(self._key)
            .agg(
                F.max("saved_in").alias("last_saved"),
                *(max_by(name, "saved_in").alias(name) for name in value_columns),
            )
            .filter(isnotnull("last_saved"))
            .select(*self._layout.names, lit(False).alias("is_new"))
        )
        new_rows = stream.withColumn("is_new", lit(True))
        return new_rows.unionByName(latest_state, allowMissingColumns=True)

    def save(self, df: DataFrame, batch_id: int) -> None:
        """Save state for subsequent batches. Must not be called for a batch with no new rows."""
        state_updates = df.select(
            *self._layout.names, lit(batch_id).cast("long").alias("saved_in")
        )
        self._saved.replace(state_updates, batch_id, keep_previous=True)

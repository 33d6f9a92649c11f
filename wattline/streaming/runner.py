"""Run a streaming query that writes its micro-batches with foreachBatch."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming query.

    If ``every`` is unset, the query processes all available data and stops.
    ``checkpoint`` must be a directory accessible to all executors.
    """

    checkpoint: str
    every: timedelta | None = None

    def start(
        self, df: DataFrame, write_fn: Callable[[DataFrame, str], None]
    ) -> StreamingQuery:
        """Start the query, passing each micro-batch and its unique batch key to ``write_fn``.

        The last micro-batch may be replayed after a restart.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is stored in the checkpoint, so it changes exactly when batch IDs reset.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            write_fn(batch_df, f"{query_id or self.checkpoint}:{batch_id}")

        trigger = (
            {"processingTime": f"{self.every.total_seconds():f} seconds"}
            if self.every
            else {"availableNow": True}
        )
        writer = df.writeStream.option(
            "checkpointLocation", f"{self.checkpoint}/progress"
        )
        return writer.foreachBatch(write_batch).trigger(**trigger).start()

    def memory(self, name: str) -> str:
        """Return a path under the checkpoint directory for state that must persist across restarts."""
        return f"{self.checkpoint}/{name}"

"""Write a streaming aggregation to a keyed table and quarantine invalid rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cohortspark.operators.staging import create_small_dataframe
from cohortspark.sources import folders
from cohortspark.sources.stored import KeyedTable


@dataclass(frozen=True)
class LiveTable:
    """A table fed by `state`, a streaming aggregation by `key`. `rejected` streams invalid rows with a reason.

    Each micro-batch upserts the full current row for every updated key, so replaying a batch after a restart
    is idempotent. The quarantine uses a file sink, which has exactly-once semantics.
    If `present` names a boolean column of `state`, the table contains only the keys where it is true.
    """

    name: str
    key: Sequence[str]
    state: DataFrame
    rejected: DataFrame | None = None
    present: str | None = None

    def table(self, output: str) -> KeyedTable:
        return KeyedTable(self.state.sparkSession, output, self.name, key=self.key)

    @contextmanager
    def running(
        self, output: str, every: str | None = None
    ) -> Iterator[list[StreamingQuery]]:
        """Start the queries from their checkpoints in `output`, and stop them when the block exits.

        `every` is a trigger interval such as "5 minutes". Without it, the queries process available data and stop.
        """
        table = self.table(output)
        state_writer = self.state.writeStream.outputMode("update")
        writers = {
            self.name: state_writer.foreachBatch(
                lambda batch_df, _: table.upsert(batch_df, self.present)
            )
        }
        if self.rejected is not None:
            quarantine_name = f"{self.name}_quarantine"
            quarantine_writer = self.rejected.writeStream.format("parquet")
            writers[quarantine_name] = quarantine_writer.option(
                "path", folders.join_path(output, quarantine_name)
            )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with ExitStack() as stack:
            queries = []
            for name, writer in writers.items():
                checkpoint_path = folders.join_path(output, "progress", name)
                queries.append(
                    writer.option("checkpointLocation", checkpoint_path)
                    .trigger(**trigger)
                    .start()
                )
                stack.callback(queries[-1].stop)
            yield queries

    def catch_up(self, output: str | None = None) -> DataFrame:
        """Process all new data since the last checkpoint in `output`, and return the stored table."""
        spark = self.state.sparkSession
        output = output or folders.new_run_folder(spark, self.name)
        with self.running(output) as queries:
            for query in queries:
                query.awaitTermination()
        table = self.table(output)
        stored_columns = [name for name in self.state.columns if name != self.present]
        return (
            table.read()
            if table.exists()
            else create_small_dataframe(
                spark, [], self.state.select(stored_columns).schema
            )
        )

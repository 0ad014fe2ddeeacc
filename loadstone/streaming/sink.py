"""Exactly-once streaming sink for mutable tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loadstone.operators.transforms import Transform
from loadstone.storage.scratch import materialize, scratch_scope
from loadstone.targets import MutableTarget

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


def write_stream(
    stream_df: DataFrame,
    target: MutableTarget,
    checkpoint_location: str,
    *,
    prepare: Transform | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start writing the new or updated rows of each micro-batch to ``target``.

    ``prepare`` may filter each batch, but must preserve its columns. The table is created if missing.

    The query processes all available data and stops, or keeps polling if given a trigger ``interval``
    such as "1 minute". Restarting with the same ``checkpoint_location`` resumes the query. Spark may
    then replay the last batch; the table's receipts record whether it was already committed.
    """
    spark = stream_df.sparkSession
    table = target.open(spark)
    if not table.exists():
        table.create(stream_df.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        receipt = (
            batch_df.sparkSession.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY),
            str(batch_id),
        )
        if table.has_receipt(receipt):
            # A replayed batch must still be fully evaluated for Spark to commit the query's state.
            batch_df.write.format("noop").mode("overwrite").save()
            return
        with scratch_scope(spark):
            df = batch_df.transform(prepare) if prepare else batch_df
            # Run merges in the caller's session, because Spark disables AQE in a stateful query's session.
            target.write_to(
                table, materialize(df, spark) if target.rereads_rows else df, receipt
            )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_location
    )
    return writer.trigger(**trigger).foreachBatch(write_batch).start()

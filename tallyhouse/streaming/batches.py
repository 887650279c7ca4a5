"""Apply streaming micro-batches to a store with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.operators.relational import empty_frame
from tallyhouse.sources.catalog import publish
from tallyhouse.sources.store import Draft, Release, Store

# Approximate input size per micro-batch; a batch always contains at least one file.
BATCH_BYTES = 64 * 1024**3


def process_micro_batches(
    stream: DataFrame,
    store: Store,
    stream_name: str,
    apply_batch: Callable[[Draft, DataFrame], None],
) -> Release:
    """Publish one release per available micro-batch and return the latest release.

    The batch ID is committed atomically with the batch's changes. If the job stops after that commit but before
    Spark checkpoints the batch, the replayed batch is detected and skipped.
    """
    batch_id_key = f"{stream_name}_batch"

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        draft = store.draft()
        if batch_id < draft.notes.get(batch_id_key, batch_id):
            raise RuntimeError(
                f"the checkpoint of {stream_name} is behind the tables in {store.root}"
            )
        if batch_id != draft.notes.get(batch_id_key):
            apply_batch(draft, batch)
            draft.notes[batch_id_key] = batch_id
            publish(draft)

    writer = stream.writeStream.foreachBatch(publish_batch).trigger(availableNow=True)
    writer.start(
        checkpointLocation=f"{store.root}/streams/{stream_name}"
    ).awaitTermination()
    if batch_id_key not in store.current().notes:
        # No input has arrived yet. Publish an empty batch so that the tables exist for readers.
        publish_batch(empty_frame(store.spark, stream.schema.toDDL()), -1)
    return store.current()

"""Start streaming queries with their checkpoints stored in the lake."""

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wattlake.sources.lake import Lake


def start(
    writer: DataStreamWriter, lake: Lake, name: str, every: str | None
) -> StreamingQuery:
    """Start a checkpointed query with `every` as its trigger interval, such as '1 minute'.

    If no interval is given, process all available data and stop.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", lake.progress(name))
        .trigger(**trigger)
        .start()
    )

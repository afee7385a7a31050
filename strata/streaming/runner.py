"""Run a stream over what is available, then stop; surface failures."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Start a query that processes every available input, then stops.

    The checkpoint remembers what earlier runs processed, so each input lands once.
    """
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query; raise the first failure after all have stopped."""
    errors = []
    for q in queries:
        try:
            q.awaitTermination()
        except Exception as exc:  # re-raised below once every query has finished
            errors.append(exc)
    if errors:
        raise errors[0]

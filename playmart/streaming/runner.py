"""Exactly-once delivery of micro-batches to a warehouse."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playmart.operators.joins import unknown_to
from playmart.schemas import Table
from playmart.scratch import materialize
from playmart.sinks.changes import Change, append
from playmart.sinks.warehouse import Warehouse
from playmart.sources import files, listing


def start_stream(
    name: str,
    source: DataFrame,
    warehouse: Warehouse,
    build_changes: Callable[[DataFrame], Iterable[Change]],
    interval: str | None = None,
    *,
    cache: bool = False,
    stateful: bool = False,
    before_batch: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Start a query that commits each micro-batch's changes atomically with its batch ID.

    Spark replays the last batch after a crash; it is skipped if already committed. The checkpoint
    is stored inside the warehouse so that the two are always retained or lost together.

    ``cache`` helps when batches are parsed from text or feed many tables; rereading Parquet two
    or three times is cheaper than caching it. Set ``stateful`` when ``source`` is a streaming
    aggregation, whose batches contain the updated rows.
    """
    progress_key = f"stream/{name}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        committed_batches = warehouse.progress(progress_key)
        if batch_id == committed_batches - 1:
            if stateful:
                # The replayed batch must still be evaluated to update the state store.
                batch.write.format("noop").mode("append").save()
            return
        if batch_id != committed_batches:
            raise RuntimeError(
                f"The checkpoint of {name} is at batch {batch_id}, "
                f"but {warehouse.root} holds {committed_batches} batches."
            )
        if before_batch:
            before_batch()
        try:
            changes = build_changes(batch.persist() if cache else batch)
            warehouse.commit(*changes, progress={progress_key: batch_id + 1})
        finally:
            batch.unpersist()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        source.writeStream.foreachBatch(commit_batch)
        .outputMode("update" if stateful else "append")
        .option("checkpointLocation", f"{warehouse.root}/_checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )


def start_json_stream(
    name: str,
    folder: str,
    warehouse: Warehouse,
    parse: Callable[[DataFrame], DataFrame],
    build_changes: Callable[[DataFrame], Iterable[Change]],
    interval: str | None = None,
    *,
    by_line: bool,
) -> StreamingQuery:
    """Stream each ``.json`` file in a folder exactly once, parsed whole or ``by_line``.

    Files that Spark's file source skips are loaded in separate commits that also record their
    paths. The folder is scanned for them at startup and, with an ``interval``, before every batch.
    """
    if files.is_archive(folder):
        raise ValueError(
            "An archive cannot be streamed, since its parts may divide a file."
        )
    spark = warehouse.spark
    processed_table = Table(f"{name}_overlooked", {"path": "string"})
    read_stream = files.stream_lines if by_line else files.stream_files
    read_files = listing.lines_of if by_line else listing.with_bodies

    def load_hidden_files() -> None:
        hidden_files = files.list_hidden_files(spark, folder, ".json")
        if hidden_files is not None:
            new_files = materialize(
                unknown_to(hidden_files, warehouse.read(processed_table), ["path"]),
                "overlooked",
            )
            if not new_files.isEmpty():
                repartitioned = new_files.repartition(
                    spark.sparkContext.defaultParallelism
                )
                parsed = materialize(
                    parse(read_files(repartitioned, folder)), "overlooked"
                )
                warehouse.commit(
                    *build_changes(parsed), append(processed_table, new_files)
                )

    load_hidden_files()
    return start_stream(
        name,
        parse(read_stream(spark, folder, ".json")),
        warehouse,
        build_changes,
        interval,
        cache=True,
        before_batch=load_hidden_files if interval else None,
    )

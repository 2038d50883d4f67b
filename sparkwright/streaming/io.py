"""Stream sources, sinks and the runner.

Sinks are restart-safe:

* ``file`` sinks (``archive``) use Spark's file sink, whose metadata log makes each
  micro-batch visible exactly once.
* ``versioned`` sinks write every micro-batch from ``foreachBatch`` into its own
  ``batch_id=N`` folder with overwrite, so a batch replayed after a failure replaces
  its own output instead of adding to it. Readers then take, per key, the row of the
  latest batch (``update`` mode) or the latest whole snapshot (``complete`` mode).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkwright.session import is_folder, run_path
from sparkwright.sources.schemas import SCHEMAS

BATCH_INTERVAL = "2 seconds"


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one raw table of ``data_dir`` with its declared schema.

    The table is either a folder ``<name>.parquet/`` of part files, streamed as they
    arrive, or a single file ``<name>.parquet`` next to other tables, picked out of the
    folder by a file-name filter. A micro-batch takes all files that have arrived;
    ``max_files_per_trigger`` limits it where that is too much at once.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    table = f"{data_dir.rstrip('/')}/{name}.parquet"
    if is_folder(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def folder_stream(spark: SparkSession, path: str, name: str, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every file arriving in ``path`` with the declared schema of dataset ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name]).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def line_stream(spark: SparkSession, fmt: str = "socket", **options: str) -> DataFrame:
    """Stream of text lines, e.g. ``line_stream(spark, host=..., port=...)`` for a socket
    (with ``includeTimestamp`` giving an arrival-time column) or ``fmt='text', path=...``."""
    reader = spark.readStream.format(fmt)
    if fmt == "socket":
        options = {"includeTimestamp": "true", **options}
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def _trigger(writer, trigger: str | None):
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def run(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for a query: to the end of the input for ``availableNow``, else until stopped."""
    if timeout_s is None:
        query.awaitTermination()
    else:
        query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query


def drain(query: StreamingQuery) -> StreamingQuery:
    """Let a running query process everything its sources hold now, then stop it.

    For bounded inputs run on a processing-time trigger: micro-batches keep their interval
    and the query ends once the input is consumed.
    """
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


def finish(query: StreamingQuery, trigger: str | None, keep_running: bool = False) -> StreamingQuery:
    """``run`` for ``availableNow`` queries (``trigger=None``), ``drain`` for interval triggers.

    With ``keep_running`` an interval query goes on until it is stopped from elsewhere.
    """
    return run(query) if trigger is None or keep_running else drain(query)


def places(spark: SparkSession, name: str, path: str | None, checkpoint: str | None) -> tuple[str, str]:
    """Output and checkpoint folders of a job: the given ones, to resume it there, or new ones."""
    base = run_path(spark, name)
    return path or f"{base}/out", checkpoint or f"{base}/checkpoint"


def archive(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
            trigger: str | None = BATCH_INTERVAL, name: str | None = None) -> StreamingQuery:
    """Append every row to files under ``path``; exactly once across restarts.

    ``trigger`` is the micro-batch interval; ``None`` processes what is available and stops.
    """
    writer = (stream.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", path))
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, trigger).start()


def write_text_stream(stream: DataFrame, column: str, path: str, checkpoint: str,
                      trigger: str | None = BATCH_INTERVAL) -> StreamingQuery:
    """Append one text line per row (the value of ``column``) to files under ``path``."""
    return archive(stream.select(F.col(column).cast("string").alias("value")), path, checkpoint,
                   fmt="text", trigger=trigger)


def for_each_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                   output_mode: str = "append", trigger: str | None = BATCH_INTERVAL) -> StreamingQuery:
    """Call ``fn(batch_df, batch_id)`` for every micro-batch; make ``fn`` idempotent on the id."""
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(fn)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def console(stream: DataFrame, output_mode: str = "update", rows: int = 20,
            trigger: str | None = BATCH_INTERVAL) -> StreamingQuery:
    """Print each micro-batch's output on the driver console (for watching a live stream)."""
    writer = (stream.writeStream.format("console").outputMode(output_mode)
              .option("numRows", rows).option("truncate", "false"))
    return _trigger(writer, trigger).start()


def write_versioned(df: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch into its own folder, replacing a replay of the same batch."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def versioned(stream: DataFrame, path: str, checkpoint: str, output_mode: str = "update",
              trigger: str | None = BATCH_INTERVAL,
              transform: Callable[[DataFrame, int], DataFrame] | None = None) -> StreamingQuery:
    """Run ``stream`` in ``output_mode`` and keep every micro-batch's output under ``path``.

    ``transform`` (optional) maps each micro-batch before it is written, e.g. to rank it.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if transform is None:
            write_versioned(batch, batch_id, path)
            return
        batch.persist()
        write_versioned(transform(batch, batch_id), batch_id, path)
        batch.unpersist()

    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def _latest(rows: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*values, F.col("batch_id")), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col("_v").getField(c).alias(c) for c in values + ["batch_id"]])


def latest_by_key(spark: SparkSession, path: str, keys: list[str],
                  snapshot: str | None = None) -> DataFrame:
    """Per key, the row written by the latest micro-batch (for ``update`` mode outputs).

    With ``snapshot`` (written by ``compact``), only micro-batches newer than the snapshot
    are read next to it, so the cost follows the live keys rather than the whole history.
    """
    rows = spark.read.parquet(path)
    if snapshot is not None:
        base = spark.read.parquet(snapshot)
        upto = base.agg(F.max("batch_id")).first()[0]
        if upto is not None:
            rows = base.unionByName(rows.where(F.col("batch_id") > F.lit(upto)))
    return _latest(rows, keys).drop("batch_id")


def compact(spark: SparkSession, path: str, keys: list[str], snapshot: str,
            previous: str | None = None) -> str:
    """Write the latest row per key (with its batch id) to ``snapshot``.

    ``previous`` is an earlier snapshot to start from. After this, micro-batch folders
    up to the snapshot's batch id are no longer needed by ``latest_by_key``.
    """
    rows = spark.read.parquet(path)
    if previous is not None:
        base = spark.read.parquet(previous)
        upto = base.agg(F.max("batch_id")).first()[0]
        rows = base.unionByName(rows.where(F.col("batch_id") > F.lit(upto)))
    _latest(rows, keys).write.mode("overwrite").parquet(snapshot)
    return snapshot


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the latest micro-batch (for ``complete`` mode outputs)."""
    rows = spark.read.parquet(path)
    last = rows.agg(F.max("batch_id")).first()[0]
    return rows.where(F.col("batch_id") == F.lit(last)).drop("batch_id")


def all_batches(spark: SparkSession, path: str) -> DataFrame:
    """Every micro-batch's rows, with its ``batch_id``."""
    return spark.read.parquet(path)

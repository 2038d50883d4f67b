"""Outages: runs of ERROR lines of one component in which no line comes long after the one before.

The log is read once, by a stream that archives its ERROR lines. A second stream follows the archive and keeps, for
each component that has errors just now, the stretch of time whose outage may still go on. Once a component has been
quiet for the length of a gap, a timer reports the stretch and drops the component from the state. Reports are
worked out from the archive, so they are complete whatever has left the state: a late line makes its outage be
reported again, even if it joins two into one.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Iterator
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from sparkwright.session import path_exists
from sparkwright.streaming import io
from sparkwright.streaming.logs import component_of, whole_seconds

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need no installed copy of the package

GAP = "10 seconds"
#: Reports look for an outage's lines this long before and after the change that calls for a report.
LONGEST = "1 day"
ERRORS = "seq bigint, ts timestamp, line string, component string"
STRETCH = "component string, started timestamp, ended timestamp"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def error_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.contains("line", F.lit("ERROR"))).select("seq", "ts", "line", component_of("line").alias("component"))


def outages(errors: DataFrame, gap: str = GAP) -> DataFrame:
    """One row per outage: component, started_at, ended_at, error_lines, first_seq, first_line.

    Lines of equal ``seq`` count once. Lines of a component that fall into the same stretch of one gap belong together
    in any case, so they are summed up first: what is then ordered by time grows with the time, not the lines.
    """
    micros = whole_seconds(gap) * 1_000_000
    once = errors.groupBy("seq").agg(F.min(F.struct("ts", "line", "component")).alias("row")).select("seq", "row.*")
    first = F.min(F.struct("ts", "seq", "line"))
    steps = once.groupBy("component", F.floor(F.unix_micros("ts") / micros).alias("step")).agg(
        first.alias("first"), F.max("ts").alias("ended_at"), F.count("*").alias("n"))
    by_time = Window.partitionBy("component").orderBy("step")
    apart = F.unix_micros("first.ts") - F.unix_micros(F.lag("ended_at").over(by_time)) > micros
    numbered = steps.withColumn("begins", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("outage", F.sum("begins").over(by_time))
    return numbered.groupBy("component", "outage").agg(F.min("first").alias("first"), F.max("ended_at").alias("ended_at"), F.sum("n").alias("n")).select(
        "component", F.col("first.ts").alias("started_at"), "ended_at", F.col("n").alias("error_lines"),
        F.col("first.seq").alias("first_seq"), F.col("first.line").alias("first_line"))


class QuietComponents(StatefulProcessor):
    """Emits the stretches of a component's ERROR lines that are over; the last one waits in the state for a timer."""

    def __init__(self, gap_seconds: int) -> None:
        self.gap = dt.timedelta(seconds=gap_seconds)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", "started timestamp, ended timestamp")

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        stretches = [(r.ts, r.ts) for r in rows] + ([tuple(self.last.get())] if self.last.exists() else [])
        stretches.sort()
        started, ended = stretches[0]
        for start, end in stretches[1:]:
            if start - ended > self.gap:
                yield Row(component=key[0], started=started, ended=ended)
                started, ended = start, end
            ended = max(ended, end)
        self.last.update((started, ended))
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + int(self.gap.total_seconds() * 1_000))

    def handleExpiredTimer(self, key: Any, timerValues: Any, expiredTimerInfo: Any) -> Iterator[Row]:
        if self.last.exists():
            started, ended = self.last.get()
            self.last.clear()
            yield Row(component=key[0], started=started, ended=ended)

    def close(self) -> None:
        pass


def changed_outages(errors: DataFrame, stretches: DataFrame, gap: str) -> DataFrame:
    """The outages that hold one of the stretches (component, started, ended), from all ERROR lines so far."""
    span = stretches.agg(F.min("started"), F.max("ended")).first()
    if span[0] is None:
        return outages(errors.limit(0), gap)
    around = dt.timedelta(seconds=whole_seconds(LONGEST))
    near = errors.where(F.col("ts").between(F.lit(span[0] - around), F.lit(span[1] + around)))
    held = F.col("o.component").eqNullSafe(F.col("s.component")) & (F.col("s.started") <= F.col("o.ended_at")) & (F.col("s.ended") >= F.col("o.started_at"))
    return outages(near, gap).alias("o").join(stretches.alias("s"), held, "left_semi")


def report_outages(spark: SparkSession, archive: str, path: str, checkpoint: str, gap: str = GAP,
                   trigger: str | None = io.BATCH_INTERVAL) -> StreamingQuery:
    """Follow the archived ERROR lines and write each outage under ``path`` once it is over, and again if it changes.

    Every micro-batch has its own ``batch_id`` folder, which a replay replaces. Timers need a trigger interval.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        io.write_versioned(changed_outages(spark.read.schema(ERRORS).parquet(archive), batch, gap), batch_id, path)
        batch.unpersist()

    # A query takes these settings when it starts. Timers are kept in this kind of store only. They call for batches
    # without end, so a query that is to end with its input must do without such batches.
    settings = {"spark.sql.streaming.stateStore.providerClass": ROCKSDB,
                "spark.sql.streaming.noDataMicroBatches.enabled": str(trigger is not None).lower()}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        quiet = spark.readStream.schema(ERRORS).parquet(archive).groupBy("component").transformWithState(
            QuietComponents(whole_seconds(gap)), STRETCH, "Append", "ProcessingTime")
        return io.for_each_batch(quiet, write, checkpoint, trigger=trigger)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def error_outages(spark: SparkSession, data_dir: str, gap: str = GAP, path: str | None = None, checkpoint: str | None = None,
                  trigger: str | None = io.BATCH_INTERVAL, keep_running: bool = False) -> DataFrame:
    """All outages of the log stream, with reports under ``path``-reports while it runs.

    The returned result has every line, however late. Where the input ends, outages that may still go on are in the
    result, but are reported when the stream is resumed.
    """
    path, checkpoint = io.places(spark, "error_outages", path, checkpoint)
    errors = error_lines(io.table_stream(spark, data_dir, "log_lines"))
    archive = io.archive(errors, path, checkpoint, trigger=trigger)
    if keep_running:
        while archive.isActive and not path_exists(spark, f"{path}/_spark_metadata/0"):  # nothing to follow before the first batch
            archive.awaitTermination(1)
        reports = report_outages(spark, path, f"{path}-reports", f"{checkpoint}-reports", gap, trigger)
        try:
            io.run(archive)
        finally:
            reports.stop()
    else:
        io.finish(archive, trigger)
        io.run(report_outages(spark, path, f"{path}-reports", f"{checkpoint}-reports", gap, None))
    return outages(spark.read.schema(ERRORS).parquet(path), gap)


# Reference SQL (DuckDB).
ERROR_OUTAGES_SQL = r"""
with once as (select seq, min({'ts': ts, 'line': line}) as r from log_lines where contains(line, 'ERROR') group by seq),
fields as (select seq, r.ts as ts, r.line as line, regexp_extract_all(r.line, '[^ \t]+')[4] as f from once),
errors as (select seq, ts, line, case when f like '[_%]' then f[2:-2] end as component from fields),
gaps as (select *, coalesce(ts - lag(ts) over w > interval 10 second, false) as begins from errors window w as (partition by component order by ts, seq)),
numbered as (select *, sum(begins::int) over (partition by component order by ts, seq) as outage from gaps)
select component, min(ts) as started_at, max(ts) as ended_at, cast(count(*) as bigint) as error_lines,
       arg_min(seq, {'ts': ts, 'seq': seq}) as first_seq, arg_min(line, {'ts': ts, 'seq': seq}) as first_line
from numbered group by component, outage
"""

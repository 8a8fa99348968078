"""The bot filter as a restartable stream over the web log.

Lines arrive in log order and may come up to ``lateness`` after lines with
later timestamps. An event's flag depends on its predecessor in the user's
(ts, seq) order, so it is final only once no earlier-stamped line can still
arrive: when its ts is at most the largest ts seen minus the lateness. Each
micro-batch therefore

1. parses the new lines (rejects go to a quarantine folder),
2. adds the valid events to the pending events,
3. decides the pending events that are now final, in time order, against
   each user's last decided event, and appends the flagged ones,
4. keeps the rest pending and remembers each user's last decided event.

State and outputs are versioned by batch id (:mod:`.state`), so a restart
from the checkpoint neither loses nor repeats output. When the input ends,
:meth:`BotStream.finish` decides what is still pending and commits it as the
batch after the last. Should more input come after all, that batch takes its
place. The final output equals the batch job's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablelearn.operators import bots
from tablelearn.operators.sequences import previous_row
from tablelearn.sources.weblog import parse_event_lines, rejected_events, valid_events
from tablelearn.streaming.state import BatchState

LATENESS_SECONDS = 6 * 3600
#: Size of the files in a micro-batch. Each batch costs a fixed set of jobs and
#: reads the state again, so small ones would take longer than their lines do.
BATCH_BYTES = 1 << 30
EVENT_COLUMNS = ["seq", "uid", "ts", "action", "line"]
OUTPUT_COLUMNS = ["seq", "uid", "ts", "action", "prev_action", "gap_ms", "line"]


class BotStream:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        lateness_seconds: int = LATENESS_SECONDS,
        threshold_ms: int = bots.GAP_MS,
        pairs=bots.EXEMPT_PAIRS,
    ):
        self.spark = spark
        self.state = BatchState(spark, root)
        self.lateness = lateness_seconds
        self.threshold_ms = threshold_ms
        self.pairs = pairs

    # -- one micro-batch --------------------------------------------------------

    def _previous(self, batch_id: int):
        commit = self.state.last_commit(before=batch_id)
        if commit is None:
            return None, None, None
        return self.state.read("pending", commit), self.state.read("last", commit), commit["max_ts"]

    def process(self, lines: DataFrame, batch_id: int) -> None:
        parsed = parse_event_lines(lines).select(*EVENT_COLUMNS, "reason").persist()
        try:
            self.state.write(rejected_events(parsed), "rejects", batch_id)
            new = valid_events(parsed)
            pending, last, max_ts = self._previous(batch_id)
            if pending is not None:
                new = pending.unionByName(new)
            copies, batch_max = self._copies_and_latest(new)
            if copies > 1:
                new = new.dropDuplicates(["seq"])
            known = [v for v in (max_ts, batch_max) if v is not None]
            seen = max(known) if known else None
            cutoff = None if seen is None else seen - self.lateness
            self._decide(new, last, cutoff, batch_id, seen)
        finally:
            parsed.unpersist()

    @staticmethod
    def _copies_and_latest(events: DataFrame) -> tuple[int, int | None]:
        """How often the most repeated ``seq`` occurs, and the latest time in seconds.

        Only these two columns move, so the lines themselves are shuffled to drop
        copies only in a batch that has some.
        """
        lines = events.groupBy("seq").agg(F.count("*").alias("n"), F.max(F.unix_seconds("ts")).alias("latest"))
        copies, latest = lines.agg(F.max("n"), F.max("latest")).first()
        return copies or 0, latest

    @staticmethod
    def _by_user(pending: DataFrame, last: DataFrame | None) -> DataFrame:
        """Pending events (``_new``) and each user's last decided one, laid out as the
        rule reads them: by user and minute, in time order. Whatever is derived from a
        kept copy then needs no further shuffle or sort of the lines."""
        context = pending.withColumn("_new", F.lit(True))
        if last is not None:
            context = context.unionByName(last.withColumn("line", F.lit(None).cast("string")).withColumn("_new", F.lit(False)))
        context = context.withColumn("_minute", bots.time_bucket("ts"))
        return context.repartition("uid", "_minute").sortWithinPartitions("uid", "_minute", "ts", "seq")

    def _decide(self, pending: DataFrame, last: DataFrame | None, cutoff, batch_id, seen, final: bool = False) -> None:
        context = self._by_user(pending, last).persist()
        try:
            waits = F.lit(False) if cutoff is None else F.col("_new") & (F.unix_seconds("ts") > cutoff)
            ready = context.where(~waits)
            decided = previous_row(
                ready, keys=["uid"], order=["ts", "seq"], bucket=F.col("_minute"), carry=["action", "ts"]
            ).withColumn("gap_ms", bots.gap_ms())
            fast = bots.is_fast(F.col("gap_ms"), F.col("prev_action"), F.col("action"), self.threshold_ms, self.pairs)
            flagged = decided.where(F.col("_new") & fast).select(*OUTPUT_COLUMNS)
            self.state.write(flagged, "flagged", batch_id)
            if not final:
                new_last = ready.groupBy("uid").agg(
                    F.max_by(F.struct("ts", "seq", "action"), F.struct("ts", "seq")).alias("e")
                ).select("uid", "e.ts", "e.seq", "e.action")
                self.state.write(context.where(waits).select(*EVENT_COLUMNS), "pending", batch_id)
                self.state.write(new_last, "last", batch_id)
            self.state.commit(batch_id, max_ts=seen)
        finally:
            context.unpersist()

    # -- the stream ------------------------------------------------------------------

    def start(self, source: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = source.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def finish(self) -> None:
        """Decide every pending event once the input has ended; doing it twice changes nothing."""
        commit = self.state.last_commit()
        if commit is not None and "pending" in commit["paths"]:
            pending, last = self.state.read("pending", commit), self.state.read("last", commit)
            self._decide(pending, last, None, commit["batch_id"] + 1, commit["max_ts"], final=True)

    def result(self) -> DataFrame:
        """Every committed batch's flagged events."""
        flagged = self.state.read_all("flagged")
        if flagged is None:
            return self.spark.createDataFrame(
                [], "seq bigint, uid string, ts timestamp, action string, prev_action string, gap_ms bigint, line string"
            )
        return flagged.select(*OUTPUT_COLUMNS)


def log_stream(spark: SparkSession, folder: str, table: str = "web_log", bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """A table of the folder read as a stream, in micro-batches of whole files.

    The table is one Parquet file or a folder of part files. A micro-batch
    takes files up to ``bytes_per_batch``, and at least one, so the number of
    batches follows the size of the table and not the number of its files.
    """
    path = f"{folder}/{table}.parquet"
    static = spark.read.parquet(path)
    reader = spark.readStream.schema(static.schema).option("maxBytesPerTrigger", bytes_per_batch)
    if all(name.endswith(f"/{table}.parquet") for name in static.inputFiles()):
        return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)
    return reader.parquet(path)

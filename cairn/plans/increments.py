"""Events, contexts and executions that grow from run to run.

A run reads newly landed rows only. It appends the events that no earlier run
stored, appends their contexts, and merges them into the executions they
belong to. Each run writes new files; its line in the ledger, written last,
makes them count. So readers never see half a run, a run that failed can
simply be started again, and a finished one adds nothing if it is repeated.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.plans.events import attributed_events, explode_contexts, merge_executions, sessionize_executions, with_fields
from cairn.plans.staging import STAGED_EVENT_COLUMNS, raw_event_rejected, stage_events
from cairn.sources.files import PARQUET_OPTIONS, read_appended, write_new_version

# Contexts of events that are this much older than the newest stored ones wait for a full rebuild.
LOOKBACK_DAYS = 10

LEDGER_DDL = ("number int, run string, folder string, parts array<string>, newest_context_at timestamp_ntz, "
              "newest_row_at timestamp_ntz, newest_letter_at timestamp_ntz, events_added bigint, late_events bigint, contexts_added bigint, "
              "executions_touched bigint, executions_total bigint")


class EventStore:
    """The stored tables under ``folder`` and the ledger of the runs that wrote them.

    Stored events hold raw addresses, so the folder needs the same protection as the landed tables. One run may write
    at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        # One line per run, so the driver can hold them all.
        self.runs = sorted(self.ledger().collect(), key=lambda r: r["number"])

    def ledger(self) -> DataFrame:
        stored = read_appended(self.spark, f"{self.folder}/ledger")
        return self.spark.createDataFrame([], LEDGER_DDL) if stored is None else stored

    def table(self, name: str) -> DataFrame | None:
        """Everything that finished runs appended to a table, or None."""
        paths = [f"{self.folder}/{name}/{r['folder']}" for r in self.runs]
        return self.spark.read.parquet(*paths) if paths else None

    def parts(self) -> dict[str, str]:
        """Each part of the executions table with the folder of the last run that rewrote it. A part holds the
        executions that one run saw first, so executions never move between parts."""
        return {part: r["folder"] for r in self.runs for part in r["parts"]}

    def executions(self, parts: dict[str, str]) -> DataFrame | None:
        paths = [f"{self.folder}/executions/{folder}/part={part}" for part, folder in parts.items()]
        return self.spark.read.parquet(*paths) if paths else None

    def newest(self, column: str):
        return max((r[column] for r in self.runs if r[column] is not None), default=None)

    def finished(self, run: str) -> bool:
        return any(r["run"] == run for r in self.runs)


class Run:
    """One run over newly landed rows: ``raw`` tracker rows and ``replayed`` dead letters.

    Each table is written when it is first asked for. ``finish`` writes those that are left and then the line in the
    ledger, without which nothing of the run counts."""

    def __init__(self, store: EventStore, raw: DataFrame, replayed: DataFrame, name: str | None = None):
        self.store, self.raw, self.replayed = store, raw, replayed
        self.folder = uuid.uuid4().hex
        self.name = name or self.folder

    def _write(self, df: DataFrame, table: str) -> DataFrame:
        path = f"{self.store.folder}/{table}/{self.folder}"
        df.write.options(**PARQUET_OPTIONS).parquet(path)
        return self.store.spark.read.schema(df.schema).parquet(path)

    def _with_stored(self, table: str, added: DataFrame) -> DataFrame:
        stored = self.store.table(table)
        return added if stored is None else stored.unionByName(added)

    # ------------------------------------------------------------------ events
    @cached_property
    def added_fields(self) -> DataFrame:
        """Events that no earlier run stored, with their context and payload fields: one table, as the texts of events
        take most of the room."""
        fresh = stage_events(self.raw, self.replayed)
        stored = self.store.table("events")
        if stored is not None:
            fresh = fresh.join(stored.select("event_id"), "event_id", "left_anti")
        return self._write(with_fields(fresh), "events")

    @property
    def added_events(self) -> DataFrame:
        return self.added_fields.select(*STAGED_EVENT_COLUMNS, "user_ipaddress")

    @property
    def added_wide(self) -> DataFrame:
        return attributed_events(self.added_fields)

    @cached_property
    def events(self) -> DataFrame:
        """All staged events, with their raw addresses."""
        return self._with_stored("events", self.added_fields).select(*STAGED_EVENT_COLUMNS, "user_ipaddress")

    @cached_property
    def wide(self) -> DataFrame:
        """All events with their context and payload fields."""
        return attributed_events(self._with_stored("events", self.added_fields))

    # ---------------------------------------------------------------- contexts
    def _is_late(self) -> Column:
        newest = self.store.newest("newest_context_at")
        if newest is None:
            return F.lit(False)
        oldest = F.lit(str(newest)).cast("timestamp_ntz") - F.make_dt_interval(F.lit(LOOKBACK_DAYS))
        return ~F.coalesce(F.col("derived_ts") >= oldest, F.lit(False))

    @cached_property
    def added_contexts(self) -> DataFrame:
        return self._write(explode_contexts(self.added_events.filter(~self._is_late())), "contexts")

    @cached_property
    def contexts(self) -> DataFrame:
        """One row per stored context."""
        return self._with_stored("contexts", self.added_contexts)

    # -------------------------------------------------------------- executions
    @cached_property
    def touched(self) -> DataFrame:
        """Executions that this run's contexts name, with the run that saw each of them first (``seen_in``)."""
        named = (self.added_contexts.filter(F.col("context_name") == "project_context")
                 .select(F.get_json_object("context_data", "$.context_uuid").alias("execution_id"))
                 .filter(F.col("execution_id").isNotNull()).distinct())
        known = self.store.table("touched")
        if known is None:
            named = named.withColumn("_seen_in", F.lit(None).cast("string"))
        else:
            known = known.filter("is_new").select("execution_id", F.col("seen_in").alias("_seen_in"))
            named = named.join(known, "execution_id", "left")
        return self._write(named.select("execution_id", F.coalesce("_seen_in", F.lit(self.folder)).alias("seen_in"),
                                        F.col("_seen_in").isNull().alias("is_new")), "touched")

    @cached_property
    def parts(self) -> dict[str, str]:
        """All parts of the executions table, after those with touched executions were written anew.

        New events are merged into what is known of an execution, so no stored event is read again."""
        news = sessionize_executions(self.added_wide.filter(~self._is_late()))
        stored = self.store.parts()
        if not self.store.runs:
            news = news.withColumn("seen_in", F.lit(self.folder))
        else:
            news = news.join(self.touched.select("execution_id", "seen_in"), "execution_id")
            # At most one value per run so far.
            old = {r["seen_in"] for r in self.touched.select("seen_in").distinct().collect()} & set(stored)
            if old:
                # Few executions go on from one run to the next; only these are moved and merged.
                before = self.store.executions({part: stored[part] for part in old})
                again = self.touched.filter(~F.col("is_new")).select("execution_id")
                pieces = (before.join(again, "execution_id", "left_semi")
                          .unionByName(news.filter(F.col("seen_in") != self.folder)))
                news = (before.join(again, "execution_id", "left_anti").unionByName(news.filter(F.col("seen_in") == self.folder))
                        .unionByName(merge_executions(pieces, ["execution_id", "seen_in"])))
        path = f"{self.store.folder}/executions/{self.folder}"
        news.withColumn("part", F.col("seen_in")).write.options(**PARQUET_OPTIONS).partitionBy("part").parquet(path)
        written = self.store.spark.read.schema("seen_in string, part string").parquet(path)
        return stored | {r["part"]: self.folder for r in written.select("part").distinct().collect()}

    @cached_property
    def executions(self) -> DataFrame:
        """One row per rich execution."""
        found = self.store.executions(self.parts)
        return sessionize_executions(self.added_wide) if found is None else found.drop("seen_in")

    # ------------------------------------------------------------------- ledger
    def finish(self) -> None:
        """Write the tables not asked for yet, then the run's line in the ledger."""
        def total(df: DataFrame, *aggregates: Column):
            return df.agg(*aggregates).first()
        count = F.count(F.lit(1))
        parts = [part for part, folder in self.parts.items() if folder == self.folder]
        contexts = total(self.added_contexts, count, F.max("derived_ts"))
        touched = total(self.touched, count, F.count_if("is_new"))
        late = total(explode_contexts(self.added_events.filter(self._is_late())), F.count_distinct("event_id"))
        replayed = F.col("is_replayed")
        events = total(self.added_events, count, F.max(F.when(~replayed, F.col("uploaded_at"))),
                       F.max(F.when(replayed, F.col("uploaded_at"))))
        before = self.store.newest("executions_total") or 0
        line = (len(self.store.runs) + 1, self.name, self.folder, parts, contexts[1], events[1], events[2], events[0],
                late[0], contexts[0], touched[0], before + touched[1])
        write_new_version(self.store.spark.createDataFrame([line], LEDGER_DDL).coalesce(1), f"{self.store.folder}/ledger")


def next_run(store: EventStore, raw: DataFrame, replayed: DataFrame) -> Run:
    """A run over the rows that finished runs may not have seen, by their load times."""
    def since(df: DataFrame, newest) -> DataFrame:
        return df if newest is None else df.filter(F.col("uploaded_at") >= F.lit(str(newest)).cast("timestamp_ntz"))
    return Run(store, since(raw, store.newest("newest_row_at")), since(replayed, store.newest("newest_letter_at")))


def load_telemetry_increments(raw: DataFrame, replayed: DataFrame, folder: str) -> DataFrame:
    """Load everything that landed, one run per calendar quarter of arrival, and return the ledger of the runs.

    Quarters whose run has finished are skipped, so the job can be started again at any time."""
    spark = raw.sparkSession
    quarter = F.date_trunc("quarter", "uploaded_at").cast("date").alias("quarter")
    good = raw.filter(~raw_event_rejected())
    letters = replayed.filter(F.col("event_id").isNotNull())
    # One value per quarter of a few years.
    quarters = sorted(r["quarter"] for r in good.select(quarter).union(letters.select(quarter)).distinct().collect())
    for start in quarters:
        store = EventStore(spark, folder)
        if store.finished(str(start)):
            continue
        first = F.lit(str(start)).cast("timestamp_ntz")
        within = (F.col("uploaded_at") >= first) & (F.col("uploaded_at") < F.add_months(first, 3).cast("timestamp_ntz"))
        Run(store, raw.filter(within), letters.filter(within), str(start)).finish()
    return EventStore(spark, folder).ledger().select(
        F.col("run").cast("date").alias("load_quarter"), "events_added", "late_events", "contexts_added",
        "executions_touched", "executions_total")

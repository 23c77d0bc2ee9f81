"""Alerts about senders that start a burst of spam, raised while messages arrive.

A burst is a series of spam messages of one sender with short pauses. It is kept as a *run*: its first times, its last one
and its size. Two runs of a sender that come close to each other are one, so runs can be merged in any order. Messages are
first gathered into one run per sender and hour, which keeps even the busiest sender down to a row an hour; the stream's
state then merges these into the runs of each sender, and a timer drops runs that nothing can join any more.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from lexigraph.functions.ranking import rank_within
from lexigraph.functions.text import StopWords
from lexigraph.operators import classify as C
from lexigraph.plans import store
from lexigraph.session import DEFAULT_CONF
from lexigraph.streaming.jobs import _stream, _table_glob, load_model, train_and_save
from lexigraph.streaming.results import run_to_completion, store_changes

#: Longest pause within a burst, in microseconds. An hour's messages of one sender are therefore always one run.
PAUSE = 3_600_000_000
#: Messages that make a burst; its alert is dated by the last of them.
LEAST = 3

HOURLY = "batch bigint, sender string, hour bigint, first array<bigint>, n bigint, ended_at timestamp"
BURSTS = "sender string, started_at timestamp, alerted_at timestamp, ended_at timestamp, messages bigint"

#: A run: its first ``LEAST`` times in order, its last time (all in microseconds) and its number of messages.
Run = tuple[list[int], int, int]


def merge_runs(runs: list[Run]) -> list[Run]:
    """Join the runs of one sender that are at most ``PAUSE`` apart."""
    merged: list[Run] = []
    for first, last, n in sorted(runs, key=lambda r: r[0]):
        if merged and first[0] <= merged[-1][1] + PAUSE:
            before = merged.pop()
            merged.append((sorted(before[0] + first)[:LEAST], max(before[1], last), before[2] + n))
        else:
            merged.append((first, last, n))
    return merged


class _Bursts(StatefulProcessor):
    """Keeps the runs of a sender that may still grow, and returns the bursts that changed.

    A burst that began earlier than thought, or was joined to an earlier one, is also returned with 0 messages under its
    old start, which takes that row out of the results.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._runs = handle.getListState("runs", "first array<bigint>, last bigint, n bigint")

    def _keep(self, runs: list[Run], now_ms: int) -> None:
        # The messages of an hour come together, so a run is kept for one more pause after the first has passed.
        runs = [r for r in runs if r[1] + 2 * PAUSE >= now_ms * 1000]
        for timer in list(self._handle.listTimers()):
            self._handle.deleteTimer(timer)
        if runs:
            self._runs.put([(list(first), last, n) for first, last, n in runs])
            self._handle.registerTimer(min(r[1] for r in runs) // 1000 + 2 * PAUSE // 1000 + 1)
        else:
            self._runs.clear()

    def _held(self) -> list[Run]:
        return [(list(first), last, n) for first, last, n in self._runs.get()] if self._runs.exists() else []

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        held = self._held()
        runs = merge_runs(held + [(list(r["first"]), r["last"], r["n"]) for r in rows])
        self._keep(runs, max(0, timerValues.getCurrentWatermarkInMs()))
        bursts = {r[0][0]: r for r in runs if r[2] >= LEAST}
        for run in held:
            if run[2] >= LEAST and run[0][0] not in bursts:
                yield Row(sender=key[0], started=run[0][0], alerted=run[0][-1], ended=run[1], messages=0)
        for first, last, n in bursts.values():
            if (first, last, n) not in held:
                yield Row(sender=key[0], started=first[0], alerted=first[-1], ended=last, messages=n)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        self._keep(self._held(), timerValues.getCurrentWatermarkInMs())
        return iter(())


def hourly_runs(spam: DataFrame) -> DataFrame:
    """``(sender, hour, first, n, ended_at)``: one run for the spam that each sender sent in an hour."""
    rows = spam.select("sender", "msg_id", "received_at", F.floor(F.unix_micros("received_at") / PAUSE).alias("hour"))
    first = (rank_within(rows, ["sender", "hour"], [F.col("received_at"), F.col("msg_id")], LEAST).groupBy("sender", "hour")
             .agg(F.sort_array(F.collect_list(F.unix_micros("received_at"))).alias("first")))
    size = rows.groupBy("sender", "hour").agg(F.count(F.lit(1)).alias("n"), F.max("received_at").alias("ended_at"))
    return first.join(size, ["sender", "hour"])


def _score_batches(model_home: str, stops: StopWords, home: str):
    """``foreachBatch`` body: store the runs of the messages that the model takes for spam."""

    def score(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if store.committed_path(spark, home, batch_id + 1):
            return
        batch = store.write_table(C.scorable_messages(batch), "burst_messages")
        model = load_model(spark, model_home)
        values = C.tfidf(C.hashed_tf(C.tokens(batch, stops)), model["idf"], model["n_messages"])
        found = C.predict(C.class_scores(batch.select("msg_id"), values, model["priors"], model["likelihoods"]))
        spam = batch.select("msg_id", "sender", "received_at").join(found.where("prediction = 'spam'"), "msg_id", "left_semi")
        # An hour's first times and its size are counted apart. Without the table, each would score all messages.
        runs = hourly_runs(store.write_table(spam, "burst_spam")).withColumn("batch", F.lit(batch_id).cast("bigint"))
        store.write_version(runs.select(*[c.split(" ")[0] for c in HOURLY.split(", ")]), home, batch_id + 1)

    return score


def run_spam_bursts(spark: SparkSession, source: str, model_home: str, stops: StopWords, home: str,
                    checkpoint: str, lateness: str = "6 hours", max_files: int | None = None) -> DataFrame:
    """``(sender, started_at, alerted_at, ended_at, messages)``: every burst in the messages seen so far.

    Messages may arrive up to ``lateness`` out of order. Redelivered copies count once. A burst has its row from its third
    message on. Run again with the same ``checkpoint`` and ``home``, it goes on with files that arrived since.
    """
    sms = _stream(spark, "sms_messages", source, max_files).withWatermark("received_at", lateness)
    fresh = sms.select("msg_id", "text", "sender", "received_at").dropDuplicates(["msg_id", "received_at"])
    run_to_completion(fresh.writeStream.foreachBatch(_score_batches(model_home, stops, f"{home}/hours")), f"{checkpoint}/scores")

    # A stopped run may have left the files of one batch twice, in two attempts.
    hours = (spark.readStream.schema(HOURLY).parquet(f"{home}/hours/v*/a-*").withWatermark("ended_at", lateness)
             .dropDuplicates(["batch", "sender", "hour", "ended_at"]).withColumn("last", F.unix_micros("ended_at")))
    bursts = hours.groupBy("sender").transformWithState(
        _Bursts(), "sender string, started bigint, alerted bigint, ended bigint, messages bigint", "Update", "EventTime")
    times = [F.timestamp_micros(c).alias(f"{c}_at") for c in ("started", "alerted", "ended")]
    writer = bursts.select("sender", *times, "messages").writeStream.outputMode("update").foreachBatch(
        store_changes(f"{home}/bursts", BURSTS, ["sender", "started_at"]))
    # Lists and timers need RocksDB, whatever the session uses for other streams.
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, DEFAULT_CONF[provider])
    try:
        run_to_completion(writer, f"{checkpoint}/bursts")
    finally:
        spark.conf.set(provider, before)
    return store.read_changes(spark, f"{home}/bursts", ["sender", "started_at"], BURSTS).where("messages > 0")


def sender_spam_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and store the model, then stream the messages and raise an alert for every burst of spam."""
    run = store.fresh_path(spark, "sender_spam_bursts")
    stops = train_and_save(spark, base_dir, f"{run}/model")
    return run_spam_bursts(spark, _table_glob(base_dir, "sms_messages"), f"{run}/model", stops, run, f"{run}/checkpoint")

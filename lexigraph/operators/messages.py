"""Data-quality operators over the SMS feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.operators.classify import invalid_reason, labelled_messages

#: A message sent more than an hour before it reached the gateway is late;
#: one "sent" more than five minutes after it arrived shows a bad clock.
LATE_AFTER_S = 3600
FUTURE_BEFORE_S = -300


def ingest(sms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed into clean messages and a quarantine ``(msg_id, reason, ...)``.

    Clean: one row per ``msg_id`` with the label normalised and the text as
    given. Reasons, first match wins: ``null_label``, ``bad_label``,
    ``null_text``, ``tab_in_text``.
    """
    clean = labelled_messages(sms).select("msg_id", "label", "text", "sender", "received_at")
    reason = invalid_reason(F.col("label"), F.col("text"))
    quarantine = sms.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return clean, quarantine


def reason_counts(quarantine: DataFrame) -> DataFrame:
    return quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))


def late_arrivals(sms: DataFrame) -> DataFrame:
    """``(msg_id, status, delay_s)`` for messages whose timing is not on time.

    ``delay_s = received_at - sent_at`` in seconds; status ``no_sent_time``,
    ``future`` (delay under -300 s), ``late`` (over 3600 s) or ``on_time``.
    """
    one = sms.dropDuplicates(["msg_id"])
    delay = (F.unix_micros("received_at") - F.unix_micros("sent_at")) / F.lit(1e6)
    status = (F.when(F.col("sent_at").isNull(), F.lit("no_sent_time"))
              .when(F.col("delay_s") < FUTURE_BEFORE_S, F.lit("future"))
              .when(F.col("delay_s") > LATE_AFTER_S, F.lit("late"))
              .otherwise(F.lit("on_time")))
    flagged = one.select("msg_id", "sent_at", delay.alias("delay_s")).withColumn("status", status)
    return flagged.where(F.col("status") != "on_time").select("msg_id", "status", "delay_s")


def sender_spam_share(sms: DataFrame) -> DataFrame:
    """``(sender, n, n_spam, share)`` over valid labelled messages.

    A sender that sends a large part of the feed is one hot key; the counts are
    combined in each task before the shuffle, so it costs one row per task.
    """
    valid = labelled_messages(sms)
    per_sender = valid.groupBy("sender").agg(F.count(F.lit(1)).alias("n"),
                                             F.count_if(F.col("label") == "spam").alias("n_spam"))
    return per_sender.withColumn("share", F.col("n_spam") / F.col("n"))

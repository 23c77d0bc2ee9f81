"""A spam filter that learns week by week, tested on each week before it learns from it.

The model is made of sums that can be added up: for every label and bucket the term counts and the messages that hold it.
Each week adds its own sums, so a week's model is the running total of the weeks before, and all of them come from one
pass over the messages. A bucket's totals are kept until the next week that holds it, which bounds a model by the number
of buckets however many messages it has learned from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.functions.text import StopWords
from lexigraph.operators import classify as C
from lexigraph.operators import evaluate as E
from lexigraph.plans.store import write_table


def _sums(value: str) -> list:
    return [F.sum(F.when(F.col("label") == label, F.col(value)).otherwise(0)).alias(f"{label}_{value}") for label in C.LABELS]


def weekly_models(tf: DataFrame, weeks: DataFrame) -> DataFrame:
    """``(week, feature, idf, ham, spam)``: the likelihoods of every bucket in the model that each week is judged by.

    ``tf`` has ``(week, label, feature, tf)`` rows, and ``weeks`` numbers the weeks from 0, with the messages before each.
    """
    own = tf.withColumn("one", F.lit(1)).groupBy("week", "feature").agg(*_sums("tf"), *_sums("one"))
    order = Window.partitionBy("feature").orderBy("week")
    names = [f"{label}_{value}" for value in ("tf", "one") for label in C.LABELS]
    last = weeks.agg(F.max("week")).scalar()
    until = F.coalesce(F.lead("week").over(order), last)
    totals = (own.select("feature", "week", until.alias("until"), *[F.sum(c).over(order).alias(c) for c in names])
              .where("until > week")
              .select("feature", F.explode(F.sequence(F.col("week") + 1, "until")).alias("week"), *names))
    held = F.col("ham_one") + F.col("spam_one")
    idf = F.log((F.col("before") + 1.0) / (held + 1.0))
    likelihoods = [F.when(F.col(f"{x}_one") > 0, F.col(f"{x}_tf") / F.col(f"{x}_one") * F.col("idf")).alias(x) for x in C.LABELS]
    # One row a week: small however many messages there are.
    return (totals.join(F.broadcast(weeks.select("week", "before")), "week").withColumn("idf", idf)
            .select("week", "feature", "idf", *likelihoods))


def learn_weekly(messages: DataFrame, stops: StopWords) -> DataFrame:
    """``(week_start, n_train, tp, fp, tn, fn, precision, recall, f1)``: how the filter did in each week but the first.

    ``messages`` are valid and labelled, one row each. Weeks begin on Monday, and those without messages are left out. Each
    week's model is stored as a partition of its own. Only labels seen in earlier weeks are predicted.
    """
    dated = messages.withColumn("week_start", F.date_trunc("week", "received_at"))
    in_order = Window.orderBy("week_start")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    counts = dated.groupBy("week_start").agg(*[F.count_if(F.col("label") == x).alias(x) for x in C.LABELS])
    weeks = write_table(counts.select(
        "week_start", (F.row_number().over(in_order) - 1).alias("week"),
        *[F.coalesce(F.sum(x).over(earlier), F.lit(0)).alias(f"{x}_before") for x in C.LABELS])
        .withColumn("before", F.col("ham_before") + F.col("spam_before")), "spam_weeks")
    numbered = dated.join(F.broadcast(weeks.select("week_start", "week")), "week_start")
    tf = write_table(C.hashed_tf(C.tokens(numbered, stops, ["week", "label"]), keep=["week", "label"]), "weekly_term_counts")
    models = write_table(weekly_models(tf, weeks), "spam_weekly_models", ["week"])

    unseen = F.log(F.col("before") + 1.0)
    values = (tf.where("week > 0").join(models, ["week", "feature"], "left")
              .join(F.broadcast(weeks.select("week", "before")), "week")
              .withColumn("value", F.col("tf") * F.coalesce("idf", unseen)).where("value > 0"))
    sums = values.groupBy("msg_id").agg(*[
        F.sum(F.col("value") * F.log(F.coalesce(x, F.lit(C.LIKELIHOOD_FLOOR)))).alias(f"{x}_sum") for x in C.LABELS])
    judged = (numbered.where("week > 0").select("msg_id", "label", "week").join(sums, "msg_id", "left")
              .join(F.broadcast(weeks), "week"))
    prior = lambda x: F.when(F.col(f"{x}_before") > 0, F.log(F.col(f"{x}_before") / F.col("before")))
    ham, spam = (prior(x) + F.coalesce(f"{x}_sum", F.lit(0.0)) for x in C.LABELS)
    found = judged.withColumn("prediction", F.when(ham.isNull() | (spam > ham), "spam").otherwise("ham"))
    return E.with_binary_metrics(E.binary_counts(found, by=["week_start", "before"])).withColumnRenamed("before", "n_train")

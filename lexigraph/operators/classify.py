"""Spam classifier: message cleaning, hashed TF-IDF features and the
mean-TF-IDF model.

The model is *not* textbook Naive Bayes (and not MLlib's ``NaiveBayes``):

* ``prior(label)`` is the share of training messages with the label;
* ``likelihood(label, feature)`` is the **mean positive TF-IDF value** of the
  feature over the training messages of the label that hold it -- not a
  probability, it may exceed 1, and there is no smoothing;
* ``score(message, label) = ln(prior) + sum(value * ln(likelihood))`` over the
  message's positive features, with ``1e-9`` standing in for a likelihood the
  label never saw;
* the prediction is the label with the highest score, ties to the
  alphabetically first label; a message without features gets the label of
  the highest prior.

Features are sparse rows ``(id, feature, value)``, never dense vectors. Every
model function takes ``by``, extra key columns (such as a cross-validation
fold) under which separate models are trained and applied in one plan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.functions.hashing import NUM_FEATURES, hashed_term_counts, seeded_bucket
from lexigraph.functions.text import StopWords, message_tokens

LABELS = ("ham", "spam")
LIKELIHOOD_FLOOR = 1e-9
SPLIT_SEED = 567


def normalised_label(label: Column) -> Column:
    return F.lower(F.trim(label))


def invalid_reason(label: Column, text: Column) -> Column:
    """Why a row is unusable for training, or null when it is valid."""
    norm = normalised_label(label)
    return (F.when(label.isNull(), F.lit("null_label"))
            .when(~norm.isin(*LABELS), F.lit("bad_label"))
            .when(text.isNull(), F.lit("null_text"))
            .when(F.instr(text, "\t") > 0, F.lit("tab_in_text")))


def labelled_messages(sms: DataFrame) -> DataFrame:
    """Valid labelled messages, one per ``msg_id``, with the label normalised.

    Valid: label and text present, label ``ham`` or ``spam`` after trimming and
    lowercasing, text without a tab (the source format is one ``label<TAB>text``
    line). Redeliveries are identical rows, so any copy is kept.
    """
    valid = sms.where(invalid_reason(F.col("label"), F.col("text")).isNull())
    return (valid.withColumn("label", normalised_label(F.col("label")))
            .dropDuplicates(["msg_id"]))


def scorable_messages(sms: DataFrame) -> DataFrame:
    """Every message with usable text (label ignored), one per ``msg_id``."""
    return (sms.where(F.col("text").isNotNull() & (F.instr(F.col("text"), "\t") == 0))
            .dropDuplicates(["msg_id"]))


def tokens(messages: DataFrame, stops: StopWords, keep: list[str] | None = None) -> DataFrame:
    """``(msg_id, *keep, tokens)``: classifier tokens of each message."""
    keep = keep or []
    return messages.select("msg_id", *keep, message_tokens(F.col("text"), stops).alias("tokens"))


def hashed_tf(tok: DataFrame, num_features: int = NUM_FEATURES,
              keep: list[str] | None = None) -> DataFrame:
    """``(msg_id, *keep, feature, tf)``: hashed term counts, one row per stored bucket."""
    return hashed_term_counts(tok, "tokens", num_features, keep=["msg_id", *(keep or [])])


def fit_idf(tf: DataFrame, n_messages: Column) -> DataFrame:
    """``(feature, df, idf)`` with the smoothed ``idf = ln((m + 1) / (df + 1))``.

    ``m`` counts all fitted messages, those without tokens included. A bucket in
    every message weighs 0.
    """
    df = tf.groupBy("feature").agg(F.count(F.lit(1)).alias("df"))
    m = n_messages.cast("double")
    return df.select("feature", "df", F.log((m + 1.0) / (F.col("df") + 1.0)).alias("idf"))


def tfidf(tf: DataFrame, idf: DataFrame, n_messages: Column | None = None) -> DataFrame:
    """``(msg_id, feature, value)`` with ``value = tf * idf``.

    The idf table has at most one row per bucket, so its size is bounded by the
    number of buckets and it is broadcast. A bucket the fit never saw has
    ``df = 0``, so with ``n_messages`` given it weighs ``ln(m + 1)`` (as MLlib's
    ``IDFModel`` does); without it, only fitted buckets are kept.
    """
    how = "left" if n_messages is not None else "inner"
    joined = tf.join(F.broadcast(idf.select("feature", "idf")), "feature", how)
    idf_col = F.col("idf")
    if n_messages is not None:
        idf_col = F.coalesce(idf_col, F.log(n_messages.cast("double") + 1.0))
    rest = [c for c in tf.columns if c not in ("feature", "tf")]
    return joined.select(*rest, "feature", (F.col("tf") * idf_col).alias("value"))


def assign_split(messages: DataFrame, seed: int = SPLIT_SEED, train_percent: int = 80) -> DataFrame:
    """Add ``split``: ``train`` when md5('<seed>:<msg_id>') falls under ``train_percent``.

    Not stratified; the split depends only on the id, never on partitioning.
    """
    bucket = seeded_bucket(seed, F.col("msg_id"), 100)
    return messages.withColumn("split", F.when(bucket < train_percent, "train").otherwise("test"))


def assign_fold(messages: DataFrame, folds: int = 5, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``fold`` in ``0..folds-1`` from the same id hash as the split."""
    return messages.withColumn("fold", seeded_bucket(seed, F.col("msg_id"), folds))


# -- the model ----------------------------------------------------------------

def class_priors(train: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``(*by, label, n, prior)``: each label's share of the training messages."""
    by = by or []
    counts = train.groupBy(*by, "label").agg(F.count(F.lit(1)).alias("n"))
    if by:
        totals = counts.groupBy(*by).agg(F.sum("n").alias("_total"))
        counts = counts.join(totals, by)
        total = F.col("_total")
    else:
        # Adds up one row per label, so the messages are read once.
        total = F.sum("n").over(Window.partitionBy())
    return counts.select(*by, "label", "n", (F.col("n") / total).alias("prior"))


def class_feature_weights(train_values: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``(*by, label, feature, weight)``: sum of values, stored zeros included."""
    by = by or []
    return train_values.groupBy(*by, "label", "feature").agg(F.sum("value").alias("weight"))


def class_total_weights(priors: DataFrame, weights: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``(*by, label, total)``: total weight per label, 0 for a label without tokens."""
    by = by or []
    totals = weights.groupBy(*by, "label").agg(F.sum("weight").alias("total"))
    return (priors.select(*by, "label").join(totals, [*by, "label"], "left")
            .select(*by, "label", F.coalesce(F.col("total"), F.lit(0.0)).alias("total")))


def class_feature_stats(train_values: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``(*by, label, feature, total, n)``: sum and count of the positive values."""
    by = by or []
    return (train_values.where(F.col("value") > 0)
            .groupBy(*by, "label", "feature")
            .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("n")))


def feature_likelihoods(stats: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``(*by, label, feature, likelihood)``: mean positive value per label and feature."""
    by = by or []
    return stats.select(*by, "label", "feature", (F.col("total") / F.col("n")).alias("likelihood"))


def _with_labels(df: DataFrame, labels: DataFrame, by: list[str]) -> DataFrame:
    """Repeat each row of ``df`` once per label of its model.

    The label set of a model has one entry per class, so it is gathered into
    one small array (per ``by`` key, broadcast) and unnested next to each row.
    """
    entries = F.collect_list(F.struct("label", "log_prior"))
    if by:
        sets = labels.groupBy(*by).agg(entries.alias("_labels"))
        return df.join(F.broadcast(sets), by).select(*df.columns, F.inline("_labels"))
    return df.select(*df.columns, F.inline(labels.agg(entries).scalar()))


def class_scores(messages: DataFrame, values: DataFrame, priors: DataFrame,
                 likelihoods: DataFrame, by: list[str] | None = None,
                 floor: float = LIKELIHOOD_FLOOR) -> DataFrame:
    """``(msg_id, *by, label, score)`` for every message and every trained label.

    ``messages`` lists the messages to score (``msg_id, *by``), so a message
    without features still gets ``ln(prior)``. The likelihood table has at most
    labels x buckets rows, a bound fixed by the bucket count, and is broadcast.
    """
    by = by or []
    labels = priors.select(*by, "label", F.log("prior").alias("log_prior"))
    positive = values.where(F.col("value") > 0).select("msg_id", *by, "feature", "value")
    per_label = _with_labels(positive, labels, by)
    with_lik = per_label.join(F.broadcast(likelihoods.select(*by, "label", "feature", "likelihood")),
                              [*by, "label", "feature"], "left")
    log_lik = F.log(F.coalesce(F.col("likelihood"), F.lit(floor)))
    sums = with_lik.groupBy("msg_id", *by, "label").agg(F.sum(F.col("value") * log_lik).alias("s"))
    base = _with_labels(messages.select("msg_id", *by), labels, by)
    scored = base.join(sums, ["msg_id", *by, "label"], "left")
    return scored.select("msg_id", *by, "label",
                         (F.col("log_prior") + F.coalesce(F.col("s"), F.lit(0.0))).alias("score"))


def predict(scores: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``(msg_id, *by, prediction)``: highest score, ties to the first label."""
    by = by or []
    return scores.groupBy("msg_id", *by).agg(
        F.min_by("label", F.struct((-F.col("score")).alias("neg"), F.col("label"))).alias("prediction"))


def predict_with_scores(scores: DataFrame, labels: tuple[str, ...] = LABELS) -> DataFrame:
    """``(msg_id, prediction, <label>_score, ...)``: the prediction and one score column per label."""
    best = F.min_by("label", F.struct((-F.col("score")).alias("neg"), F.col("label"))).alias("prediction")
    return scores.groupBy("msg_id").agg(best, *[
        F.max(F.when(F.col("label") == lab, F.col("score"))).alias(f"{lab}_score") for lab in labels])


# -- a whole pipeline ---------------------------------------------------------

def featurize(labelled: DataFrame, stops: StopWords, num_features: int = NUM_FEATURES,
              keep: list[str] | None = None,
              write: Callable[[DataFrame, str], DataFrame] | None = None) -> dict[str, DataFrame]:
    """Tokens, hashed tf, the idf fitted on all given messages, and their values.

    ``keep`` columns of the messages (such as the label and the split) are
    carried on every feature row, so that training needs no join back to the
    messages.

    ``write(df, name)`` stores a table and returns it read back. With it the
    tokens and the idf are stored, and all else derives from these: jobs with
    several actions then read and tokenize the messages once. Tokens are kept
    rather than term counts, which have a row for each word of a message.
    """
    tok = tokens(labelled, stops, keep)
    if write:
        tok = write(tok, "message_tokens")
        n_messages = F.lit(tok.count()).cast("bigint")
    else:
        n_messages = labelled.agg(F.count(F.lit(1))).scalar()
    tf = hashed_tf(tok, num_features, keep)
    idf = fit_idf(tf, n_messages)
    if write:
        idf = write(idf, "message_idf")
    return {"tokens": tok, "tf": tf, "idf": idf, "values": tfidf(tf, idf), "n_messages": n_messages}


def train(train_msgs: DataFrame, values: DataFrame, by: list[str] | None = None) -> dict[str, DataFrame]:
    """Priors and likelihoods from the training messages ``(msg_id, *by, label)``.

    ``values`` that carry ``label`` and ``by`` are taken to be those of the
    training messages; others are joined to them.
    """
    by = by or []
    if not {*by, "label"} <= set(values.columns):
        values = values.join(train_msgs.select("msg_id", *by, "label"), "msg_id")
    return train_on_values(train_msgs, values, by)


def train_on_values(train_msgs: DataFrame, train_values: DataFrame,
                    by: list[str] | None = None) -> dict[str, DataFrame]:
    """The model from feature rows of the training messages that carry ``label`` (and ``by``)."""
    by = by or []
    priors = class_priors(train_msgs, by)
    stats = class_feature_stats(train_values, by)
    return {"priors": priors, "stats": stats, "likelihoods": feature_likelihoods(stats, by),
            "train_values": train_values}

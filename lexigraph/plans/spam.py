"""SMS jobs: feed cleaning, the mean-TF-IDF spam classifier and its evaluation.

Pipeline: valid labelled messages -> tokens -> hashed term counts (100,000
buckets) -> smoothed TF-IDF fitted on all valid messages -> deterministic
80/20 split -> priors and likelihoods from the training part -> scores and
predictions for the test part -> metrics from one confusion table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.functions.arrays import unnest
from lexigraph.functions.hashing import hashed_term_counts
from lexigraph.functions.ranking import SCORE_DECIMALS, rank_within, score_desc
from lexigraph.functions.text import StopWords
from lexigraph.operators import classify as C
from lexigraph.operators import evaluate as E
from lexigraph.operators import messages as M
from lexigraph.operators import search as S
from lexigraph.operators.weekly import learn_weekly
from lexigraph.plans.store import write_table
from lexigraph.sources.tables import ensure_parallelism, read_table


def _sms(spark: SparkSession, base_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, base_dir, "sms_messages"))


def _stops(spark: SparkSession, base_dir: str) -> StopWords:
    return StopWords.from_frame(read_table(spark, base_dir, "stop_words"))


class SpamRun:
    """The classifier pipeline over one message table, built lazily once.

    Holds the DataFrames of every stage so that jobs reporting different
    stages share one definition.
    """

    def __init__(self, spark: SparkSession, base_dir: str, materialize: bool = False):
        """``materialize`` writes the tokens of the messages and the idf once, for
        jobs that read them in several actions; the feed is then read and
        tokenized once instead of once per action."""
        self.spark = spark
        sms = _sms(spark, base_dir)
        self.sms = sms
        self.stops = _stops(spark, base_dir)
        with_text = C.assign_split(C.labelled_messages(sms)).select("msg_id", "label", "split", "text")
        feats = C.featurize(with_text, self.stops, keep=["label", "split"], write=write_table if materialize else None)
        self.tokens = feats["tokens"]
        self.tf = feats["tf"]
        self.idf = feats["idf"]
        self.n_messages = feats["n_messages"]
        labelled_values = feats["values"]
        messages = self.tokens.select("msg_id", "label", "split")
        self.messages = messages
        #: ``(msg_id, label, split, feature, value)``
        self.labelled_values = labelled_values
        self.values = labelled_values.select("msg_id", "feature", "value")
        self.train_msgs = messages.where(F.col("split") == "train").select("msg_id", "label")
        self.test_msgs = messages.where(F.col("split") == "test").select("msg_id", "label")
        train_values = labelled_values.where(F.col("split") == "train").select(
            "msg_id", "label", "feature", "value")
        model = C.train_on_values(self.train_msgs, train_values)
        self.priors = model["priors"]
        self.stats = model["stats"]
        self.likelihoods = model["likelihoods"]
        self.train_values = model["train_values"]

    def test_scores(self) -> DataFrame:
        test_values = self.labelled_values.where(F.col("split") == "test").select(
            "msg_id", "feature", "value")
        return C.class_scores(self.test_msgs, test_values, self.priors, self.likelihoods)

    def test_predictions(self) -> DataFrame:
        pred = C.predict(self.test_scores())
        return self.test_msgs.join(pred, "msg_id").select("msg_id", "label", "prediction")


def sms_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean message table; invalid rows and per-reason counts are written aside."""
    clean, quarantine = M.ingest(read_table(spark, base_dir, "sms_messages"))
    quarantine = write_table(quarantine, "sms_quarantine")
    write_table(M.reason_counts(quarantine), "sms_quarantine_counts")
    return write_table(clean, "sms_clean")


def sms_late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(msg_id, status, delay_s)``: messages sent long before arrival or with a bad clock."""
    return write_table(M.late_arrivals(read_table(spark, base_dir, "sms_messages")), "sms_late_quarantine")


def sender_spam_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(sender, n, n_spam, share)``: valid messages and spam share per sender."""
    return M.sender_spam_share(read_table(spark, base_dir, "sms_messages"))


def sms_message_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(msg_id, label, tokens)``: classifier tokens of every valid message."""
    msgs = C.labelled_messages(_sms(spark, base_dir))
    return C.tokens(msgs, _stops(spark, base_dir), keep=["label"])


def sms_hashed_tf(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(msg_id, feature, tf)``: token counts in 100,000 MurmurHash3 buckets."""
    return SpamRun(spark, base_dir).tf.select("msg_id", "feature", "tf")


def sms_tfidf_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(msg_id, feature, value)``: smoothed TF-IDF values, idf fitted on all valid messages."""
    return SpamRun(spark, base_dir).values


def sms_train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(msg_id, label, split)``: the seeded 80/20 split."""
    msgs = C.assign_split(C.labelled_messages(read_table(spark, base_dir, "sms_messages")))
    return msgs.select("msg_id", "label", "split")


def sms_class_priors(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(label, n, prior)``: each label's share of the training messages."""
    msgs = C.assign_split(C.labelled_messages(read_table(spark, base_dir, "sms_messages")))
    return C.class_priors(msgs.where(F.col("split") == "train"))


def sms_class_feature_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(label, feature, weight)``: summed values per label and bucket in training."""
    return C.class_feature_weights(SpamRun(spark, base_dir).train_values)


def sms_class_total_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(label, total)``: total value per label in training."""
    run = SpamRun(spark, base_dir)
    return C.class_total_weights(run.priors, C.class_feature_weights(run.train_values))


def sms_class_feature_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(label, feature, total, n)``: sum and count of positive training values."""
    return SpamRun(spark, base_dir).stats


def sms_feature_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(label, feature, likelihood)``: mean positive training value, the model's table."""
    return SpamRun(spark, base_dir).likelihoods


def sms_class_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(msg_id, label, score)``: every test message scored under every label."""
    return SpamRun(spark, base_dir).test_scores()


def sms_predict_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(msg_id, label, prediction)``: predicted label of every test message."""
    return SpamRun(spark, base_dir).test_predictions()


def _stored_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_table(SpamRun(spark, base_dir).test_predictions(), "sms_test_predictions")


def sms_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(correct, total, accuracy)`` over the test messages."""
    return E.accuracy(_stored_predictions(spark, base_dir))


def sms_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(label, prediction, n)``: all four cells, absent ones as 0."""
    return E.confusion_matrix(_stored_predictions(spark, base_dir))


def sms_binary_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(tp, fp, tn, fn, precision, recall, f1)`` with spam as the positive class."""
    return E.binary_metrics(_stored_predictions(spark, base_dir))


def sms_per_class_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(label, total, correct, accuracy)``: per-class recall."""
    return E.per_class_accuracy(_stored_predictions(spark, base_dir))


def model_table(priors: DataFrame, likelihoods: DataFrame) -> DataFrame:
    """``(label, prior, feature, likelihood)``: one row per label and feature with a
    likelihood, plus one row per label with null feature carrying only the prior."""
    per_feature = likelihoods.join(priors.select("label", "prior"), "label").select(
        "label", "prior", "feature", "likelihood")
    per_label = priors.select("label", "prior", F.lit(None).cast("int").alias("feature"),
                              F.lit(None).cast("double").alias("likelihood"))
    return per_feature.unionByName(per_label)


def spam_model_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on the training split; store the model and the idf per bucket."""
    run = SpamRun(spark, base_dir, materialize=True)
    write_table(run.idf.withColumn("n_messages", run.n_messages), "spam_idf")
    return write_table(model_table(run.priors, run.likelihoods), "spam_model")


def spam_train_evaluate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole job: quarantine, featurize, split, train, test, report one metrics row."""
    run = SpamRun(spark, base_dir, materialize=True)
    _, quarantine = M.ingest(run.sms)
    write_table(quarantine, "sms_quarantine")
    # The messages are tested with the model as written, so it is trained once.
    run.priors = write_table(run.priors, "spam_priors")
    run.likelihoods = write_table(run.likelihoods, "spam_likelihoods")
    write_table(run.idf.withColumn("n_messages", run.n_messages), "spam_idf")
    pred = write_table(run.test_predictions(), "sms_test_predictions")
    counts = E.binary_counts(pred)
    acc = E.accuracy(pred).select("total", "accuracy")
    n_train = run.train_msgs.agg(F.count(F.lit(1))).scalar()
    row = (E.with_binary_metrics(counts)
           .withColumn("n_train", n_train)
           .withColumn("n_test", acc.select("total").scalar())
           .withColumn("accuracy", acc.select("accuracy").scalar()))
    return write_table(row.select("n_train", "n_test", "tp", "fp", "tn", "fn", "accuracy",
                                  "precision", "recall", "f1"), "spam_metrics")


def _all_scores(run: SpamRun) -> tuple[DataFrame, DataFrame]:
    """The tokens of every message with usable text, and its score under each label."""
    # The tokens of labelled messages are stored already; just the messages
    # without a valid label are read and tokenized here.
    unlabelled = run.sms.where(C.invalid_reason(F.col("label"), F.col("text")).isNotNull())
    rest = C.scorable_messages(unlabelled).join(run.messages.select("msg_id"), "msg_id", "left_anti")
    tokens = run.tokens.select("msg_id", "tokens").unionByName(write_table(C.tokens(rest, run.stops), "spam_unlabelled_tokens"))
    run.priors = write_table(run.priors, "spam_priors")
    run.likelihoods = write_table(run.likelihoods, "spam_likelihoods")
    return tokens, C.class_scores(tokens.select("msg_id"), _values(run, tokens), run.priors, run.likelihoods)


def _values(run: SpamRun, tokens: DataFrame) -> DataFrame:
    return C.tfidf(C.hashed_tf(tokens), run.idf, run.n_messages)


def sms_predict_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every message with usable text, labelled or not, with the trained model."""
    return C.predict_with_scores(_all_scores(SpamRun(spark, base_dir, materialize=True))[1])


def spam_reasons(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """``(msg_id, rank, token, contribution)``: the words that spoke most for spam in each message predicted as spam.

    A word contributes the value of its bucket times the difference of the bucket's log likelihoods.
    """
    run = SpamRun(spark, base_dir, materialize=True)
    tokens, scores = _all_scores(run)
    # The ids are written before they are joined, so that few of them are broadcast and the tokens stay where they are.
    ids = write_table(C.predict(scores).where(F.col("prediction") == "spam").select("msg_id"), "spam_blocked")
    blocked = write_table(tokens.join(ids, "msg_id", "left_semi"), "spam_blocked_tokens")

    def log_likelihood(label: str):
        found = F.max(F.when(F.col("label") == label, F.col("likelihood")))
        return F.log(F.coalesce(found, F.lit(C.LIKELIHOOD_FLOOR)))

    lean = run.likelihoods.groupBy("feature").agg((log_likelihood("spam") - log_likelihood("ham")).alias("lean"))
    buckets = (_values(run, blocked).join(F.broadcast(lean), "feature")
               .select("msg_id", "feature", (F.col("value") * F.col("lean")).alias("contribution"))
               .where(F.round("contribution", SCORE_DECIMALS) > 0))
    words = unnest(blocked, ["msg_id"], F.array_distinct("tokens"), "token").withColumn("_word", F.array("token"))
    hashed = hashed_term_counts(words, "_word", keep=["msg_id", "token"])
    ranked = rank_within(hashed.join(buckets, ["msg_id", "feature"]), ["msg_id"],
                         [score_desc("contribution"), F.col("token")], k)
    return ranked.select("msg_id", "rank", "token", "contribution")


def spam_weekly_learning(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(week_start, n_train, tp, fp, tn, fn, precision, recall, f1)``: a filter that learns weekly, tested on each new week."""
    return learn_weekly(C.labelled_messages(_sms(spark, base_dir)), _stops(spark, base_dir))


def spam_cutoff_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(percent, cutoff, flagged, precision, recall)``: what blocking more or fewer of the test messages costs."""
    run = SpamRun(spark, base_dir, materialize=True)
    scores = run.test_scores().groupBy("msg_id").pivot("label", list(C.LABELS)).agg(F.first("score"))
    margins = run.test_msgs.join(scores, "msg_id").select("label", F.round(F.col("spam") - F.col("ham"), 6).alias("margin"))
    return E.cutoff_curve(write_table(margins.where("margin is not null"), "spam_margins"))


def spam_cross_validation(spark: SparkSession, base_dir: str, folds: int = 5) -> DataFrame:
    """Five-fold quality of the classifier, all folds trained and tested in one plan.

    Each message trains the models of the other folds: its training rows are
    repeated once per such fold (``folds - 1`` copies), and every model key
    carries the fold, so no fold is run as a separate job.
    """
    run = SpamRun(spark, base_dir, materialize=True)
    msgs = C.assign_fold(run.messages.select("msg_id", "label"), folds)
    others = F.filter(F.sequence(F.lit(0), F.lit(folds - 1)), lambda k: k != F.col("fold"))
    train_rows = msgs.select("msg_id", "label", F.explode(others).alias("model_fold"))
    model = C.train(train_rows.withColumnRenamed("model_fold", "fold"), run.values, by=["fold"])
    test_msgs = msgs.select("msg_id", "fold", "label")
    test_values = run.values.join(test_msgs.select("msg_id", "fold"), "msg_id")
    scores = C.class_scores(test_msgs.select("msg_id", "fold"), test_values, model["priors"],
                            model["likelihoods"], by=["fold"])
    pred = C.predict(scores, by=["fold"]).join(test_msgs, ["msg_id", "fold"])
    counts = E.binary_counts(pred, by=["fold"])
    acc = E.accuracy(pred, by=["fold"]).select("fold", F.col("total").alias("n_test"), "accuracy")
    out = E.with_binary_metrics(counts).join(acc, "fold")
    # A fold that holds no message is reported as well.
    every = spark.range(folds).select(F.col("id").cast("int").alias("fold"))
    measures = [F.coalesce(c, F.lit(0.0)).alias(c) for c in ("accuracy", "precision", "recall", "f1")]
    return (every.join(out, "fold", "left")
            .select("fold", F.coalesce("n_test", F.lit(0).cast("bigint")).alias("n_test"), *measures).orderBy("fold"))


def sms_term_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(query_id, rank, msg_id, score)``: top ten messages by TF-IDF weight for
    each single-term query.

    Only the postings of the query terms are built: the archive is tokenized,
    cut to the lowercased query terms, and weighted with the archive size and
    the document frequency of those terms.
    """
    sms = _sms(spark, base_dir)
    docs = S.corpus_rows(sms, "text").dropDuplicates(["msg_id"]).select("msg_id", "text")
    kinds = S.query_kinds(read_table(spark, base_dir, "search_queries"))
    single = kinds.where(F.col("kind") == "single").select("query_id", "query")
    tokens = S.tokenize(docs, "msg_id", "text", _stops(spark, base_dir))
    terms = single.select(F.lower("query").alias("term"))
    post = S.postings_for_terms(tokens, "msg_id", terms, S.corpus_size(docs).scalar())
    return S.single_term_search(post, single, "msg_id")

"""Toxicity scoring with a small bidirectional recurrent network, trained here in NumPy.

A text is read in overlapping windows of words. A word enters the network as the sum of an embedding of the word itself
and embeddings of its first and last characters, so that an insult is known again in other inflections. Two gated
recurrent layers read the window forwards and backwards, attention picks the words that matter, and a logistic unit gives
the window's score. A text is as toxic as its worst window.

Labels exist for whole texts only. So the network first learns from all windows of toxic texts as if each was toxic, and
then again from those windows only that stand out from the windows of other texts. Words and word ends that are about as common
in toxic texts as in others tell nothing, so they keep a neutral embedding. Which ones tell is counted over all labelled
texts. Windows without any telling word are alike to the network, and are scored once for each length.

The network gets its first weights from a few examples, among which toxic texts with rare telling words are preferred. From
there it learns from all labelled texts: each Spark task trains a copy of the network on its own texts, and the changes of all
copies are averaged. An embedding is averaged over the copies that met its word, so that the insults of a rare language count
in full. All labelled texts then set the threshold. How the texts are spread over tasks changes the weights a little.
"""

from __future__ import annotations

import copy
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.llm.words import PUNCTUATION, distinct, span_hashes, words
from lexigraph.plans.store import write_table
from lexigraph.sources.tables import read_table

#: Labelled texts of each kind that give the network its first weights; and windows of each of them.
SAMPLE_TEXTS = 1500
SAMPLE_WINDOWS = 6
#: How often the network then learns from all labelled texts, and how fast.
PASSES, PASS_RATE = 1, 0.003
#: Steps of a logit by which texts are counted to set the threshold.
LOGIT_STEPS = 1000

#: Words in a window, and words from one window to the next.
WINDOW, STRIDE = 48, 36
#: Units of each layer.
UNITS = 8
#: Bytes at a word's start and end that have embeddings of their own.
FIRST, LONGER, LAST = 4, 6, 4
#: Parts of a word that enter the network: the word and those three.
PARTS = 4
#: Places of the table that finds a part's embedding.
SLOTS = 1 << 20
#: How much worse a clean text called toxic is than a toxic text missed.
FALSE_ALARM = 10
#: Standard deviations by which a part's number of toxic texts must differ from chance before it gets an embedding, and how
#: many times as common it must be in one kind of text as in the other.
TELLING, CLEARLY = 4.5, 1.5
#: Parts with an embedding at most, the most one-sided ones.
MOST_PARTS = 1 << 16
#: Examples that the first weights should see of each part that speaks for a toxic text. For them, the toxic texts of the sample may
#: become ``MORE`` times as many.
EXAMPLES, MORE = 20, 4


def word_parts(texts: pa.Array):
    """For slices of the texts: the hashes of each word's parts, a column for each part, and the offsets of the texts."""
    for _, found in words(texts, PUNCTUATION):
        starts, ends = found.starts, found.ends
        hashes = [found.hashes, span_hashes(found.data, starts, np.minimum(starts + FIRST, ends)),
                  span_hashes(found.data, starts, np.minimum(starts + LONGER, ends)),
                  span_hashes(found.data, np.maximum(ends - LAST, starts), ends)]
        # Parts of one word may be the same bytes, but have embeddings of their own.
        yield np.stack([((h + np.uint64(k)) >> np.uint64(16)).astype(np.uint32) * np.uint32(PARTS) + np.uint32(k)
                        for k, h in enumerate(hashes)], 1), found.offsets


class Vocabulary(NamedTuple):
    """Finds the embedding of a word part: ``parts`` holds the known part of each slot and ``rows`` its embedding, from 1."""

    parts: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, known: np.ndarray) -> Vocabulary:
        parts, rows = np.zeros(SLOTS, np.uint32), np.zeros(SLOTS, np.int32)
        slot = (known >> np.uint32(2)) % SLOTS
        parts[slot], rows[slot] = known, np.arange(1, len(known) + 1)
        return cls(parts, rows)

    def find(self, parts: np.ndarray) -> np.ndarray:
        """Each part's embedding, 0 for an unknown part."""
        slot = (parts >> np.uint32(2)) % SLOTS
        return np.where(self.parts[slot] == parts, self.rows[slot], 0)


def windows(offsets: np.ndarray, stride: int = STRIDE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of the texts: their text, first word and length. An empty text has none, the last window ends its text."""
    size = np.diff(offsets)
    count = np.where(size > 0, 1 + np.maximum(0, -(-(size - WINDOW) // stride)), 0)
    text = np.repeat(np.arange(len(size)), count)
    k = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    start = np.minimum(k * stride, np.maximum(size[text] - WINDOW, 0))
    return text, offsets[text] + start, np.minimum(size[text], WINDOW)


def _side_by_side(start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the windows' words, a column for each window, and which of them exist."""
    step = np.arange(size.max())[:, None]
    there = step < size
    return np.where(there, start + step, start), there


def _neutral(told: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Which windows hold no telling word."""
    telling = np.concatenate([[0], np.cumsum(told)])
    return telling[start + size] == telling[start]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Network(NamedTuple):
    """Embeddings, already multiplied with the input weights of both layers; recurrent, attention and output weights."""

    vocabulary: Vocabulary
    inputs: np.ndarray  # embeddings, 2 layers * 3 gates * UNITS; the first stands for unknown parts and stays 0
    gates: np.ndarray  # 2 layers, UNITS, 2 * UNITS
    state: np.ndarray  # 2 layers, UNITS, UNITS
    attention: np.ndarray  # 2 * UNITS
    output: np.ndarray  # 2 * UNITS + 1

    @classmethod
    def start(cls, known: np.ndarray, seed: int) -> Network:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        return cls(Vocabulary.of(known), np.zeros((len(known) + 1, 6 * UNITS), np.float32), draw(2, UNITS, 2 * UNITS), draw(2, UNITS, UNITS),
                   draw(2 * UNITS), draw(2 * UNITS + 1))

    def read(self, entered: np.ndarray, keep: bool = False):
        """States of both layers after every word of the windows: words, windows, units. ``keep`` returns the steps too."""
        steps, count, _ = entered.shape
        states = np.empty((steps, count, 2 * UNITS), np.float32)
        kept = []
        for layer in range(2):
            own = entered[:, :, layer * 3 * UNITS : (layer + 1) * 3 * UNITS]
            h = np.zeros((count, UNITS), np.float32)
            for t in range(steps) if layer == 0 else range(steps - 1, -1, -1):
                both = _sigmoid(own[t, :, : 2 * UNITS] + h @ self.gates[layer])
                update, reset = both[:, :UNITS], both[:, UNITS:]
                new = np.tanh(own[t, :, 2 * UNITS :] + (reset * h) @ self.state[layer])
                if keep:
                    kept.append((layer, t, h, update, reset, new))
                h = h + update * (new - h)
                states[t, :, layer * UNITS : (layer + 1) * UNITS] = h
        return states, kept

    def attend(self, states: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Attention of every word, the pooled states and the logits of the windows."""
        weight = np.where(there, states @ self.attention, -np.inf)
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tn,tnu->nu", weight, states)
        return weight, pooled, pooled @ self.output[:-1] + self.output[-1]

    def window_logits(self, rows: np.ndarray, start: np.ndarray, size: np.ndarray, batch: int = 1024) -> np.ndarray:
        """Logits of the given windows over the texts' words."""
        told = rows.any(1)
        neutral = _neutral(told, start, size)
        logits = np.empty(len(start), np.float32)
        for length in np.unique(size[neutral]):
            nothing = np.zeros((length, 1, self.inputs.shape[1]), np.float32)
            logits[neutral & (size == length)] = self.attend(self.read(nothing)[0], np.ones((length, 1), bool))[2]
        by_size = np.flatnonzero(~neutral)
        by_size = by_size[np.argsort(size[by_size], kind="stable")]
        for first in range(0, len(by_size), batch):
            own = by_size[first : first + batch]
            place, there = _side_by_side(start[own], size[own])
            entered = np.zeros((*place.shape, self.inputs.shape[1]), np.float32)
            step, window = np.nonzero(told[place] & there)
            entered[step, window] = self.inputs[rows[place[step, window]]].sum(1)
            logits[own] = self.attend(self.read(entered)[0], there)[2]
        return logits


def _gradients(net: Network, rows: np.ndarray, start: np.ndarray, size: np.ndarray, label: np.ndarray, weight: np.ndarray):
    """Gradients of the log loss, averaged by the windows' weights: those of the embeddings by word, the rows they belong to, and the other weights'."""
    place, there = _side_by_side(start, size)
    own = rows[place]
    entered = net.inputs[own].sum(2)
    entered[~there] = 0
    states, kept = net.read(entered, keep=True)
    error = weight / weight.sum()
    weight, pooled, logit = net.attend(states, there)
    error = ((_sigmoid(logit) - label) * error).astype(np.float32)
    d_output = np.append(error @ pooled, error.sum())
    d_pooled = error[:, None] * net.output[:-1]
    d_weight = np.einsum("nu,tnu->tn", d_pooled, states)
    d_attend = weight * (d_weight - (weight * d_weight).sum(0))
    d_states = weight[:, :, None] * d_pooled + d_attend[:, :, None] * net.attention
    d_attention = np.einsum("tn,tnu->u", d_attend, states)
    d_entered = np.zeros_like(entered)
    d_gates, d_state = np.zeros_like(net.gates), np.zeros_like(net.state)
    carried = None
    for layer, t, h, update, reset, new in reversed(kept):
        if carried is None or carried[0] != layer:
            carried = layer, np.zeros_like(h)
        d_h = carried[1] + d_states[t, :, layer * UNITS : (layer + 1) * UNITS]
        d_new = d_h * update * (1 - new * new)
        d_reset_h = d_new @ net.state[layer].T
        d_both = np.concatenate([d_h * (new - h) * update * (1 - update), d_reset_h * h * reset * (1 - reset)], 1)
        d_state[layer] += (reset * h).T @ d_new
        d_gates[layer] += h.T @ d_both
        d_entered[t, :, layer * 3 * UNITS : (layer + 1) * 3 * UNITS] = np.concatenate([d_both, d_new], 1)
        carried = layer, d_h * (1 - update) + d_reset_h * reset + d_both @ net.gates[layer].T
    return own[there], d_entered[there], (d_gates, d_state, d_attention.astype(np.float32), d_output.astype(np.float32))


def _part_counts(labelled: DataFrame) -> DataFrame:
    """In how many toxic and other texts each word part occurs: ``(part, bad, good)``."""

    def count(batches):
        for batch in batches:
            toxic, at, held = batch["toxic"].to_numpy(), 0, [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
            for parts, offsets in word_parts(batch["text"]):
                text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
                once = distinct((text[:, None] << 32 | parts.astype(np.int64)).ravel())
                held.append(np.unique((once & 0xFFFFFFFF) << 1 | toxic[at + (once >> 32)], return_counts=True))
                at += len(offsets) - 1
            found, place = np.unique(np.concatenate([x for x, _ in held]), return_inverse=True)
            times = np.bincount(place, np.concatenate([n for _, n in held]), len(found)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found >> 1), pa.array(times * (found & 1)), pa.array(times * (1 - (found & 1)))],
                                             ["part", "bad", "good"])

    return (labelled.select("text", "toxic").mapInArrow(count, "part long, bad long, good long")
            .groupBy("part").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")))


def _telling(labelled: DataFrame, bad_texts: int, good_texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The parts that toxic texts hold clearly more or less often than other texts, the most one-sided last.

    With each comes the number of toxic texts that hold it, or of all toxic texts where it speaks for a clean one, and how
    strongly it speaks for a toxic text, 0 for a clean one.
    """
    if not bad_texts or not good_texts:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0)
    share = bad_texts / (bad_texts + good_texts)
    bad, good = F.col("bad"), F.col("good")
    # The likelihood ratio holds for rare parts too, where the counts are far from normally distributed.
    surprise = lambda seen, share: F.when(seen > 0, seen * F.log(seen / ((bad + good) * share))).otherwise(0.0)
    lean = F.log((bad + 0.5) / bad_texts) - F.log((good + 0.5) / good_texts)
    found = (_part_counts(labelled).where(2 * (surprise(bad, share) + surprise(good, 1 - share)) > TELLING**2)
             .select("part", "bad", lean.alias("lean")).where(F.abs("lean") > float(np.log(CLEARLY)))
             .orderBy(F.desc(F.abs("lean")), "part").limit(MOST_PARTS).toPandas()[::-1])
    return (found["part"].to_numpy(np.uint32), np.where(found["lean"] > 0, found["bad"], bad_texts).astype(np.int64),
            np.maximum(found["lean"].to_numpy(float), 0))


def _examples(labelled: DataFrame, known: np.ndarray, texts_with: np.ndarray, bad_texts: int, sample_texts: int) -> list:
    """Ids of toxic texts to learn from: a random choice in which a text's chance grows with the rarity of its telling parts."""
    shared = labelled.sparkSession.sparkContext.broadcast((Vocabulary.of(known), np.concatenate([[bad_texts], texts_with])))

    def rank(batches):
        vocabulary, texts_with = shared.value
        for batch in batches:
            rarest = [np.zeros(0, np.int64)]
            for parts, offsets in word_parts(batch["text"]):
                least = np.full(len(offsets) - 1, bad_texts)
                np.minimum.at(least, np.repeat(np.arange(len(least)), np.diff(offsets)), texts_with[vocabulary.find(parts)].min(1))
                rarest.append(least)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(batch["draw"].to_numpy() * np.concatenate(rarest))], ["doc_id", "place"])

    draw = (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)).alias("draw")
    # A text comes before place p with chance p / (texts with its rarest part), so about p of them do for every part.
    ranked = (labelled.where("toxic = 1").select("doc_id", draw, "text")
              .mapInArrow(rank, f"doc_id {labelled.schema['doc_id'].dataType.simpleString()}, place double")
              .orderBy("place", "doc_id").limit(MORE * sample_texts).collect())
    return [r["doc_id"] for n, r in enumerate(ranked) if n < sample_texts or r["place"] < EXAMPLES]


class Learner:
    """A network in training, with the gradients it has met, which set the length of its next steps."""

    def __init__(self, net: Network):
        self.net, self.steps = net, 0
        self.first, self.second = [[np.zeros_like(x) for x in net[1:]] for _ in range(2)]

    def step(self, rows: np.ndarray, start: np.ndarray, size: np.ndarray, label: np.ndarray, weight: np.ndarray, rate: float) -> np.ndarray:
        """Learn from some windows; returns the embeddings that changed."""
        where, d_inputs, rest = _gradients(self.net, rows, start, size, label, weight)
        self.steps += 1
        scale = rate * np.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
        for x, d, m, v in zip(self.net[2:], rest, self.first[1:], self.second[1:]):
            m += 0.1 * (d - m)
            v += 0.001 * (d * d - v)
            x -= (scale * m / (np.sqrt(v) + 1e-8)).astype(np.float32)
        word, part = np.nonzero(where)
        if not len(word):
            return word
        where = where[word, part]
        order = np.argsort(where, kind="stable")
        touched, cuts = np.unique(where[order], return_index=True)
        d = np.add.reduceat(d_inputs[word[order]], cuts)
        self.second[0][touched] += d * d
        self.net.inputs[touched] -= 5 * rate * d / (np.sqrt(self.second[0][touched]) + 1e-8)
        return touched

    def weights(self) -> np.ndarray:
        """All weights as rows of one table: a row for each embedding, then the others."""
        others = np.concatenate([x.ravel() for x in self.net[2:]])
        return np.concatenate([self.net.inputs, np.pad(others, (0, -len(others) % (6 * UNITS))).reshape(-1, 6 * UNITS)])

    def add(self, rows: np.ndarray, change: np.ndarray) -> None:
        """Change some rows of that table."""
        all_rows = self.weights()
        all_rows[rows] += change
        self.net.inputs[:] = all_rows[: len(self.net.inputs)]
        others, at = all_rows[len(self.net.inputs) :].ravel(), 0
        for x in self.net[2:]:
            x[...] = others[at : at + x.size].reshape(x.shape)
            at += x.size


def _worth_learning(text: np.ndarray, label: np.ndarray, logit: np.ndarray, texts: int) -> np.ndarray:
    """All windows of clean texts, and those of toxic texts that stand out from them or are the worst of their text."""
    usual = np.quantile(logit[label == 0], 0.995) if (label == 0).any() else np.inf
    return np.flatnonzero((label == 0) | (logit > usual) | (logit == _worst(text, logit, texts)[text]))


def train(known: np.ndarray, parts: np.ndarray, offsets: np.ndarray, toxic: np.ndarray, seed: int = 7, rounds: int = 3,
          batch: int = 256, rate: float = 0.01) -> Learner:
    """Train a new network on windows of texts, with a label for each text. ``known`` parts tell.

    A text is given as the parts of its windows' words, one window after the other.
    """
    rng = np.random.default_rng(seed)
    learner = Learner(Network.start(known, seed))
    net = learner.net
    rows = net.vocabulary.find(parts)
    text, start, size = windows(offsets, WINDOW)
    label = toxic[text].astype(np.float32)
    used = np.arange(len(text))
    for turn in range(rounds):
        if turn:
            used = _worth_learning(text, label, net.window_logits(rows, start, size), len(toxic))
        # As many toxic windows as others in every batch, so that rare toxic texts count.
        bad, good = (rng.permutation(used[label[used] == x]) for x in (1, 0))
        if not len(bad) or not len(good):
            net.output[-1] = 4.0 if len(bad) else -4.0  # all embeddings are still neutral, so this is every window's logit
            return learner
        for k in range(max(len(bad), len(good)) * 2 // batch + 1):
            some = np.concatenate([np.take(x, np.arange(k * batch // 2, (k + 1) * batch // 2), mode="wrap") for x in (bad, good)])
            learner.step(rows, start[some], size[some], label[some], np.ones(len(some)), rate)
    return learner


def _learn_from_all(labelled: DataFrame, learner: Learner, batch: int = 256) -> None:
    """Let a copy of the network learn from the texts of each partition, and add the copies' average change to ``learner``."""
    shared = labelled.sparkSession.sparkContext.broadcast(learner)
    columns = [f"w{k}" for k in range(6 * UNITS)]

    def read(batches):
        # Later tasks of the same worker begin with the shared weights too.
        own, rng = copy.deepcopy(shared.value), np.random.default_rng(7)
        before, times, seen = own.weights(), np.zeros(len(own.weights())), np.ones(2)
        for texts in batches:
            toxic, at = texts["toxic"].to_numpy(), 0
            for parts, offsets in word_parts(texts["text"]):
                count = len(offsets) - 1
                rows = own.net.vocabulary.find(parts)
                text, start, size = windows(offsets)
                label = toxic[at + text]
                at += count
                used = _worth_learning(text, label, own.net.window_logits(rows, start, size), count)
                seen += np.bincount(label[used], minlength=2)
                # Toxic windows weigh as much as others in all. Neutral ones of one length and label are one window with their weight.
                weight = seen.sum() / 2 / seen[label]
                neutral = _neutral(rows.any(1), start, size)[used]
                telling = rng.permutation(used[~neutral])
                steps = -(-len(telling) // batch) or int(len(used) > 0)
                _, alike, many = np.unique(size[used[neutral]] * 2 + label[used[neutral]], return_index=True, return_counts=True)
                alike = used[neutral][alike]
                for k in range(steps):
                    some = np.concatenate([telling[k::steps], alike])
                    share = np.concatenate([np.ones(len(some) - len(alike)), many / steps])
                    times[own.step(rows, start[some], size[some], label[some], weight[some] * share, PASS_RATE)] += 1
                    times[len(own.net.inputs) :] += 1
        changed = np.flatnonzero(times)
        change = (own.weights()[changed] - before[changed]) * times[changed, None]
        yield pa.RecordBatch.from_arrays([pa.array(changed), pa.array(times[changed]), *map(pa.array, change.astype(np.float32).T.copy())],
                                         ["place", "times", *columns])

    found = (labelled.select("text", "toxic").mapInArrow(read, f"place long, times double, {', '.join(f'{c} float' for c in columns)}")
             .groupBy("place").agg(*[(F.sum(c) / F.sum("times")).cast("float").alias(c) for c in columns]).toPandas())
    learner.add(found["place"].to_numpy(int), found[columns].to_numpy(np.float32))


def _quantile(values: np.ndarray, texts: np.ndarray, share: float) -> float:
    """The value that a share of the texts doesn't exceed; the values rise."""
    total = np.cumsum(texts)
    return values[np.searchsorted(total, share * total[-1])]


def _set_threshold(net: Network, worst: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> None:
    """Move the threshold to where the texts' worst windows tell toxic texts from others best.

    ``texts`` counts the texts with each label and rising logit of the worst window.
    """
    (bad, of_bad), (good, of_good) = ((worst[toxic == x], texts[toxic == x]) for x in (1, 0))
    if len(bad) and len(good):
        edges = np.linspace(_quantile(good, of_good, 0.5), _quantile(bad, of_bad, 0.5), 101)
        wrong = [of_bad[bad < x].sum() / of_bad.sum() + FALSE_ALARM * of_good[good >= x].sum() / of_good.sum() for x in edges]
        net.output[-1] -= np.quantile(edges[np.flatnonzero(wrong <= min(wrong) + 1e-9)], 0.7)


def _worst(text: np.ndarray, logit: np.ndarray, texts: int) -> np.ndarray:
    """The highest logit among each text's windows, minus infinity for a text without one."""
    worst = np.full(texts, -np.inf)
    np.maximum.at(worst, text, logit)
    return worst


def learn(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> Network:
    """Learn from all labelled texts, beginning with about ``sample_texts`` of each label. ``labels`` holds ``(doc_id, toxic)``."""
    labels = labels.select("doc_id", F.col("toxic").cast("int")).where("toxic in (0, 1)")
    # Labels grow with the documents, so they are merged and not sent to every task.
    labelled = write_table(docs.select("doc_id", "text").join(labels.hint("merge"), "doc_id"), "toxicity/labelled")
    counts = {r[0]: r[1] for r in labelled.groupBy("toxic").count().collect()}
    bad_texts, good_texts = counts.get(1, 0), counts.get(0, 0)
    known, texts_with, lean = _telling(labelled, bad_texts, good_texts)
    bad = F.col("doc_id").isin(_examples(labelled, known, texts_with, bad_texts, sample_texts))
    some = lambda texts, of, seed: F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) < min(1.0, texts / max(of, 1)) * (1 << 30)
    shared = labelled.sparkSession.sparkContext.broadcast((Vocabulary.of(known), np.concatenate([[0], lean])))

    def read(batches):
        vocabulary, lean = shared.value
        for batch in batches:
            toxic, at = batch["toxic"].to_pylist(), 0
            for parts, offsets in word_parts(batch["text"]):
                strength = lean[vocabulary.find(parts)].max(1)
                for a, b in zip(offsets[:-1], offsets[1:]):
                    yield pa.RecordBatch.from_arrays([pa.array([toxic[at]], pa.int32()),
                                                      pa.array([_excerpt(parts[a:b], strength[a:b]).tobytes()], pa.binary())],
                                                     ["toxic", "parts"])
                    at += 1

    texts = (labelled.where(F.when(F.col("toxic") == 1, bad).otherwise(some(sample_texts, good_texts, 1))).select("text", "toxic")
             .mapInArrow(read, "toxic int, parts binary").orderBy("toxic", F.xxhash64("parts")).collect())
    parts = [np.frombuffer(r["parts"], np.uint32).reshape(-1, PARTS) for r in texts]
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in parts])]).astype(np.int64)
    learner = train(known, np.concatenate([np.zeros((0, PARTS), np.uint32), *parts]), offsets, np.array([r["toxic"] for r in texts], int))
    net = learner.net
    if not bad_texts or not good_texts:
        return net
    for _ in range(PASSES):
        _learn_from_all(labelled, learner)

    # A text counts by the worst of all its windows, so whole texts set the threshold.
    trained = labelled.sparkSession.sparkContext.broadcast(net)

    def judge(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(_text_logits(trained.value, batch["text"]))], ["toxic", "worst"])

    judged = (labelled.select("text", "toxic").mapInArrow(judge, "toxic int, worst double").where(F.col("worst") > float("-inf"))
              .groupBy("toxic", F.round(F.col("worst") * LOGIT_STEPS).alias("worst")).agg(F.count(F.lit(1)).alias("texts"))
              .orderBy("worst").toPandas())
    _set_threshold(net, judged["worst"].to_numpy(float) / LOGIT_STEPS, judged["toxic"].to_numpy(int), judged["texts"].to_numpy(int))
    return net


def _excerpt(parts: np.ndarray, strength: np.ndarray) -> np.ndarray:
    """The words of the windows that a text is learned from: half of them the most toxic by its words, half spread over it."""
    _, start, size = windows(np.array([0, len(parts)]))
    if not len(start):
        return parts
    total = np.concatenate([[0], np.cumsum(strength)])
    order = np.argsort(total[start] - total[start + size], kind="stable")
    worst, rest = order[: SAMPLE_WINDOWS // 2], np.sort(order[SAMPLE_WINDOWS // 2 :])
    spread = rest[np.unique(np.linspace(0, len(rest) - 1, SAMPLE_WINDOWS - len(worst)).astype(int))] if len(rest) else rest
    return np.concatenate([parts[start[k] : start[k] + size[k]] for k in (*worst, *spread)])


def _text_logits(net: Network, texts: pa.Array) -> np.ndarray:
    """The logit of each text's worst window, minus infinity for a text without a word."""
    found = [np.zeros(0)]
    for parts, offsets in word_parts(texts):
        text, start, size = windows(offsets)
        found.append(_worst(text, net.window_logits(net.vocabulary.find(parts), start, size), len(offsets) - 1))
    return np.concatenate(found)


def score_toxicity(docs: DataFrame, net: Network) -> DataFrame:
    """All columns of ``docs``, with ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5).

    The score is that of the text's most toxic window. A null text or one without a word scores 0. Repeated rows get equal
    scores. Columns with these names are replaced, all others are passed on.
    """
    docs = docs.drop("score", "predicted")
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def predict(batches):
        net = shared.value
        for batch in batches:
            worst = _text_logits(net, batch["text"])
            score = _sigmoid(np.maximum(worst, -60)) * np.isfinite(worst)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                                             [*batch.schema.names, "score", "predicted"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(predict, f"{kinds}, score double, predicted int")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document, with a fifth of them held out of the learning."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    net = learn(docs, labels.where(~held_out))
    return score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), net).drop("text")

"""Scoring texts with a weighted backoff automaton built from the corpus's own n-grams.

The model is an interpolated n-gram model. Seen histories are the automaton's states. A seen n-gram is an arc with its
smoothed log-probability; a state's failure arc drops the oldest word of the history and costs the weight that the
smoothing leaves to shorter histories. A text is read once from left to right: each token follows its arc, or failure
arcs until one is found, and the weights on the way add up to the text's log-probability.

The counts come from all training texts of the corpus. As they grow with it, no task holds them all: each block of
documents gets the counts of the n-grams that it holds and builds the part of the automaton that its texts can reach.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.llm import corpus_counts as CC
from lexigraph.llm.words import WHITE_SPACE, chain, words
from lexigraph.sources.tables import read_table

#: The token that ends every text, and the history that every text starts with. No word has these hashes.
END, START = np.uint64(1), np.uint64(2)

#: Longest n-gram.
ORDER = 3
#: Weight of the shorter history's estimate, in observations: p = (count + PRIOR * shorter) / (history + PRIOR).
PRIOR = 20.0
#: Bits of an n-gram's key beyond those that count the corpus's bytes: fewer than one n-gram in a million is taken for another.
SPARE_BITS = 18
#: Tokens that one lane of the traversal reads; longer texts are read by several lanes side by side.
LANE = 256


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of a block, each text closed by ``END``, and the offsets of the texts."""
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, found in words(texts, WHITE_SPACE):
        hashes.append(np.insert(found.hashes, found.offsets[1:], END))
        counts.append(np.diff(found.offsets) + 1)
    return np.concatenate(hashes), np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int64)


def _key_bits(text_bytes: int) -> np.uint64:
    """The bits that the keys of n-grams use. Single tokens use all 64."""
    width = min(64, text_bytes.bit_length() + SPARE_BITS)
    return np.uint64((1 << 64) - (1 << (64 - width)))


def _grams(tokens: np.ndarray, offsets: np.ndarray, order: int, bits: np.uint64) -> list[np.ndarray]:
    """For each length up to ``order``, the n-gram ending at each token. Before a text stands ``START``."""
    grams = [tokens]
    for _ in range(1, order):
        history = np.roll(grams[-1], 1)
        history[offsets[:-1]] = START
        grams.append(chain(history, tokens) & bits)
    return grams


class Automaton:
    """States, arcs and failure arcs over the n-grams of one block, with counts from the whole corpus.

    State 0 is the empty history and state 1 the start of a text. Every other state is a seen n-gram shorter than the
    model's order.
    """

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray, totals: CC.Totals, order: int, prior: float,
                 bits: np.uint64):
        grams = _grams(tokens, offsets, order, bits)
        self.bits = bits
        self.total, self.distinct = totals.seen(0), totals.distinct(0)
        self.keys, self.counts, places = [], [], []
        ends = 0
        for k, gram in enumerate(grams):
            keys, first, place = np.unique(gram, return_index=True, return_inverse=True)
            counts = totals.of(k)
            self.keys.append(keys)
            self.counts.append(counts)
            places.append((first, place))
            if k == 0:
                ends = int(counts[np.searchsorted(keys, END)])  # training texts
        self.token_counts = self.counts[0][places[0][1]]
        unseen = self.total + self.distinct + 1.0
        chance = (self.counts[0] + 1.0) / unseen
        self.weights = [np.log10(chance)]
        self.targets = []
        self.state_keys, self.fail_weights, self.fails = [0, int(START)], [0.0, np.log10(prior / (ends + prior))], [0, 0]
        self.lengths = [0, 1]
        state_of = np.zeros(len(self.keys[0]), np.int64)
        states = [np.array(self.state_keys, np.uint64)], [np.array(self.fail_weights)], [np.zeros(2, np.int64)], [np.array([0, 1])]
        made = 2
        for k in range(order):
            first, place = places[k]
            counts = self.counts[k]
            if k:
                shorter = places[k - 1][1][first]
                opens = np.isin(first, offsets[:-1])
                history = np.where(opens, ends, self.counts[k - 1][places[k - 1][1][first - 1]])
                chance = (counts + prior * chance[shorter]) / (history + prior)
                self.weights.append(np.log10(chance))
            lower = state_of[places[k - 1][1][first]] if k else np.zeros(len(counts), np.int64)
            if k < order - 1:  # a seen n-gram is a state of its own, else its longest seen end is
                seen = counts > 0
                state_of = np.where(seen, made + np.cumsum(seen) - 1, lower)
                made += int(seen.sum())
                for part, new in zip(states, (self.keys[k][seen], np.log10(prior / (counts[seen] + prior)), lower[seen],
                                              np.full(int(seen.sum()), k + 1))):
                    part.append(new)
                self.targets.append(state_of)
            else:
                self.targets.append(lower)
        self.state_keys, self.fail_weights, self.fails, self.lengths = map(np.concatenate, states)

    def step(self, state: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read one token in every lane: the next states and the log10 probabilities."""
        weight, after = np.zeros(len(state)), np.zeros(len(state), np.int64)
        open_ = np.arange(len(state))
        while len(open_):
            now, length = state[open_], self.lengths[state[open_]]
            found = np.zeros(len(open_), bool)
            for k in np.unique(length):
                own = np.flatnonzero(length == k)
                lane = open_[own]
                key = token[lane] if k == 0 else chain(self.state_keys[now[own]], token[lane]) & self.bits
                at = np.minimum(np.searchsorted(self.keys[k], key), len(self.keys[k]) - 1)
                hit = (self.keys[k][at] == key) & ((self.counts[k][at] > 0) | (k == 0))
                weight[lane[hit]] += self.weights[k][at[hit]]
                after[lane[hit]] = self.targets[k][at[hit]]
                found[own] = hit
            open_, now = open_[~found], now[~found]
            weight[open_] += self.fail_weights[now]
            state = state.copy()
            state[open_] = self.fails[now]
        return after, weight

    def traverse(self, tokens: np.ndarray, offsets: np.ndarray, order: int, lane: int = LANE) -> np.ndarray:
        """Log10 probability of every text. A lane first reads the ``order - 1`` tokens before its own, unweighted."""
        sizes = np.diff(offsets)
        lanes = -(-sizes // lane)
        text = np.repeat(np.arange(len(sizes)), lanes)
        part = np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        start = offsets[text] + part * lane
        stop = np.minimum(start + lane, offsets[text + 1])
        by_size = np.argsort(start - stop, kind="stable")
        text, part, start, stop = text[by_size], part[by_size], start[by_size], stop[by_size]
        state = np.where(part == 0, 1 if order > 1 else 0, 0)
        for back in range(order - 1, 0, -1):
            late = np.flatnonzero(part > 0)
            if len(late):
                state[late], _ = self.step(state[late], tokens[start[late] - back])
        score, size = np.zeros(len(text)), stop - start
        for t in range(int(size.max(initial=0))):
            running = int(np.searchsorted(-size, -t, "left"))
            state[:running], weight = self.step(state[:running], tokens[start[:running] + t])
            score[:running] += weight
        return np.bincount(text, score, len(sizes))


def score_texts(docs: DataFrame, train: Column, order: int = ORDER, prior: float = PRIOR,
                block_bytes: int = CC.BLOCK_BYTES) -> DataFrame:
    """Log-probability of every text under a model of the texts for which ``train`` holds.

    Returns ``(doc_id, trained, n_tokens, n_known, train_tokens, base_score, score)``. ``n_known`` tokens occur in
    training texts, ``base_score`` is the add-one unigram log10 probability and ``score`` that of the n-gram model.
    A null text counts as empty: its one token is the end. A null in ``train`` means no. Repeated rows are scored and
    counted each; other columns are ignored. Without training texts every token is unknown.
    """
    docs, blocks = CC.in_blocks(docs.select("doc_id", "text", F.coalesce(train, F.lit(False)).alias("trained")),
                                block_bytes=block_bytes)
    bits = _key_bits(blocks * block_bytes)

    def count(table: pa.Table) -> CC.Counted:
        tokens, offsets = _tokens(table["text"])
        trained = np.repeat(table["trained"].to_numpy(), np.diff(offsets))
        return [CC.merge_counts(gram, trained)[:2] for gram in _grams(tokens, offsets, order, bits)]

    def score(table: pa.Table, totals: pa.Table) -> pa.Table:
        if not len(table):
            return schema.empty_table()
        tokens, offsets = _tokens(table["text"])
        model = Automaton(tokens, offsets, CC.Totals(totals), order, prior, bits)
        sums = lambda values: np.add.reduceat(values, offsets[:-1])
        size = np.diff(offsets)
        base = sums(np.log10(model.token_counts + 1.0)) - size * np.log10(model.total + model.distinct + 1.0)
        return pa.table([table["doc_id"], table["trained"], size, sums((model.token_counts > 0).astype(np.int64)),
                         np.full(len(size), model.total), base, model.traverse(tokens, offsets, order)], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("trained", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                        ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])
    totals = CC.corpus_totals(docs, blocks, count)
    return (docs.groupBy("block").cogroup(totals.groupBy("block"))
            .applyInArrow(score, "doc_id long, trained boolean, n_tokens long, n_known long, train_tokens long, "
                                 "base_score double, score double"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document with a model learned from six sevenths of them; the rest are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_texts(read_table(spark, base_dir, "documents"), ~held_out)
    return scores.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")

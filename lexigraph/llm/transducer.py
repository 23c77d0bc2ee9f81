"""Byte-level byte-pair encoding by a finite-state transducer, and decoding by a UTF-8 state machine.

A sequence of tokens is the right encoding of its bytes exactly when each pair of neighbours is: no merge may join bytes
across their border. So the merges can be compiled into a transducer that reads bytes and writes tokens. It keeps every
token that may still be growing, together with the tokens before it. As soon as all these readings begin with the same
tokens, those are written, which happens within the length of the longest token. Sets of readings are the states of the
deterministic machine; a state and a transition are made when a text first needs them.
"""

from __future__ import annotations

import base64
import bisect
import functools
import gc
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lexigraph.llm.pretokens import DistinctPretokens, pretokens, ragged
from lexigraph.llm.token_counts import read_tokenizer
from lexigraph.sources.tables import read_table

#: File of token ranks in the folder of tokenizers.
RANKS = "byte_bpe_50k.tiktoken"
#: Transitions kept; when there are more, the machine forgets its states and begins anew.
MOST_TRANSITIONS = 400_000
#: Tokens given to the decoder at once.
DECODED = 1 << 16

#: A reading: the node in the tree of token bytes that the growing token has reached, and the tokens before it.
Reading = tuple[int, tuple[int, ...]]


class Transducer:
    """Encodes bytes by the ranks of tokens; a token's rank is its id."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self._ids = {token: i for i, token in enumerate(tokens)}
        if not all(bytes([b]) in self._ids for b in range(256)):
            raise ValueError("every single byte must be a token")
        self._children: dict[int, int] = {}  # node << 8 | byte
        self._token: list[int] = [-1]
        self._grows: list[bool] = [True]
        for i, token in enumerate(tokens):
            node = 0
            for byte in token:
                self._grows[node] = True
                child = self._children.setdefault(node << 8 | byte, len(self._token))
                if child == len(self._token):
                    self._token.append(-1)
                    self._grows.append(False)
                node = child
            self._token[node] = i
        self._halves_of: dict[int, tuple[int, int] | None] = {}
        self._edges: dict[tuple[int, bool], list[tuple[int, int]]] = {}
        self._borders: dict[tuple[int, int], bool] = {}
        self._joins: dict[int, list[int]] = {}  # for each token the merges that begin with it, in order
        for i in range(len(tokens)):
            halves = self._halves(i)
            if halves:
                self._joins.setdefault(halves[0], []).append(i)
        self._alike: dict[tuple[tuple[int, int], ...], int] = {}
        self._stand_in: dict[int, int] = {-1: -1}
        self._forget()

    def _forget(self) -> None:
        start: tuple[Reading, ...] = ((0, (-1,)),)
        self._states = {start: 0}
        self._readings = [start]
        self._last: list[tuple[int, ...]] = [()]
        self._next: dict[int, tuple[int, tuple[int, ...]]] = {}  # state << 8 | byte

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge made this one; none for a single byte."""
        if token not in self._halves_of:
            parts = [self._ids[bytes([b])] for b in self.tokens[token]]
            while len(parts) > 2:
                joined = [self._ids.get(self.tokens[a] + self.tokens[b], token) for a, b in zip(parts, parts[1:])]
                at = min(range(len(joined)), key=joined.__getitem__)
                if joined[at] >= token:
                    raise ValueError(f"no merges lead to the token {self.tokens[token]!r}")
                parts[at : at + 2] = [joined[at]]
            self._halves_of[token] = (parts[0], parts[1]) if len(parts) == 2 else None
        return self._halves_of[token]

    def _edge(self, token: int, right: bool) -> list[tuple[int, int]]:
        """The symbols that stand at one edge of a token while it is made, each with the id of the merge that ends it."""
        if (token, right) not in self._edges:
            symbols, until = [], len(self.tokens)
            now: int | None = token
            while now is not None:
                symbols.append((now, until))
                halves = self._halves(now)
                now, until = (halves[right] if halves else None), now
            self._edges[token, right] = symbols
        return self._edges[token, right]

    def _stands(self, left: int, right: int) -> bool:
        """Whether the border between two tokens stands: no merge across it comes before those that close it off."""
        if left < 0:
            return True
        known = self._borders.get((left, right))
        if known is None:
            known = True
            for a, a_until in self._edge(left, True):
                for b, b_until in self._edge(right, False):
                    merge = self._ids.get(self.tokens[a] + self.tokens[b])
                    # Of equal merges the leftmost comes first.
                    if merge is not None and merge < a_until and merge <= b_until:
                        known = False
            self._borders[left, right] = known
        return known

    def _same_border(self, token: int) -> int:
        """A token that borders stand beside exactly as beside this one. It takes its place once this one is written."""
        found = self._stand_in.get(token)
        if found is None:
            # What counts is which merges the symbols at the right edge could still begin before they are closed off.
            reach = [(a, bisect.bisect_left(self._joins.get(a, []), until)) for a, until in self._edge(token, True)]
            found = self._stand_in[token] = self._alike.setdefault(tuple([x for x in reach if x[1]]), token)
        return found

    def _make(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """Make the transition of a state on a byte: the next state and the tokens written."""
        readings, ended = [], None
        children, tokens, grows, borders = self._children, self._token, self._grows, self._borders
        for node, before in self._readings[state]:
            child = children.get(node << 8 | byte)
            if child is None:
                continue
            token = tokens[child]
            if token >= 0 and ended is None:
                stands = borders.get((before[-1], token))
                if stands or stands is None and self._stands(before[-1], token):
                    ended = (*before, token)
            if grows[child]:
                readings.append((child, before))
        assert ended is not None, "every text has an encoding"
        readings.append((0, ended))
        same = len(ended)
        for _, before in readings:
            while before[:same] != ended[:same]:
                same -= 1
        written = ended[1:same]
        if written:
            head = (self._same_border(ended[same - 1]),)
            readings = [(node, head + before[same:]) for node, before in readings]
        after = tuple(readings)
        number = self._states.setdefault(after, len(self._readings))
        if number == len(self._readings):
            self._readings.append(after)
            self._last.append(after[-1][1][1:])
        self._next[state << 8 | byte] = made = number, written
        return made

    def encode(self, data: bytes) -> list[int]:
        """The ids of one pre-token."""
        if len(self._next) > MOST_TRANSITIONS:
            self._forget()
        state, ids, known = 0, [], self._next
        for byte in data:
            step = known.get(state << 8 | byte) or self._make(state, byte)
            state = step[0]
            if step[1]:
                ids += step[1]
        ids += self._last[state]
        return ids

    def encode_all(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of many pre-tokens, one after another, and their offsets."""
        raw, bounds, ids, ends = data.tobytes(), offsets.tolist(), [], [0]
        # States are many small objects without cycles. Python's garbage collector would go through all of them again and
        # again, for most of the time spent here, so it is held back, and told to leave them alone.
        collects = gc.isenabled()
        gc.disable()
        for a, b in zip(bounds, bounds[1:]):
            ids += self.encode(raw[a:b])
            ends.append(len(ids))
        gc.freeze()
        if collects:
            gc.enable()
        return np.array(ids, np.int64), np.array(ends, np.int64)


class Utf8Stream:
    """Decodes UTF-8 that arrives in parts. A character cut off at the end of a part waits for the next one.

    The state is the bytes of the unfinished character. Invalid bytes become U+FFFD.
    """

    def __init__(self) -> None:
        self._open = b""

    def feed(self, part: bytes) -> str:
        part = self._open + part
        cut = len(part)
        for back in range(1, min(3, len(part)) + 1):
            byte = part[-back]
            if byte & 0xC0 != 0x80:  # the first byte of a character tells its length
                needs = 4 if byte >= 0xF0 else 3 if byte >= 0xE0 else 2 if byte >= 0xC0 else 1
                cut = len(part) - back if needs > back else cut
                break
        self._open = part[cut:]
        return part[:cut].decode("utf-8", "replace")

    def close(self) -> str:
        rest, self._open = self._open, b""
        return rest.decode("utf-8", "replace")


class TokenBytes:
    """Decodes arrays of ids: the bytes of all tokens in one array, and the decimal digits of all ids in a table."""

    def __init__(self, tokens: list[bytes]):
        self._data = np.frombuffer(b"".join(tokens), np.uint8)
        self._sizes = np.array([len(t) for t in tokens], np.int64)
        self._starts = np.cumsum(self._sizes) - self._sizes
        width = len(str(len(tokens))) + 1
        self._digits = np.array([list(f"{i} ".ljust(width, "\0").encode()) for i in range(len(tokens))], np.uint8)

    def decode(self, ids: np.ndarray) -> str:
        stream = Utf8Stream()
        parts = [stream.feed(self._data[ragged(self._starts[part], self._sizes[part])].tobytes())
                 for part in (ids[at : at + DECODED] for at in range(0, len(ids), DECODED))]
        return "".join(parts) + stream.close()

    def decimal(self, ids: np.ndarray) -> bytes:
        """The ids in decimal, joined by single spaces."""
        digits = self._digits[ids]
        return digits[digits > 0].tobytes()[:-1]


def read_ranks(content: str) -> list[bytes]:
    """The tokens of a rank file, by rank."""
    ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(str.split, content.splitlines()))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError("ranks must run from 0 without gaps")
    return [token for _, token in ranked]


@functools.lru_cache(1)
def codec(content: str) -> tuple[DistinctPretokens, TokenBytes]:
    """The transducer of a rank file behind a memory of encoded pre-tokens, and the decoder, kept while a worker lives."""
    tokens = read_ranks(content)
    return DistinctPretokens(Transducer(tokens).encode_all), TokenBytes(tokens)


def encode_texts(docs: DataFrame, ranks: str) -> DataFrame:
    """``(doc_id, ids, decoded)``: the token ids of every text, and the text that they decode to.

    ``ranks`` is the content of a rank file. Strings that name special tokens are ordinary text. A null text counts as
    empty and has no ids. Repeated rows are returned each; other columns are ignored.
    """
    return _encoded(docs, ranks, "ids array<int>, decoded string",
                    lambda decoder, ids: (ids.astype(np.int32), decoder.decode(ids)))


def encode_digests(docs: DataFrame, ranks: str) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: as ``encode_texts``, with digests instead of the ids and texts.

    The digests are of the decimal ids joined by single spaces, and of the decoded text's bytes.
    """
    return _encoded(docs, ranks, "n_tokens long, ids_sha256 string, decoded_sha256 string", lambda decoder, ids: (
        len(ids), hashlib.sha256(decoder.decimal(ids)).hexdigest(), hashlib.sha256(decoder.decode(ids).encode()).hexdigest()))


def _encoded(docs: DataFrame, ranks: str, columns: str, describe) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches):
        known, decoder = codec(shared.value)
        for batch in batches:
            done = 0
            for found in pretokens(batch["text"]):
                starts, sizes, ids = known.look_up(found)
                bounds = np.concatenate([[0], np.cumsum(sizes)])[found.offsets]
                ids = ids[ragged(starts, sizes)]
                rows = [describe(decoder, ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                values = [pa.array(x) for x in zip(*rows)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(done, len(rows)), *values], names)
                done += len(rows)

    names = ["doc_id", *(x.split()[0] for x in columns.split(", "))]
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id long, {columns}")


def document_encodings(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    return encode_digests(read_table(spark, base_dir, "documents"), read_tokenizer(tokenizer_dir, RANKS))

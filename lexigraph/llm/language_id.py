"""Language identification with Bloom filters that answer for all languages at once.

Each language has a Bloom filter of its typical byte n-grams. The filters are stored bit-sliced: a cell holds one bit per
language, so looking up an n-gram reads a few cells, and their AND is the set of all languages whose filter contains it.
A text's language is the one whose filter contains most of the text's n-grams, after taking off the hits that a filter so
full would give by chance.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexigraph.llm.words import mix, text_slices
from lexigraph.sources.tables import read_table

#: Bytes in an n-gram.
GRAM = 5
#: Texts per language that the filters are learned from, on average; the rest is not needed to know common n-grams.
SAMPLE_TEXTS = 1500
#: N-grams in a language's filter.
TYPICAL_GRAMS = 8000
#: Cells of the filters, and cells that an n-gram sets.
CELLS, PROBES = 1 << 18, 3
#: Languages in one slice of the filters.
SLICE = 64
#: N-grams that a text needs before a lack of typical ones says that it is in none of the languages.
JUDGED_GRAMS = 30

UNDETERMINED = "und"


def _letters() -> np.ndarray:
    """Each byte as it counts in an n-gram: letters in lower case, parts of longer characters as they are, else a space."""
    table = np.full(256, ord(" "), np.uint8)
    table[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
    table[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
    table[0x80:] = np.arange(0x80, 0x100)
    return table


_LETTERS = _letters()


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of every text as numbers, and each text's offsets. Runs without letters count as one space."""
    letters = _LETTERS[data]
    space = letters == ord(" ")
    keep = ~space
    keep[1:] |= ~space[:-1]
    keep[offsets[:-1][offsets[:-1] < len(data)]] = True
    letters, offsets = letters[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]
    size = np.maximum(np.diff(offsets) - GRAM + 1, 0)
    if len(letters) < GRAM:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    grams = np.zeros(len(letters) - GRAM + 1, np.uint64)
    for k in range(GRAM):
        grams |= letters[k : len(grams) + k].astype(np.uint64) << np.uint64(8 * k)
    inside = np.ones(len(letters), bool)
    for k in range(1, GRAM):  # an n-gram never crosses the end of a text
        last = offsets[1:] - k
        inside[last[last >= offsets[:-1]]] = False
    return grams[inside[: len(grams)]], np.concatenate([[0], np.cumsum(size)])


def _lettered(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which texts hold a letter of any script."""
    places = np.flatnonzero(_LETTERS[data] < 0x80)
    places = places[_LETTERS[data[places]] != ord(" ")]
    found = np.diff(np.searchsorted(places, offsets)) > 0
    for i in np.flatnonzero(~found & (np.diff(offsets) > 0)):
        found[i] = any(c.isalpha() for c in data[offsets[i] : offsets[i + 1]].tobytes().decode("utf-8", "replace"))
    return found


class LanguageFilters(NamedTuple):
    """Bit-sliced filters: bit ``i`` of ``cells[s]`` belongs to language ``SLICE * s + i``; ``chance`` is each one's false hits.

    The languages stand from the commonest to the rarest, so that a text without any evidence gets the commonest.
    """

    languages: list[str]
    cells: np.ndarray
    chance: np.ndarray

    @classmethod
    def of(cls, typical: dict[str, np.ndarray]) -> LanguageFilters:
        languages = list(typical)
        cells = np.zeros((-(-len(languages) // SLICE), CELLS), np.uint64)
        chance = np.zeros(len(languages))
        for i, language in enumerate(languages):
            bit, own = np.uint64(1) << np.uint64(i % SLICE), cells[i // SLICE]
            for at in _probes(typical[language]):
                own[at] |= bit
            chance[i] = np.count_nonzero(own & bit) / CELLS
        return cls(languages, cells, chance**PROBES)

    def shares(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every text and language the share of n-grams in the language's filter, freed of false hits; their number."""
        grams, offsets = _grams(data, offsets)
        size = np.diff(offsets)
        shares = np.zeros((len(size), len(self.languages)))
        probes = _probes(grams)
        some = size > 0
        for s, own in enumerate(self.cells):
            holders = own[probes[0]]
            for at in probes[1:]:
                holders = holders & own[at]
            for i in range(s * SLICE, min((s + 1) * SLICE, len(self.languages))):
                hits = ((holders >> np.uint64(i % SLICE)) & np.uint64(1)).astype(np.uint8)
                if len(hits):
                    shares[some, i] = np.add.reduceat(hits, offsets[:-1][some], dtype=np.int64) / size[some]
        return np.clip((shares - self.chance) / (1 - self.chance), 0, 1), size


def _probes(grams: np.ndarray) -> list[np.ndarray]:
    """The cells of every n-gram."""
    mixed = mix(grams)
    return [((mixed >> np.uint64(20 * k)) & np.uint64(CELLS - 1)).astype(np.int64) for k in range(PROBES)]


def learn_filters(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> LanguageFilters:
    """Filters of the languages in ``lang``, from about ``sample_texts`` texts of each; rows with a null take no part."""
    docs = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts = {r[0]: r[1] for r in docs.groupBy("lang").count().collect()}
    if not counts:
        return LanguageFilters([], np.zeros((0, CELLS), np.uint64), np.zeros(0))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample_texts / n))])
    sample = docs.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(batches):
        for batch in batches:
            langs = batch["lang"].to_numpy(zero_copy_only=False)
            for lang in np.unique(langs):
                own = batch["text"].filter(pa.array(langs == lang))
                found = [_grams(data, offsets)[0] for _, data, offsets in text_slices(own)]
                grams, times = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), grams.view(np.int64), times],
                                                 ["lang", "gram", "times"])

    best = Window.partitionBy("lang").orderBy(F.desc("times"), "gram")
    typical = (sample.select("lang", "text").mapInArrow(count, "lang string, gram long, times long")
               .groupBy("lang", "gram").agg(F.sum("times").alias("times"))
               .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= TYPICAL_GRAMS)
               .select("lang", "gram").toPandas())
    grams = {lang: own["gram"].to_numpy().view(np.uint64) for lang, own in typical.groupby("lang")}
    return LanguageFilters.of({lang: grams.get(lang, np.zeros(0, np.uint64))
                               for lang in sorted(counts, key=lambda lang: (-counts[lang], lang))})


def identify(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """All columns of ``docs``, with ``lang_pred``, ``score`` and ``support``.

    ``support`` is the share of the text's n-grams that are typical of the predicted language, null for a text too short
    to tell. ``score`` is that share over the sum of all languages' shares. A null text and one without a letter have the
    language ``und`` and the score 0; a text with letters but no typical n-gram has the commonest language, also with
    the score 0. Repeated rows get equal results. Columns with these names are replaced, all others are passed on.
    """
    docs = docs.drop("lang_pred", "score", "support")
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def predict(batches):
        filters = shared.value
        names = np.array([*filters.languages, UNDETERMINED], object)
        for batch in batches:
            best, score, support = [], [], []
            for _, data, offsets in text_slices(batch["text"]):
                shares, size = filters.shares(data, offsets)
                shares = np.pad(shares, ((0, 0), (0, 1)))
                first = shares.argmax(1)
                top = shares[np.arange(len(first)), first]
                best.append(np.where(_lettered(data, offsets), first, len(names) - 1))
                score.append(top / np.maximum(shares.sum(1), 1e-12))
                support.append(np.where(size >= JUDGED_GRAMS, top, np.nan))
            joined = [np.concatenate(x) if x else np.zeros(0) for x in (best, score, support)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names[joined[0].astype(int)], pa.string()),
                                              pa.array(joined[1]), pa.array(joined[2], from_pandas=True)],
                                             [*batch.schema.names, "lang_pred", "score", "support"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(predict, f"{kinds}, lang_pred string, score double, support double")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict the language of every document, with a quarter of them held out of the learning."""
    docs = read_table(spark, base_dir, "documents")
    held_out: Column = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True))
    filters = learn_filters(docs.where(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), filters).drop("text")

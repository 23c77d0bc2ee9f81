"""Column expressions for tokenizing text and extracting entities.

All patterns use Unicode classes (``\\p{L}`` letters, ``\\p{N}`` digits,
``\\p{Lu}``/``\\p{Ll}`` upper/lower case letters). ``\\w`` is avoided on
purpose: in Java regular expressions it is ASCII-only and would cut ``été``
into ``t``.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Search tokens: maximal runs of letters, digits and underscores, joined by
#: single '-', '.' or '/' characters. The possessive ``*+`` keeps Java from
#: matching a run of very many parts by recursion, which overflows the stack.
SEARCH_RUN = r"[\p{L}\p{N}_]+(?:[-./][\p{L}\p{N}_]+)*+"
#: A search token is kept only when it is made of letters and digits alone.
ALNUM_ONLY = r"^[\p{L}\p{N}]+$"
#: Characters the classifier deletes before tokenizing: anything that is not a
#: letter, digit, underscore or white space.
NOT_WORD_OR_SPACE = r"[^\p{L}\p{N}_\s\p{Z}]"
#: Classifier tokens: maximal runs of letters, digits and underscores.
WORD_RUN = r"[\p{L}\p{N}_]+"
#: Named entity candidates: runs of capitalised words (an upper case letter
#: then one or more lower case letters) separated by single spaces.
CAPITALISED_RUN = r"\p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)*+"

#: Largest stop list that is inlined into expressions as a literal set.
MAX_INLINE_STOP_WORDS = 50_000


class StopWords:
    """A stop list taken from a one-column DataFrame of words.

    The list is inlined into the plan as a literal set (Catalyst turns the
    membership test into a hash-set lookup), which keeps tokenizing a narrow,
    shuffle-free projection. Its size is checked first: a list larger than
    :data:`MAX_INLINE_STOP_WORDS` is refused rather than shipped to every task.
    """

    def __init__(self, words: list[str]):
        self.words = sorted(set(words))

    @classmethod
    def from_frame(cls, df: DataFrame, column: str = "word",
                   limit: int = MAX_INLINE_STOP_WORDS) -> "StopWords":
        bounded = df.select(column).where(F.col(column).isNotNull()).distinct().limit(limit + 1)
        words = [r[0] for r in bounded.collect()]
        if len(words) > limit:
            raise ValueError(f"stop list has more than {limit} words; pass a smaller list")
        return cls(words)

    @classmethod
    def english(cls) -> "StopWords":
        """Spark's own English stop list, for jobs that are given none."""
        return cls(StopWordsRemover.loadDefaultStopWords("english"))

    def contains(self, word: Column) -> Column:
        if not self.words:
            return F.lit(False)
        return word.isin(self.words)


def search_tokens(text: Column, stops: StopWords, lowercase: bool = True) -> Column:
    """Search tokens of ``text`` in text order, repeats kept.

    Lowercase (unless ``lowercase=False``), take the maximal runs of
    :data:`SEARCH_RUN`, keep those made only of letters and digits and drop
    stop words. ``well-known``, ``a_b`` and ``x.y`` are single runs and are
    dropped; an apostrophe splits, so ``don't`` gives ``don`` and ``t``.
    """
    source = F.lower(text) if lowercase else text
    runs = F.regexp_extract_all(source, F.lit(SEARCH_RUN), 0)
    return F.filter(runs, lambda t: t.rlike(ALNUM_ONLY) & ~stops.contains(t))


def message_tokens(text: Column, stops: StopWords) -> Column:
    """Classifier tokens of ``text``: punctuation is deleted before splitting.

    ``don't`` becomes ``dont`` and ``well-known`` becomes ``wellknown``;
    emoji and currency signs disappear.
    """
    cleaned = F.regexp_replace(F.lower(text), NOT_WORD_OR_SPACE, "")
    runs = F.regexp_extract_all(cleaned, F.lit(WORD_RUN), 0)
    return F.filter(runs, lambda t: ~stops.contains(t))


def entity_mentions(line: Column, stops: StopWords) -> Column:
    """Entity mentions of one line, as an array of strings.

    Each maximal run of capitalised words loses its leading stop words
    (compared in lower case); runs left empty are dropped. Case is kept, so
    ``The Emerald City`` gives ``Emerald City`` and ``CHAPTER`` gives nothing.
    """
    runs = F.regexp_extract_all(line, F.lit(CAPITALISED_RUN), 0)

    def strip_leading_stops(run: Column) -> Column:
        words = F.split(run, " ")
        is_stop = F.transform(words, lambda w: stops.contains(F.lower(w)))
        first_kept = F.array_position(is_stop, False)
        return F.when(first_kept > 0,
                      F.array_join(F.slice(words, first_kept.cast("int"), F.size(words)), " "))

    stripped = F.transform(runs, strip_leading_stops)
    return F.filter(stripped, lambda e: e.isNotNull())


def shingle_words(text: Column) -> Column:
    """The words shingles are made of: lowercased maximal runs of letters,
    digits and underscores, stop words included."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_RUN), 0)


def word_shingles(words: Column, n: int = 3) -> Column:
    """64-bit hashes of the runs of ``n`` consecutive entries of ``words``.

    An array of fewer than ``n`` words gives one shingle of all its words, and
    an empty array gives none. ``words`` should be a column computed in an
    earlier projection (see :func:`shingle_words`): it is read inside a lambda,
    so an expression in its place would be evaluated again for every shingle.
    """
    count = F.when(F.size(words) >= n, F.size(words) - n + 1).otherwise(F.least(F.size(words), F.lit(1)))
    shingles = F.transform(F.sequence(F.lit(1), count),
                           lambda i: F.xxhash64(F.array_join(F.slice(words, i, n), " ")))
    return F.when(count > 0, shingles).otherwise(F.array().cast("array<bigint>"))

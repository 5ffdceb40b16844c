"""Spelling variants: words of a corpus that differ by one letter, grouped under the commonest form."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.tables import stored

LEAST_LETTERS = 5
LEAST_COUNT = 3
SYMBOLS = 6  # to which letters are reduced
_WORDS_AT_ONCE = 200_000  # different words counted before they are passed on
_KEYS_AT_ONCE = 2_000_000
_BASE = 0x9E3779B97F4A7C15
# Letters in Latin-1 are A to Z, a to z and all from U+00C0 on; only A to Z are put in lower case.
_LETTERS = bytes(b if b >= 0xC0 or b < 128 and chr(b).isalpha() else 32 for b in bytes(range(256)).lower())


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts.

    Words are the longest runs of the letters A to Z, a to z and U+00C0 to
    U+00FF, with A to Z in lower case.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = pa.array([w.decode("latin-1") for w in seen], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(list(seen.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                # Characters beyond Latin-1 become question marks, which part words as they do.
                seen.update((text.as_py() or "").encode("latin-1", "replace").translate(_LETTERS).split())
                if len(seen) >= _WORDS_AT_ONCE:
                    yield counted()
                    seen.clear()
        yield counted()

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _by_length(words: list[str], symbols: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For words of equal length: their places in the list and the codes of their letters."""
    lengths = np.array([len(w) for w in words])
    for n in np.unique(lengths):
        some = np.flatnonzero(lengths == n)
        for part in np.array_split(some, -(-len(some) * int(n) * (symbols + 1) // _KEYS_AT_ONCE)):
            if len(part):
                letters = np.frombuffer("".join(words[i] for i in part).encode("latin-1", "replace"), np.uint8)
                yield part, letters.reshape(len(part), n).astype(np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base & (1 << 64) - 1, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _sums(letters: np.ndarray) -> np.ndarray:
    """Hashes of all beginnings of each reduced word, the empty one first."""
    sums = np.zeros((len(letters), letters.shape[1] + 1), np.uint64)
    np.cumsum(letters * _powers(_BASE, letters.shape[1]), axis=1, out=sums[:, 1:])
    return sums


def _neighbourhood(reduced: np.ndarray, symbols: int) -> Iterator[np.ndarray]:
    """Hashes of each reduced word and of its neighbours, in blocks.

    Two words that are one edit apart only have to meet once.  So the longer
    one loses a symbol, instead of the shorter one gaining it, and symbols are
    replaced by higher ones only.
    """
    count, n = reduced.shape
    power, sums = _powers(_BASE, n), _sums(reduced)
    whole, back = sums[:, -1:], np.uint64(pow(_BASE, -1, 1 << 64))
    yield whole
    step = max(1, _KEYS_AT_ONCE // (count * (symbols + 1)))
    for i in range(0, n, step):
        here = slice(i, i + step)
        before, after = sums[:, :-1][:, here], whole - sums[:, 1:][:, here]
        yield before + after * back
        for more in range(1, symbols):
            higher = reduced[:, here] + np.uint64(more)
            yield np.where(higher <= symbols, before + higher * power[here] + after, whole)


def _keys(symbols: int, around: bool):
    """The hash of each reduced word, or those of its neighbourhood, with the word's letters as a set of 64 bits."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            for part, letters in _by_length(batch["word"].tolist(), symbols):
                bits = np.bitwise_xor.reduce(np.uint64(1) << (letters & np.uint64(63)), axis=1).view(np.int64)
                reduced = letters % np.uint64(symbols) + np.uint64(1)
                blocks = _neighbourhood(reduced, symbols) if around else [_sums(reduced)[:, -1:]]
                small = letters.size * (symbols + 1) <= _KEYS_AT_ONCE
                for keys in [np.concatenate(list(blocks), axis=1)] if small else blocks:
                    keys = np.sort(keys, axis=1)
                    new = np.ones(keys.shape, bool)
                    new[:, 1:] = keys[:, 1:] != keys[:, :-1]
                    times = new.sum(1)
                    yield pd.DataFrame({"id": np.repeat(ids[part], times), "bits": np.repeat(bits, times), "key": keys[new].view(np.int64)})

    return run


def near_words(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """Pairs ``a``, ``b`` of ids of words that differ by exactly one inserted, deleted or replaced letter, both ways round.

    ``words`` has an ``id`` and a ``word`` in Latin-1 per row, each word once.
    Letters are reduced to a few symbols.  Words one edit apart then are equal
    or one edit apart, too, so one word's reduced neighbourhood meets the
    reduced form of the other.  An edit changes whether a letter's number is
    odd for two letters at most; of the pairs that pass this test, the words
    themselves decide.
    """
    around = words.mapInPandas(_keys(symbols, True), "id long, bits long, key long").alias("l")
    plain = words.mapInPandas(_keys(symbols, False), "id long, bits long, key long").alias("r")
    alike = F.bit_count(F.col("l.bits").bitwiseXOR(F.col("r.bits"))) <= 2
    met = around.join(plain, (F.col("l.key") == F.col("r.key")) & (F.col("l.id") != F.col("r.id")) & alike)
    met = met.select(F.col("l.id").alias("a"), F.col("r.id").alias("b"))
    named = met.join(words.select(F.col("id").alias("a"), F.col("word").alias("x")), "a") \
        .join(words.select(F.col("id").alias("b"), F.col("word").alias("y")), "b")
    pair = F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    return named.where(F.levenshtein("x", "y", 1) == 1).select(F.inline(F.array(*pair))).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``id`` -> ``form`` to the last: each step doubles the way that every word has come."""
    roots = forms.select("id", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            return roots.drop("moved")


def spelling_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT,
                      symbols: int = SYMBOLS) -> DataFrame:
    """Group the words of all texts with those they may be a misspelling of.

    ``docs`` needs ``text``; other columns are ignored.  Words (see
    ``count_words``) of ``least_letters`` letters and ``least_count``
    occurrences at least take part.  Returns one row per word: ``word``,
    ``form`` (of the words one edit away the commonest, the first in code-point
    order on a tie, if it occurs twice as often at least; else null), ``root``
    (where forms lead to in the end; the word itself without a form), ``n``,
    ``n_near`` (number of words one edit away) and ``form_n``.  Null and empty
    texts have no words; repeated rows count again; an empty table gives no
    rows.
    """
    counted = count_words(docs).where((F.char_length("word") >= least_letters) & (F.col("n") >= least_count))
    words = stored(counted.withColumn("id", F.monotonically_increasing_id()), "words")
    near = near_words(words, symbols)
    best = F.min(F.struct((-F.col("m")).alias("m"), "other", "b")).alias("best")
    near = near.join(words.select(F.col("id").alias("b"), F.col("word").alias("other"), F.col("n").alias("m")), "b")
    near = stored(near.groupBy(F.col("a").alias("id")).agg(F.count("*").alias("n_near"), best), "near")
    known = words.join(near, "id", "left").withColumn("form_n", -F.col("best.m"))
    known = known.withColumn("best", F.when(F.col("form_n") >= 2 * F.col("n"), F.col("best")))
    roots = _roots(known.where("best is not null").select("id", F.col("best.b").alias("form")))
    roots = roots.join(words.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root").select("id", "root_word")
    return known.join(roots, "id", "left").select(
        "word", F.col("best.other").alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(F.col("best").isNotNull(), F.col("form_n")).alias("form_n"))

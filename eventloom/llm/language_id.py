"""Language identification with character language models."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.tables import bound_batches, read_table

ORDER = 4
ROWS_PER_LANGUAGE = 2_000  # expected size of the training sample
DISCOUNT = 0.75
SPREAD = 8.0  # how many standard deviations from its language's usual entropy a text may lie
UNKNOWN = "und"
_STEP = np.uint64(0x9E3779B97F4A7C15)
_AT_ONCE = 50_000  # characters; the arrays of a portion take some hundred bytes for each
_letters: np.ndarray | None = None


def _folded() -> np.ndarray:
    """Every code point's lower-case letter; a space for all that are no letters."""
    global _letters
    if _letters is None:
        table = np.full(sys.maxunicode + 1, 32, np.uint32)
        for i in range(sys.maxunicode + 1):
            if (c := chr(i)).isalpha():
                table[i] = ord(c.lower()[0])
        _letters = table
    return _letters


def _pieces(texts: Iterator[str | None]) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Folded texts in portions of bounded size; a long text comes in overlapping pieces."""
    owners, parts, held = [], [], 0
    for i, text in enumerate(texts):
        for at in range(0, len(text or ""), _AT_ONCE):
            piece = text[max(at - ORDER + 1, 0) : at + _AT_ONCE]
            codes = _folded()[np.frombuffer(piece.encode("utf-32-le", "replace"), np.uint32)]
            if at == 0:
                codes = np.concatenate([np.full(ORDER - 1, 32, np.uint32), codes])
            owners.append(i)
            parts.append(codes)
            held += len(codes)
            if held >= _AT_ONCE:
                yield owners, parts
                owners, parts, held = [], [], 0
    if parts:
        yield owners, parts


def _grams(codes: np.ndarray, order: int, before: int = 0) -> np.ndarray:
    """Hash of ``order`` characters up to each position from ORDER - 1 on, or up to ``before`` characters earlier."""
    length = len(codes) - ORDER + 1
    key = np.zeros(length, np.uint64)
    for start in range(ORDER - before - order, ORDER - before):
        key = (key + codes[start : start + length].astype(np.uint64) + np.uint64(1)) * _STEP
    return key


def _scored(codes: np.ndarray) -> np.ndarray:
    """Positions that count: letters, and the first space after one."""
    now, before = codes[ORDER - 1 :], codes[ORDER - 2 : -1]
    return (now != 32) | (before != 32)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Full-length n-grams of the training texts of one task."""
    total: dict[str, dict[str, int]] = {}
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            grams = total.setdefault(lang, {})
            for _, parts in _pieces(texts):
                for codes in parts:
                    keep = np.flatnonzero(_scored(codes))
                    windows = np.lib.stride_tricks.sliding_window_view(codes, ORDER)[keep]
                    for gram, n in zip(*np.unique(windows, axis=0, return_counts=True)):
                        text = gram.tobytes().decode("utf-32-le", "replace")
                        grams[text] = grams.get(text, 0) + int(n)
    for lang, grams in total.items():
        yield pd.DataFrame({"lang": lang, "gram": list(grams), "n": list(grams.values())})


@dataclass
class LanguageModels:
    """Interpolated Kneser-Ney models of several languages in shared sorted hash arrays.

    ``keys[k]`` are the sorted hashes of the n-grams of length k + 1 that any
    language has seen and ``logs[k]`` their log-probabilities, a column per
    language; ``contexts[k]`` and ``weights[k]`` give the log-weight that a
    language hands to the next shorter n-gram after a context of length k.
    """

    languages: list[str]
    keys: list[np.ndarray]
    logs: list[np.ndarray]
    contexts: list[np.ndarray]
    weights: list[np.ndarray]
    floor: float
    usual: np.ndarray | None = None  # calibrated: mean, variance, variance times length

    def log_probabilities(self, codes: np.ndarray, keep: np.ndarray) -> np.ndarray:
        """Log-probability of each kept character under each language."""
        out = np.zeros((len(keep), len(self.languages)))
        open_ = np.arange(len(keep))
        for k in range(ORDER - 1, -1, -1):
            grams = _grams(codes, k + 1)[keep[open_]]
            at = np.minimum(np.searchsorted(self.keys[k], grams), len(self.keys[k]) - 1)
            hit = self.keys[k][at] == grams
            out[open_[hit]] += self.logs[k][at[hit]]
            open_ = open_[~hit]
            if not len(open_):
                return out
            if k:
                context = _grams(codes, k, before=1)[keep[open_]]
                at = np.minimum(np.searchsorted(self.contexts[k], context), len(self.contexts[k]) - 1)
                known = self.contexts[k][at] == context
                out[open_[known]] += self.weights[k][at[known]]
        out[open_] += self.floor
        return out

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Number of scored characters of each text, and its cross-entropy per character by language."""
        total = np.zeros((len(texts), len(self.languages)))
        length = np.zeros(len(texts), np.int64)
        for owners, parts in _pieces(texts):
            codes = np.concatenate(parts)
            keep = np.zeros(len(codes) - ORDER + 1, bool)
            ends = np.cumsum([len(p) for p in parts])
            for end, part in zip(ends, parts):
                keep[end - len(part) : end - ORDER + 1] = _scored(part)
            keep = np.flatnonzero(keep)
            logs = self.log_probabilities(codes, keep)
            owner = np.searchsorted(ends, keep, side="right")
            count = np.bincount(owner, minlength=len(parts))
            sums = np.stack([np.bincount(owner, logs[:, j], len(parts)) for j in range(logs.shape[1])], 1)
            np.add.at(length, owners, count)
            np.add.at(total, owners, sums)
        return length, -total / np.maximum(length, 1)[:, None]

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """Best language, its probability against the others, and whether the text looks like that language."""
        if not self.languages:
            return pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0, "entropy": np.nan, "accepted": False})
        length, entropy = self.entropies(texts)
        best = entropy.argmin(1)
        lowest = entropy[np.arange(len(best)), best]
        odds = np.exp(np.maximum((lowest[:, None] - entropy) * length[:, None], -700))
        mean, variance, noise = self.usual[best].T
        usual = lowest <= mean + SPREAD * np.sqrt(variance + noise / np.maximum(length, 1))
        names = np.array([*self.languages, UNKNOWN], object)
        return pd.DataFrame({"lang_pred": names[np.where(length > 0, best, -1)], "score": np.where(length > 0, 1 / odds.sum(1), 0.0),
                             "entropy": np.where(length > 0, lowest, np.nan), "accepted": (length > 0) & usual})


NO_LANGUAGES = LanguageModels([], [], [], [], [], 0.0)


def _lengthen(counts: dict[str, dict[str, int]]) -> LanguageModels:
    """Build the shared arrays from n-gram counts by language."""
    languages = sorted(counts)
    alphabet = len({g[-1] for grams in counts.values() for g in grams}) + 1
    levels = []
    for lang in languages:
        by_length = {ORDER: counts[lang]}
        for k in range(ORDER - 1, 0, -1):  # shorter n-grams count the different characters before them
            shorter: dict[str, int] = {}
            for gram in by_length[k + 1]:
                shorter[gram[1:]] = shorter.get(gram[1:], 0) + 1
            by_length[k] = shorter
        levels.append(by_length)
    model = LanguageModels(languages, [], [], [np.empty(0, np.uint64)], [np.empty((0, 0))], -float(np.log(alphabet)))
    lower = [dict[str, float]() for _ in languages]
    for k in range(1, ORDER + 1):
        sums: list[dict[str, list[int]]] = []
        for by_length in levels:
            of: dict[str, list[int]] = {}
            for gram, n in by_length[k].items():
                x = of.setdefault(gram[:-1], [0, 0])
                x[0] += n
                x[1] += 1
            sums.append(of)
        weight = [{c: DISCOUNT * kinds / n for c, (n, kinds) in of.items()} for of in sums]
        grams = sorted({g for by_length in levels for g in by_length[k]})
        now = [dict[str, float]() for _ in languages]
        for i, by_length in enumerate(levels):
            for gram in grams:
                context = gram[:-1]
                shorter = lower[i][gram[1:]] if k > 1 else 1 / alphabet
                seen = max(by_length[k].get(gram, 0) - DISCOUNT, 0) / sums[i][context][0] if context in sums[i] else 0
                now[i][gram] = seen + weight[i].get(context, 1.0) * shorter
        model.keys.append(_hashes(grams, k))
        order = np.argsort(model.keys[-1])
        model.keys[-1] = model.keys[-1][order]
        model.logs.append(np.log(np.array([[p[g] for p in now] for g in grams]))[order])
        if k > 1:
            contexts = sorted({c for w in weight for c in w})
            keys = _hashes(contexts, k - 1)
            order = np.argsort(keys)
            model.contexts.append(keys[order])
            model.weights.append(np.log(np.array([[w.get(c, 1.0) for w in weight] for c in contexts]))[order])
        else:
            model.floor += float(np.log(np.mean([w[""] for w in weight])))
        lower = now
    return model


def _hashes(grams: list[str], k: int) -> np.ndarray:
    codes = np.frombuffer("".join(grams).encode("utf-32-le"), np.uint32).reshape(-1, k)
    key = np.zeros(len(codes), np.uint64)
    for i in range(k):
        key = (key + codes[:, i].astype(np.uint64) + np.uint64(1)) * _STEP
    return key


def train(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModels:
    """Fit one model per language on a sample of ``labelled`` (columns ``text`` and ``lang``).

    The sample is chosen by a hash of the text and holds about
    ``rows_per_language`` rows of each language (all, if there are fewer), so
    the counts brought to the driver do not grow with the corpus.  Rows without
    text or language are left out.  A fifth of the sample does not enter the
    counts; it calibrates which cross-entropy is usual for each language.
    Without any labelled text the model knows no language and predicts ``und``.
    """
    bound_batches(labelled.sparkSession)
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return NO_LANGUAGES
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1_000_000, rows_per_language * 1_000_000 // n + 1))])
    sample = labelled.where(draw < share[F.col("lang")])
    test = F.pmod(F.xxhash64("text", F.lit("calibration")), F.lit(5)) == 0
    counts: dict[str, dict[str, int]] = {}
    for lang, gram, n in sample.where(~test).mapInPandas(_count, "lang string, gram string, n long").groupBy("lang", "gram").agg(F.sum("n")).collect():
        counts.setdefault(lang, {})[gram] = n
    if not counts:
        return NO_LANGUAGES
    model = _lengthen(counts)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            length, entropy = model.entropies(batch["text"].tolist())
            own = [model.languages.index(x) if x in model.languages else 0 for x in batch["lang"]]
            yield pd.DataFrame({"lang": batch["lang"], "n": length, "entropy": entropy[np.arange(len(own)), own]})

    seen = sample.where(test).mapInPandas(measure, "lang string, n long, entropy double").where("n > 0").toPandas()
    usual = []
    for lang in model.languages:
        own = seen[seen["lang"] == lang]
        long_, short = own[own["n"] >= 500]["entropy"], own[own["n"] < 500]
        mean = long_.mean() if len(long_) else own["entropy"].mean() if len(own) else -model.floor
        noise = (short["n"] * (short["entropy"] - mean) ** 2).mean() if len(short) else 0.0
        usual.append((mean, (long_.var(ddof=0) if len(long_) else 0.0) + 0.001, noise + 4.0))
    model.usual = np.array(usual)
    return model


def identify(docs: DataFrame, model: LanguageModels) -> DataFrame:
    """Predict the language of every row of ``docs`` from its whole ``text`` alone.

    Returns all columns of ``docs`` but those named like a result, and
    ``lang_pred`` (the language with the lowest cross-entropy per character;
    ``und`` if the text is null or holds no letter), ``score`` (probability of
    that language against the others, 0 for ``und``), ``entropy`` (nats per
    character, null for ``und``) and ``accepted`` (false for ``und`` and for
    texts far less predictable than calibration texts of the language).  Equal
    entropies go to the first language by name.
    """
    added = "lang_pred string, score double, entropy double, accepted boolean"
    names = [x.split()[0] for x in added.split(", ")]
    docs = docs.drop(*names)
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(added)
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return shared.value.predict(texts.tolist())

    return docs.withColumn("_language", predicted("text")).select(*docs.columns, *(F.col(f"_language.{x}").alias(x) for x in names))


def held_out() -> Column:
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def run_identify_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    model = train(docs.where(~held_out()))
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")

"""Importance resampling against a plain count of words."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from eventloom.llm.resampling import resample
from eventloom.llm.span_crc import REACH, span_crcs


def test_crcs_of_stretches():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 5000, dtype=np.uint8)
    lengths = np.array([1, 2, 3, REACH - 1, REACH, REACH + 1, 2 * REACH, 2 * REACH + 1, 4000, *rng.integers(1, 700, 200)])
    starts = np.array([rng.integers(0, 5000 - n + 1) for n in lengths])
    assert span_crcs(data, starts, starts + lengths).tolist() == [zlib.crc32(data[s:s + n].tobytes()) for s, n in zip(starts, lengths)]


def plain_resample(docs, target, width, buckets, percent, least):
    def features(text):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i:i + k]) for k in range(1, width + 1) for i in range(len(words) - k + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    s, t = (Counter(b for text in texts for b in features(text)[1]) for texts in ([d[1] for d in docs], target))
    s_all, t_all = sum(s.values()), sum(t.values())
    rows = []
    for i, text in docs:
        n_words, found = features(text)
        gain = [math.floor(1000 * math.log((t[b] + 1) * (s_all + buckets) / ((s[b] + 1) * (t_all + buckets)))) for b in found]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    enough = sorted((-score, i) for i, n, _, _, score in rows if n >= least)
    rank = {i: r for r, (_, i) in enumerate(enough[:percent * len(enough) // 100], 1)}
    return sorted((i, n, w, s, rank.get(i)) for i, _, n, w, s in rows)


@pytest.mark.parametrize("width, percent", [(1, 10), (3, 50), (1, 100)])
def test_draw_equals_a_plain_count(spark, monkeypatch, width, percent):
    monkeypatch.setattr("eventloom.llm.resampling._WORDS_AT_ONCE", 1000)
    rng = np.random.default_rng(2)
    words = np.array([f"Wort{i}" for i in range(50)] + ["é", "Ü9", "x_y", "日本", "long" * 100])
    texts = [" ".join(rng.choice(words, rng.integers(1, 60))) for _ in range(200)]
    texts += [None, "", " -- ", "a", "tea cake " * 3000, "b" * 5000, *texts[:5]]
    docs, target = list(enumerate(texts)), [texts[3], "Wort1 " * 30, None]
    table = spark.createDataFrame([(*d, 0, "x") for d in docs], "doc_id long, text string, rank int, score string")
    found = resample(table, spark.createDataFrame([(t,) for t in target], "text string"), width, 500, percent)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect())) == plain_resample(docs, target, width, 500, percent, 20)


def test_draw_from_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resample(empty, empty).collect() == []
    twice = spark.createDataFrame([(1, "word " * 30), (1, "word " * 30), (None, "word " * 30), (2, None)], "doc_id long, text string")
    found = resample(twice, empty, percent=100).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3] and len(found) == 4

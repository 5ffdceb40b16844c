"""Near-duplicate, exact-duplicate and repeated-line removal against plain comparisons of all pairs."""

import hashlib
import random
import re

import numpy as np
import pytest

from eventloom.llm import line_dedup
from eventloom.llm.components import components
from eventloom.llm.exact_dedup import build_filter, deduplicate
from eventloom.llm.line_dedup import remove_repeated_lines, repeated_lines
from eventloom.llm.ngram_join import near_duplicates

SCHEMA = "doc_id long, text string, set_id string, word int, row string, key long"  # names that the operators use, too


def made_up_docs(seed=3):
    """Invented texts: families of edited copies, exact copies, a shared passage, and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    passage = " ".join(rng.choices(words, k=60))
    texts = []
    for _ in range(25):
        own = rng.choices(words, k=rng.choice([3, 5, 8, 40, 150]))
        texts.append(" ".join(own))
        for _ in range(rng.randint(0, 4)):
            copy = list(own)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append("\t ".join(copy).upper() if rng.random() < 0.3 else " ".join(copy))
        if rng.random() < 0.4:
            texts.append(passage + "\n" + " ".join(rng.choices(words, k=30)))
    texts += [None, "", " \n\t", "one", "One", "one two", "x " * 30_000, "x " * 30_001, " ", "é" * 10]
    rng.shuffle(texts)
    return list(enumerate(texts, 1))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "a", 1, None, i) for i, t in rows], SCHEMA)


def shingles(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()


def groups(rows):
    sets, parent = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = root(i), root(j)
                parent[max(x, y)] = min(x, y)
    return {(i, len(sets[i]), root(i)) for i in sets}


def test_near_duplicates_equal_comparison_of_all_pairs(spark):
    rows = made_up_docs()
    assert {tuple(r) for r in near_duplicates(frame(spark, rows)).collect()} == groups(rows)


def test_near_duplicates_of_repeated_rows_and_of_nothing(spark):
    assert [tuple(r) for r in near_duplicates(frame(spark, [(4, "a b c"), (4, "a b c")])).collect()] == [(4, 1, 4)] * 2
    assert near_duplicates(frame(spark, [])).collect() == []


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(10, 90)] + [(200, 201), (201, 200), (7, 7), (300, None)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 10 for i in range(11, 91)}, 201: 200}


@pytest.mark.parametrize("n", [1, 2, 50, 30_000])
def test_static_filter_holds_all_its_keys(n):
    rng = np.random.default_rng(n)
    keys = rng.integers(0, 1 << 63, n, dtype=np.uint64)
    made = build_filter(np.concatenate([keys, keys[:1]]))
    assert made.may_hold(keys).all()
    assert made.may_hold(rng.integers(0, 1 << 63, 50_000, dtype=np.uint64)).mean() < 0.01


def test_exact_duplicates_keep_the_longest_original(spark):
    rows = made_up_docs() + [(900, "a b"), (901, "a\n b"), (902, "ab"), (903, "a  b"), (904, None), (905, "a b")]
    expected = {}
    for i, text in rows:
        digest = hashlib.sha256(re.sub("[ \t-\r]", "", text or "").encode()).hexdigest()
        expected.setdefault(digest, []).append((-len(text or ""), i))
    docs = frame(spark, rows)
    for half in ("doc_id % 2 = 0", "doc_id < 0", "true"):
        found = {tuple(r) for r in deduplicate(docs.where(half), docs.where(f"not ({half})")).collect()}
        assert found == {(i, min(g)[1], len(g), i == min(g)[1], d) for d, g in expected.items() for _, i in g}


def plain_repeated_lines(rows, percent=80):
    seen, out = [], set()
    for i, text in sorted(rows):
        for k, line in enumerate((text or "").split("\n")):
            words = {w for w in re.split("[ \t\x0b\f\r]+", line) if w}
            if words:
                if any(100 * len(words & s) >= percent * len(words | s) for s in seen):
                    out.add((i, k))
                seen.append(words)
    return out


def test_repeated_lines_equal_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    rows = []
    for i, text in made_up_docs():
        words = (text or "").split(" ")
        rows.append((i, text if text is None else "\n".join(" ".join(words[k:k + 12]) for k in range(0, min(len(words), 200), rng.choice([6, 12])))))
    rows += [(500, "same line here\n\nsame line here\n"), (501, "\nhere same line"), (502, None), (503, "")]
    docs, expected = frame(spark, rows), plain_repeated_lines(rows)
    assert {tuple(r) for r in repeated_lines(docs).collect()} == expected
    cleaned = remove_repeated_lines(docs)
    assert cleaned.columns == [*docs.columns, "n_removed"]
    left = {r["doc_id"]: r["text"] for r in cleaned.collect()}
    assert left == {i: t if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if (i, k) not in expected) for i, t in rows}
    assert remove_repeated_lines(frame(spark, [])).collect() == []


def test_repeated_long_lines_equal_comparison_of_all_pairs(spark):
    rng = random.Random(11)
    words = [f"w{i}" for i in range(900)]
    rows = []
    for n in (150, 300, 700):
        line = rng.sample(words, n)
        for share in (0, 5, 10, 12, 20):  # hundredths of the words that a made-up copy has changed
            changed = n * share // 100
            rows.append((len(rows), " ".join(line[changed:] + [f"x{len(rows)}-{i}" for i in range(changed)])))
        rows += [(len(rows) + i, " ".join(rng.sample(words, n))) for i in range(3)]
    assert {tuple(r) for r in repeated_lines(frame(spark, rows)).collect()} == plain_repeated_lines(rows)


def test_different_long_lines_are_told_apart_when_they_meet(spark, monkeypatch):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(600)]
    rows = [(i, " ".join(rng.sample(words, 150))) for i in range(60)]
    compared, store = [], line_dedup.stored

    def counting(df, name):
        table = store(df, name)
        if name == "pairs":
            compared.append(table.count())
        return table

    monkeypatch.setattr(line_dedup, "stored", counting)
    assert repeated_lines(frame(spark, rows)).collect() == []
    assert sum(compared) < len(rows)


@pytest.mark.parametrize("percent", [50, 75, 76, 90, 100])
def test_repeated_lines_at_other_similarities_equal_comparison_of_all_pairs(spark, percent):
    rng = random.Random(percent)
    words = ["a" * rng.randint(1, 4) + str(i) for i in range(60)]
    rows = []
    for n in [1, 2, 3, 4, 5, 6, 8, 10, 15, 30] * 3:  # made-up lines, each with copies that lack words or have others
        line = rng.sample(words, n)
        for _ in range(4):
            gone, new = rng.randint(0, n // 4), rng.randint(0, n // 4)
            rows.append((len(rows), " ".join(line[gone:] + rng.sample(words, new))))
    assert {tuple(r) for r in repeated_lines(frame(spark, rows), percent).collect()} == plain_repeated_lines(rows, percent)


def test_lines_that_share_single_words_do_not_meet(spark, monkeypatch):
    rng = random.Random(4)
    rows = [(i, " ".join(f"w{w}" for w in rng.sample(range(3000), 20))) for i in range(600)]
    kept, store = {}, line_dedup.stored

    def counting(df, name):
        table = store(df, name)
        kept[name] = table.count()
        return table

    monkeypatch.setattr(line_dedup, "stored", counting)
    assert repeated_lines(frame(spark, rows)).collect() == []
    assert kept["entries"] < len(rows) / 4

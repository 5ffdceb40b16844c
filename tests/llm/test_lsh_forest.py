"""Near duplicates of the signature forest against a comparison of all pairs."""

import random

import pytest

from eventloom.llm import lsh_forest
from eventloom.llm.lsh_forest import near_duplicates

SCHEMA = "doc_id long, text string, digest string, region int, id long"  # names that the operator uses, too


def made_up_docs(seed):
    """Invented texts: families of edited copies in chains, exact copies, and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(40):
        own = rng.choices(words, k=rng.choice([1, 3, 12, 60, 200]))
        for _ in range(rng.randint(1, 7)):
            texts.append(rng.choice([" ", "\n"]).join(own))
            for _ in range(rng.randint(0, max(1, len(own) // 40))):
                own[rng.randrange(len(own))] = rng.choice(words)
    texts += [None, "", " \t", "One two", "one TWO", "x " * 40_000, "y z " * 20_000, *texts[:10]]
    rng.shuffle(texts)
    return list(enumerate(texts, 1))


def plain_groups(rows, width=3, percent=85):
    sets, parent = {}, {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + width]) for k in range(max(len(w) - width + 1, 1))} if w else set()
        parent[i] = i

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    return sorted((i, len(sets[i]), root(i), root(i) == i) for i in sets)


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1, 5) for i, t in rows], SCHEMA)


@pytest.mark.parametrize("room", [2, 256])
def test_groups_equal_comparison_of_all_pairs(spark, monkeypatch, room):
    monkeypatch.setattr(lsh_forest, "ROOM", room)
    rows = made_up_docs(room)
    found = near_duplicates(frame(spark, rows))
    assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert sorted(map(tuple, found.collect())) == plain_groups(rows)


def test_odd_rows(spark):
    assert near_duplicates(frame(spark, [])).collect() == []
    rows = [(None, "a b c d"), (None, None), (3, "a b c d"), (3, "a b c d"), (5, "e f g h"), (3, "e f g h")]
    found = sorted(map(tuple, near_duplicates(frame(spark, rows)).collect()), key=repr)
    assert found == sorted([(None, 2, None, True), (None, 0, None, True), (3, 2, 3, True), (3, 2, 3, True), (5, 2, 3, False), (3, 2, 3, True)], key=repr)

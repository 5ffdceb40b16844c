"""Tokenizer against the reference library, source mix, neighbour search and the pipeline."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventloom.llm.bpe import VOCABULARY, WordTokenizer, detokenize, tokenize
from eventloom.llm.mixing import apportion, capped_targets, mix_sources
from eventloom.llm.neighbours import hilbert_index, nearest

PATH = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@pytest.fixture(scope="module")
def tokenizers():
    from tokenizers import Tokenizer

    with open(PATH, encoding="utf-8") as f:
        return WordTokenizer(f.read()), Tokenizer.from_file(PATH)


ODD = ["", "Hello  World's 123 ünï 日本 <|endoftext|> x\x00y \x85 a​b", "ΑΣ ΑΣ. İstanbul", " <|startoftext|>foo", "\x1ca\x1d \x1fb", "ab" * 3000, "é ́"]


@pytest.mark.parametrize("text", ODD)
def test_odd_texts_encode_as_by_the_library(tokenizers, text):
    own, library = tokenizers
    ids = library.encode(text, add_special_tokens=False).ids
    assert own.encode(text).tolist() == ids
    assert own.decode(own.encode(text)) == library.decode(ids, skip_special_tokens=False)


@settings(max_examples=500, deadline=None)
@given(st.text(st.sampled_from("aeinorsthlmdu'1. é"), max_size=40) | st.text(st.characters(max_codepoint=0x3000, exclude_categories=["Cs", "Cn"]), max_size=12))
def test_any_text_encodes_as_by_the_library(tokenizers, text):
    own, library = tokenizers
    assert own.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_every_character_encodes_as_by_the_library(tokenizers):
    own, library = tokenizers
    characters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["a" + " a".join(characters[i:i + 500]) for i in range(0, len(characters), 500)]
    for text, found in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert own.encode(text).tolist() == found.ids


def test_small_caches_and_slices_change_nothing(spark, monkeypatch):
    texts = ["a cat", None, "", "tea " * 5000, "x" * 3000, *(f"word{i} wört" for i in range(300))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    expected = sorted(map(tuple, tokenize(docs, PATH).collect()), key=lambda r: r[0])
    with open(PATH, encoding="utf-8") as f:
        small = WordTokenizer(f.read())
    monkeypatch.setattr("eventloom.llm.bpe._CACHE_BYTES", 1000)
    assert [small.encode(t).tolist() for t in texts] == [r[2] for r in expected]
    assert [r[3] for r in expected] == [len(r[2]) for r in expected]
    assert tokenize(docs.where("false"), PATH).collect() == []


def test_token_columns(spark):
    docs = spark.createDataFrame([(1, "a cat", 5), (2, None, 5)], "doc_id long, text string, n_tokens int")
    found = {r["doc_id"]: r for r in detokenize(tokenize(docs, PATH), PATH).collect()}
    assert (found[1]["n_tokens"], found[1]["decoded"]) == (2, "a</w> cat</w>")
    assert (found[2]["n_tokens"], found[2]["decoded"], found[2]["token_ids"]) == (0, "", [])


def test_seats_go_to_the_highest_quotients():
    rng = np.random.default_rng(1)
    for _ in range(30):
        targets = rng.integers(0, 50, rng.integers(1, 8)).astype(float)
        seats = int(rng.integers(0, 60))
        held = np.zeros(len(targets), int)
        for _ in range(seats if targets.sum() else 0):
            held[np.argmax(targets / (2 * held + 1))] += 1
        assert apportion(targets, seats).tolist() == held.tolist()


def test_targets_above_the_limit_are_shared_again():
    assert capped_targets(np.array([10, 90, 100]), np.array([3.0, 1.0, 1.0])).tolist() == [30, 85, 85]
    assert capped_targets(np.array([1, 1, 98]), np.array([1.0, 2.0, 3.0])).tolist() == [3, 3, 94]


def test_mix_meets_its_targets(spark):
    rng = np.random.default_rng(2)
    rows = [(i, " word\n" * int(rng.integers(0, 300)), [None, "a", "b", "c"][min(int(rng.integers(0, 9)), 3)]) for i in range(300)]
    rows += [(1000, None, "a"), (1001, "", "empty"), (1002, "one", "tiny")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, source string, number int")
    found = mix_sources(docs).toPandas()
    assert found["size"].sum() == sum((t or "").count("word") for _, t, _ in rows) + 1
    assert (found["taken"] <= 3 * found["size"]).all() and (found["taken"] >= 0).all()
    by_source = found.assign(source=found["doc_id"].map({i: s or "null" for i, _, s in rows})).groupby("source")
    assert (by_source["taken"].sum() - by_source["target"].first()).abs().max() <= 16
    again = mix_sources(docs.repartition(7)).toPandas()
    assert again.sort_values("doc_id").reset_index(drop=True).equals(found.sort_values("doc_id").reset_index(drop=True))


def test_every_shard_gives_its_quota(spark):
    """Sources of many shards still meet their targets, with few partial documents and whatever the order of rows."""
    rows = [(i % 900 or None, "word " * (i * 37 % 90), "abbb"[i % 4]) for i in range(1800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix_sources(docs, shard_words=4_000).toPandas()
    by_target = found.groupby("target")
    assert len(found) == 1800 and (found["taken"] <= 3 * found["size"]).all()
    assert (by_target["taken"].sum() - by_target["target"].first()).abs().max() <= 32
    partial = found[found["taken"] % found["size"].clip(lower=1) > 0]
    assert 1 < len(partial) <= found["size"].sum() // 4_000
    again = mix_sources(docs.repartition(5), shard_words=4_000).toPandas()
    assert sorted(again.fillna(-1).itertuples(index=False)) == sorted(found.fillna(-1).itertuples(index=False))
    assert mix_sources(docs.where("false")).collect() == []


def test_hilbert_curve_takes_single_steps():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    path = cells[np.argsort(hilbert_index(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_nearest_equals_brute_force(spark):
    from pyspark.sql import functions as F

    rng = np.random.default_rng(4)
    vectors = np.concatenate([rng.standard_normal((300, 6)), np.repeat(rng.standard_normal((1, 6)), 40, 0)]).round(2)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [0.0] * 6, 0), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0], 0), (903, [float("nan")] * 6, 0), (904, [float("inf")] * 6, 0), (950, [1.0], 0), (None, [1.0] * 6, 0), rows[3]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank int")
    found = nearest(table, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, 340, 10):
        score = (vectors * vectors[q]).sum(1) / (np.sqrt((vectors ** 2).sum(1)) * np.sqrt((vectors[q] ** 2).sum()))
        score[q] = -9
        expected += [(q, r + 1, int(i)) for r, i in enumerate(np.lexsort((np.arange(340), -score))[:5])]
    assert [(r["query_id"], r["rank"], r["vec_id"]) for r in found] == expected
    assert nearest(table.where("vec_id = 5"), F.lit(True)).collect() == []
    assert nearest(table.where("false"), F.lit(True)).collect() == []


def test_pipeline_keeps_the_columns_of_documents(spark):
    import corpus_pipeline

    rng = np.random.default_rng(6)
    words = {"aa": "sol mar luna rio casa campo verde noche".split(), "bb": "zug berg wald zeit haus stadt gross nacht".split()}  # made-up samples
    words = {lang: [a + b for a in some for b in some] for lang, some in words.items()}
    texts = [(" ".join(rng.choice(words[lang], 60)), lang) for lang in words for _ in range(60)]
    rows = [(i, t, lang, f"s{i % 3}", len(t or "")) for i, (t, lang) in enumerate([*texts, *texts[:9], ("123", "aa"), (None, None)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, before = docs.columns, docs.count()
        docs = corpus_pipeline.stored(stage(spark, docs, ""), name)
        assert docs.columns == columns
        assert before >= docs.count() > 0 or name == "mixed"
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").where("n_tokens = 0").isEmpty()


def test_pipeline_keeps_texts_with_null_and_repeated_ids(spark):
    import corpus_pipeline

    texts = [" ".join(f"w{k}x{i}" for i in range(20)) for k in range(6)]  # made-up words
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (9, texts[4]), (8, texts[4]), (None, texts[4]), (7, texts[2]), (1, texts[5])]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string")
    left = corpus_pipeline.stored(corpus_pipeline.one_of_each_group(spark, docs, ""), "left")
    expected = {(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4]), (1, texts[5])}
    for found in (left, corpus_pipeline.mixed(spark, left, "")):
        found = [(r["doc_id"], r["text"]) for r in found.collect()]
        assert len(found) == 6 and set(found) == expected


def test_stages_keep_columns_named_like_results(spark):
    import corpus_pipeline

    # Invented texts of one language; the third row comes three times.
    texts = [" ".join(f"wort{(i * k) % 83}" for k in range(1, 40)) + f"\nzeile {i}" for i in range(60)]
    added = ["score", "accepted", "lang_pred", "entropy", "n_removed", "component_id", "copies", "taken", "size", "_gone"]
    rows = [(i, t, "aa", "s", *([7] * len(added))) for i, t in enumerate([*texts, texts[2], texts[2]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} int" for c in added))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.stored(stage(spark, docs, ""), name)
        assert left.columns == docs.columns
        assert left.count() > 0 and left.where(" or ".join(f"{c} <> 7" for c in added)).isEmpty()
    three = docs.where("doc_id < 1").select(*docs.columns).unionAll(docs.where("doc_id < 1")).unionAll(docs.where("doc_id < 1"))
    assert corpus_pipeline.mixed(spark, three, "").count() == 3


def test_stages_of_empty_and_unlabelled_tables(spark):
    import corpus_pipeline

    docs = spark.createDataFrame([(1, "some text " * 10, None, "s", 9)], "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES:
        assert corpus_pipeline.stored(stage(spark, docs.where("false"), ""), name).count() == 0
        assert corpus_pipeline.stored(stage(spark, docs, ""), name).count() == 1


def test_many_different_words_are_encoded_once(monkeypatch):
    with open(PATH, encoding="utf-8") as f:
        own = WordTokenizer(f.read())
    letters = "aeinorsthl"
    text = " ".join("".join(letters[int(d)] for d in str(i)) for i in range(120_000))
    first = own.encode(text).tolist()
    monkeypatch.setattr(own.automaton, "encode", lambda word: pytest.fail(f"{word} is encoded again"))
    assert own.encode(text).tolist() == first

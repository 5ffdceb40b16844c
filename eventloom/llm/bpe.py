"""Byte-pair encoding by an automaton over tokens, for vocabularies with word-end marks."""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from eventloom.llm.tables import bound_batches, read_table

VOCABULARY = "word_bpe_49k.json"
_CACHE_BYTES = 32 << 20  # of each cache
_LONGEST_CACHED = 200  # characters
_SLICE_BYTES = 1 << 20  # of text encoded at once
_OPENING = 5  # letters
# White space of the split pattern: Unicode's, without the separators U+001C to U+001F.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Letters and digits that Unicode 17 and 18 added; vocabularies of this kind split by Unicode 16.
_NEWER = (
    r"\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c-\uab6d"
    r"\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb"
    r"\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8"
    r"\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20"
    r"\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6"
    r"\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de"
    r"\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff"
    r"\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f"
)
# Capitals that Unicode 16 and 17 added, which Python does not know yet, with their small letters.
_CAPITALS = {
    0x1C89: 0x1C8A, 0xA7CB: 0x264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5, 0xA7DA: 0xA7DB, 0xA7DC: 0x19B,
    **{c: c + 0x20 for c in range(0x10D50, 0x10D66)}, **{c: c + 0x1B for c in range(0x16EA0, 0x16EB9)},
}
_ANY_CAPITAL = re.compile(f"[{''.join(map(chr, _CAPITALS))}]")


def _byte_letters() -> list[str]:
    """The printable stand-in of every byte: itself if printable in Latin-1, else the next letter from U+0100 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b if b in own else next(rest)) for b in range(256)]


class _Cache(dict):
    """Answers for short texts; starts anew when it holds too much."""

    held = 0

    def keep(self, key, value) -> None:
        size = 150 + (0 if isinstance(key, tuple) else 2 * len(key))  # bytes, about
        if size > 150 + 2 * _LONGEST_CACHED:
            return
        if self.held > _CACHE_BYTES:
            self.clear()
            self.held = 0
        self.held += size
        self[key] = value


class TokenAutomaton:
    """Automaton whose paths are exactly the correct byte-pair encodings.

    States are the tokens last emitted, arcs the tokens that may follow.
    Whether a token may follow another is worked out from the merges when it is
    first asked: two tokens may stand side by side if no merge would have
    joined their facing parts before both were complete.  Answers are kept.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], word_end: str):
        ids = dict(vocabulary)
        self.made = [-1] * (max(vocabulary.values()) + 1)  # the merge that makes a token; -1 for symbols
        self.parts: dict[int, tuple[int, int]] = {}
        self.merge: dict[tuple[int, int], int] = {}
        self.arcs = _Cache()
        self.openings = _Cache()
        for rank, (u, v) in enumerate(merges):
            pair, w = (vocabulary[u], vocabulary[v]), vocabulary[u + v]
            self.merge[pair] = rank
            self.made[w] = rank
            self.parts[w] = pair
        for text, w in vocabulary.items():
            if w in self.parts and not self._allowed(*self.parts[w], self.made[w] - 1):
                del ids[text]  # an earlier merge always comes first
        self.inner = {t: i for t, i in ids.items() if not t.endswith(word_end)}
        self.final = {t.removesuffix(word_end): i for t, i in ids.items() if t.endswith(word_end)}
        self.longest = max(map(len, [*self.inner, *self.final]))

    def _allowed(self, s: int, t: int, after: int) -> bool:
        """Whether t may follow s once the merges up to number ``after`` are built in."""
        made, merge, parts = self.made, self.merge, self.parts
        while True:
            if merge.get((s, t), after + 1) <= after:
                return False
            if made[s] < 0 and made[t] < 0:
                return True
            if made[t] > made[s]:
                after = made[t]
                t = parts[t][0]
            else:
                after = made[s] - 1
                s, t = parts[s][1], t if s != t else parts[t][0]

    def encode(self, word: str) -> list[int]:
        """Token ids of one word, given as byte letters.

        The last token of every beginning of the word follows from those of
        shorter beginnings: it is the one with an arc from the state before it.
        What the first few letters lead to is kept, as many words share them.
        """
        ids, arcs, n = self.inner, self.arcs, len(word)
        opening = word[:_OPENING] if n > _OPENING else ""
        last, start = map(list, self.openings.get(opening, ((0,), (0,))))
        for end in range(len(last), n + 1):
            if end == n:
                ids = self.final
            for begin in range(end - 1, max(0, end - self.longest) - 1, -1):
                token = ids.get(word[begin:end])
                if token is None:
                    continue
                if begin:
                    arc = last[begin], token
                    fits = arcs.get(arc)
                    if fits is None:
                        fits = self._allowed(*arc, len(self.merge))
                        arcs.keep(arc, fits)
                    if not fits:
                        continue
                last.append(token)
                start.append(begin)
                break
            if end == _OPENING and opening:
                self.openings.keep(opening, (tuple(last), tuple(start)))
        out, at = [], n
        while at:
            out.append(last[at])
            at = start[at]
        return out[::-1]


class WordTokenizer:
    """Tokenizer of the lower-casing kind with word ends, from the text of its ``tokenizer.json``."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.automaton = TokenAutomaton(model["vocab"], merges, model["end_of_word_suffix"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        labels = {i: t for t, i in [*model["vocab"].items(), *self.special.items()]}
        self.labels = pa.array([" " + labels.get(i, "") for i in range(max(labels) + 1)], pa.large_string())
        self._special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")["pattern"]["Regex"]
        for name, members in ((r"\s", _SPACE), (r"\p{L}", rf"[\p{{L}}--[{_NEWER}]]"), (r"\p{N}", rf"[\p{{N}}--[{_NEWER}]]")):
            split = split.replace(name, members)
        self._words = regex.compile("(?V1)" + split)
        self._letters = _byte_letters()
        self._known = _Cache()  # of words and of passages, as most passages are single words

    def _passage(self, text: str) -> bytes:
        """Ids of a normalised text between white space."""
        out, known = [], self._known
        for word in self._words.findall(text):
            ids = known.get(word)
            if ids is None:
                letters = word if word.isalnum() and word.isascii() else "".join([self._letters[b] for b in word.encode("utf-8", "replace")])
                ids = np.array(self.automaton.encode(letters), "<u4").tobytes()
                known.keep(word, ids)
            out.append(ids)
        ids = b"".join(out)
        if text not in known:
            known.keep(text, ids)
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text; null counts as empty."""
        out: list[bytes] = []
        for i, part in enumerate(self._special.split(text or "") if self.special else [text or ""]):
            if i % 2:
                out.append(np.array([self.special[part]], "<u4").tobytes())
                continue
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            if not plain.isascii():
                plain = _ANY_CAPITAL.sub(lambda m: chr(_CAPITALS[ord(m[0])]), plain)
            plain = plain.lower()
            # split() also parts at four separators that the vocabulary sees as symbols.
            passages = regex.split(f"[{_SPACE}]+", plain) if regex.search(r"[\x1c-\x1f]", plain) else plain.split()
            known = self._known
            out += [known[p] if p in known else self._passage(p) for p in passages]
        return np.frombuffer(b"".join(out), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The labels of the arcs, parted by spaces, as libraries read vocabularies that name no decoder."""
        # The labels that are taken stand one after the other in memory, each behind a space.
        return str(self.labels.take(pa.array(ids)).buffers()[2], "utf-8")[1:] if len(ids) else ""


_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of a definition, built once in each worker process."""
    name = hashlib.sha256(definition.encode()).hexdigest()
    if name not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[name] = WordTokenizer(definition)
    return _tokenizers[name]


def _definition(path: str | None) -> str:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def tokenize(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encode the whole ``text`` of every row.

    Returns all columns of ``docs`` but ones named ``token_ids`` or
    ``n_tokens``, and these two: the ids (``array<int>``) and their number.
    Null and empty texts have no ids.  ``vocabulary`` is the path of a
    ``tokenizer.json``, by default ``word_bpe_49k.json`` in the folder that
    TOKENIZER_DIR names; the driver reads it and sends it to the tasks.
    """
    docs = docs.drop("token_ids", "n_tokens")
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(_definition(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        for batch in batches:
            for part in _slices(batch):
                ids = [tokenizer.encode(text.as_py()) for text in part.column("text")]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                arrays = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).view(np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns, arrays, pa.array(np.diff(ends).astype(np.int64))],
                                                 [*part.schema.names, "token_ids", "n_tokens"])

    return docs.mapInArrow(run, StructType([*docs.schema, StructField("token_ids", ArrayType(IntegerType())), StructField("n_tokens", LongType())]))


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in parts that hold little text or a single row."""
    start, held = 0, 0
    for i, n in enumerate(pc.binary_length(batch.column("text")).to_pylist()):
        if held and held + (n or 0) > _SLICE_BYTES:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += n or 0
    if batch.num_rows:
        yield batch.slice(start)


def detokenize(rows: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``decoded``, the text that ``token_ids`` stand for; a null array gives an empty text."""
    shared = rows.sparkSession.sparkContext.broadcast(_definition(vocabulary))

    @F.pandas_udf("string")
    def text(arrays: pd.Series) -> pd.Series:
        tokenizer = _tokenizer(shared.value)
        return pd.Series(["" if a is None else tokenizer.decode(np.asarray(a)) for a in arrays], dtype=object)

    return rows.drop("decoded").withColumn("decoded", text("token_ids"))


def round_trip_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode every whole text; keep digests of the ids and of the decoded text.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers) and ``decoded_sha256`` (of the text
    in UTF-8).  Both directions run in one task, so that ids and decoded texts,
    which are larger than the texts, are never moved.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_definition(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        for batch in batches:
            lengths, ids_digests, text_digests = [], [], []
            for text in batch.column("text"):
                ids = tokenizer.encode(text.as_py())
                lengths.append(len(ids))
                ids_digests.append(hashlib.sha256(ids.tobytes()).hexdigest())
                text_digests.append(hashlib.sha256(tokenizer.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def run_tokenize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and round-trip digests of all documents."""
    return round_trip_digests(read_table(spark, base_dir, "documents"))

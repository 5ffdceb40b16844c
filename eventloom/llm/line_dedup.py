"""Repeated and nearly repeated lines, removed everywhere but at their first place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventloom.llm.tables import forget, read_table, sifted, stored

PERCENT = 80
_LONG = 64  # words; one signature of 64 bits tells little about longer lines
_SPACES = "\t\x0b\f\r"  # besides the plain space


def _split(text: Column) -> Column:
    """The words of a text, with empty ones where spaces meet; a plain space needs no regular expression."""
    for space in _SPACES:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.split(text, " ", -1)


def _words(line: Column) -> Column:
    """The different words of a line as sorted numbers: what 63 bytes exceed the word by, then 57 bits of a hash.

    Long words come first, as they are rarer.
    """
    number = lambda w: F.shiftleft(F.lit(63) - F.least(F.octet_length(w), F.lit(63)).cast("long"), 57).bitwiseOR(F.shiftrightunsigned(F.xxhash64(w), 7))
    return F.sort_array(F.array_distinct(F.transform(F.array_remove(_split(line), ""), number)))


def _keys(words: Column, percent: int) -> Column:
    """Keys of a line's sorted words, of which two similar lines have at least one in common.

    A key stands for two neighbouring words.  Of a line's neighbours, a word
    that the other line lacks parts two, and one that only the other line has
    parts one.  That makes at most twice the share of words by which the lines
    may differ, so one more from the start are enough.  Where so many may not
    be left, the first words themselves are the keys.
    """
    n = F.size(words)
    if percent <= 75:
        return F.slice(words, F.lit(1), F.floor((100 - percent) * n / 100).cast("int") + 1)
    count = F.floor(2 * (100 - percent) * n / 100).cast("int") + 1
    left, right = F.slice(words, F.lit(1), F.least(count, n - 1)), F.slice(words, F.lit(2), count)
    return F.zip_with(left, right, lambda x, y: F.shiftrightunsigned(F.xxhash64(x, y), 16))


def _signature(words: Column) -> Column:
    """64 bits: whether an odd number of words falls on each."""
    bit = lambda w: F.call_function("shiftleft", F.lit(1).cast("long"), w.bitwiseAND(F.lit(63)).cast("int"))
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(bit(w)))


def _sketch(words: Column, size: int = 4) -> Column:
    """A signature of ``size`` (a power of two) times 64 bits, as an array of numbers: it still tells long lines apart."""
    part = lambda i: F.filter(words, lambda w: F.shiftright(w, 6).bitwiseAND(F.lit(size - 1)) == i)
    return F.array(*(_signature(F.transform(part(i), lambda w: F.shiftright(w, 9))) for i in range(size)))


def _apart(x: Column, y: Column, size: int = 4) -> Column:
    """Number of words, at least, that only one of two lines with these sketches has."""
    return sum(F.bit_count(F.get(x, F.lit(i)).bitwiseXOR(F.get(y, F.lit(i)))) for i in range(size))


def _may_resemble(apart: Column, n: Column, m: Column, percent: int) -> Column:
    """Whether sets of these sizes can be similar enough when at least ``apart`` words are in one of them only."""
    return (100 + percent) * apart <= (100 - percent) * (n + m)


def _lines(docs: DataFrame) -> DataFrame:
    """The lines of texts that are not null: ``doc``, ``line`` and ``text``."""
    lines = docs.where("text is not null").select("doc", "row", F.posexplode(F.split("text", "\n", -1)).alias("line", "text"))
    return lines.select("doc", (F.col("row") + F.col("line")).alias("line"), "text")


def _line_number(line: Column) -> Column:
    """Number of the line within its text, without the room above it for the row's number."""
    return line.bitwiseAND(F.lit((1 << 32) - 1)).cast("int")


def _word_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The words of the wanted lines (``doc`` and ``line``): ``place``, ``words`` and their number ``n``."""
    texts = sifted(_lines(docs), wanted, "doc", "line").join(wanted, ["doc", "line"], "left_semi").dropDuplicates(["doc", "line"])
    return texts.select(F.struct("doc", "line").alias("place"), _words(F.col("text")).alias("words")).withColumn("n", F.size("words"))


def _repeated_lines(docs: DataFrame, percent: int) -> DataFrame:
    """Lines that an earlier line resembles: ``doc`` and ``line``.  ``docs`` holds ``doc``, ``row`` (see ``_placed``) and ``text``.

    An exact set-similarity join: two similar lines share one of their keys
    (see ``_keys``), and most keys belong to one line only.  Lines with a key in
    common are compared with the earliest of them, then those still unmatched
    with all earlier ones, as far as their lengths and signatures leave room for
    enough common words.  What is left is verified on the whole word sets.
    """
    lines = _lines(docs).where(F.col("text").rlike(f"[^ {_SPACES}]")).select("doc", "line", _words(F.col("text")).alias("words"))
    n = F.size("words")
    places = stored(lines.select("doc", "line", F.xxhash64("words").alias("id"), n.alias("n"), _signature(F.col("words")).alias("bits"),
                                 F.when(n > _LONG, _sketch(F.col("words"))).alias("sketch"), _keys(F.col("words"), percent).alias("keys")), "lines")

    place = F.struct("doc", "line")
    several = places.groupBy("id").agg(F.min(place).alias("kept"), F.count("*").alias("times")).where("times > 1")
    copies = stored(places.select("id", "doc", "line").join(several, "id").where(place != F.col("kept")).select("doc", "line"), "copies")
    firsts = stored(places.groupBy("id").agg(F.min(F.struct("doc", "line", "n", "bits", "sketch", "keys")).alias("x")).select("x.*"), "firsts")
    forget(places)

    # Every line has many keys, so they are moved without its signatures.  Only keys that a line of similar length has, too, go on.
    by_length = Window.partitionBy("key").orderBy("n")
    shared = firsts.select(F.explode("keys").alias("key"), "doc", "line", "n").withColumns({"shorter": F.lag("n").over(by_length), "longer": F.lead("n").over(by_length)})
    shared = shared.where((100 * F.col("shorter") >= percent * F.col("n")) | (100 * F.col("n") >= percent * F.col("longer")))
    shared = stored(shared.select("key", "doc", "line"), "shared")
    by_key = Window.partitionBy("key")
    met = shared.join(firsts.drop("keys"), ["doc", "line"]).withColumns(
        {"first": F.min(F.struct("doc", "line", "n", "bits", "sketch")).over(by_key), "lines": F.count("*").over(by_key)})

    def room(a: Column, b: Column) -> Column:
        """Whether two sets may be similar, by their lengths and signatures."""
        n, m = a["n"], b["n"]
        long = F.coalesce(_may_resemble(_apart(a["sketch"], b["sketch"]), n, m, percent), F.lit(True))
        return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & _may_resemble(F.bit_count(a["bits"].bitwiseXOR(b["bits"])), n, m, percent) & long

    def similar(pairs: DataFrame) -> DataFrame:
        """Of stored pairs of an earlier place ``a`` and a later one ``b``, the later places whose lines are similar indeed."""
        sets = stored(_word_sets(docs, pairs.select("a.*").union(pairs.select("b.*")).distinct()), "sets")
        a = sets.select(F.col("place").alias("a"), F.col("words").alias("x"), F.col("n").alias("n"))
        b = sets.select(F.col("place").alias("b"), F.col("words").alias("y"), F.col("n").alias("m"))
        common = F.size(F.array_intersect("x", "y"))
        alike = pairs.join(a, "a").join(b, "b").where(100 * common >= percent * (F.col("n") + F.col("m") - common))
        found = stored(alike.select("b.*").distinct(), "removed")
        forget(pairs, sets)
        return found

    own, first = F.struct("doc", "line", "n", "bits", "sketch"), F.col("first")
    place_of = lambda x: F.struct(x["doc"].alias("doc"), x["line"].alias("line"))
    # Lines of a key that only two have, and the earliest line of every key, need no further comparison.
    met = met.where(place_of(first) != place).withColumns({"first": F.when(room(own, first), place_of(first)), "more": F.col("lines") > 2})
    met = stored(met.where("more or first is not null").drop("lines"), "entries")
    forget(firsts, shared)
    removed = similar(stored(met.where("first is not null").select(first.alias("a"), place.alias("b")).distinct(), "pairs"))
    rest = met.where("more").select("key", "doc", "line", "n", "bits", "sketch")
    l, r = rest.alias("l"), rest.join(removed, ["doc", "line"], "left_anti").alias("r")
    x, y = ({c: F.col(f"{side}.{c}") for c in ("doc", "line", "n", "bits", "sketch")} for side in "lr")
    earlier = (F.col("l.key") == F.col("r.key")) & (place_of(x) < place_of(y))
    pairs = stored(l.join(r, earlier & room(x, y)).select(place_of(x).alias("a"), place_of(y).alias("b")).distinct(), "pairs")
    forget(met)
    return copies.union(removed).union(similar(pairs)).distinct()


def _placed(docs: DataFrame, row: str | None) -> tuple[Column, Column]:
    """Two whole numbers that tell which document a row is: its id, and room for line numbers above its row number."""
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    return doc, (F.shiftleft(F.shiftrightunsigned(F.col(row), 33), 32) if row else F.lit(0).cast("long"))


def repeated_lines(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Lines that an earlier line resembles: ``doc_id`` and ``line`` (from 0); see ``remove_repeated_lines``."""
    doc, row = _placed(docs, None)
    return _repeated_lines(docs.select(doc.alias("doc"), row.alias("row"), "text"), percent).select(F.col("doc").alias("doc_id"), "line")


def remove_repeated_lines(docs: DataFrame, percent: int = PERCENT, row: str | None = None) -> DataFrame:
    """Remove lines that resemble an earlier line of any document.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; all columns are returned,
    with the remaining lines in ``text`` and the number of removed ones in
    ``n_removed``.  Earlier means a smaller ``doc_id`` (null comes last) or the
    same one and a smaller line number.  Lines are similar if the Jaccard
    coefficient of their sets of words (between white space, as written) is
    ``percent`` hundredths at least; a line goes even if the earlier one goes,
    too.  Lines without words stay.  A null text stays null.  Rows that repeat
    a ``doc_id`` count as one document and lose the same lines, unless ``row``
    names a column of random 64-bit numbers that tells them apart.
    """
    doc, number = _placed(docs, row)
    placed = docs.drop("n_removed").withColumns({"_doc_number": doc, "_row_number": number})
    gone = _repeated_lines(placed.select(F.col("_doc_number").alias("doc"), F.col("_row_number").alias("row"), "text"), percent)
    line = _line_number(F.col("line"))
    gone = gone.groupBy(F.col("doc").alias("_doc_number"), (F.col("line") - line).alias("_row_number")).agg(F.collect_set(line).alias("_gone"))
    joined = placed.join(gone, ["_doc_number", "_row_number"], "left")
    kept = F.filter(F.split("text", "\n", -1), lambda line, i: ~F.array_contains("_gone", i))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    removed = F.coalesce(F.size("_gone"), F.lit(0)).cast("long")
    return joined.select(*(text.alias(c) if c == "text" else F.col(c) for c in docs.columns if c != "n_removed"), removed.alias("n_removed"))


def run_remove_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without lines that repeat an earlier one exactly or nearly."""
    return remove_repeated_lines(read_table(spark, base_dir, "documents"))

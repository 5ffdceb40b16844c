"""Credentials in text: clear ones by their form, weak ones only where their counterparts stand nearby."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.tables import read_table, stored

SCOPE = 400  # code points between two parts of one credential
GROUP = 100  # matches
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "identifier", "key", "endpoint")
PATTERNS = {
    "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]{32,}+",
    "identifier": r"""(?i:access_?key_?id|client_?id|username|user_?id|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@-]{3,}+""",
    "key": r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40,}+",
    "endpoint": r"""(?:https?|ftps?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqps?)://[^\x00-\x20"'<>]++""",
}
# Which parts a credential needs at least two of.
ROLES = {"assign": "secret", "key": "secret", "access": "identifier", "identifier": "identifier", "endpoint": "endpoint"}
COUNTERPARTS = {"identifier": ("secret",), "key": ("identifier", "endpoint"), "endpoint": ("secret",)}
_SPAN = "struct<start:int,kind:int,end:int>"


def _holds(found: Column, kind: str) -> Column:
    """Whether a match has the length or the mixture of characters that its kind needs."""
    if kind == "assign":
        return F.char_length(F.regexp_extract(found, PATTERNS[kind], 2)) >= 8
    if kind == "access":
        return F.char_length(found) >= 16
    if kind == "key":
        return found.rlike("[A-Z]") & found.rlike("[a-z]") & found.rlike("[0-9]")
    return F.lit(True)


def _spans(text: Column, kind: str) -> Column:
    """Spans of the matches of one kind: the gaps between matches give their places."""
    pattern = PATTERNS[kind]
    parts = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.char_length).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), 0).alias("found"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.coalesce(F.char_length(part["found"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        new = F.when(part["found"].isNotNull() & _holds(part["found"], kind), F.array(span)).otherwise(none)
        return F.struct(end.alias("at"), F.concat(state["spans"], new).alias("spans"))

    def add_group(state: Column, first: Column) -> Column:
        group = F.aggregate(F.slice(parts, first, GROUP), F.struct(state["at"].alias("at"), none.alias("spans")), add)
        return F.struct(group["at"].alias("at"), F.concat(state["groups"], F.array(group["spans"])).alias("groups"))

    # Adding to an array copies it, so matches are added to small groups and groups to the whole.
    none = F.array().cast(f"array<{_SPAN}>")
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{_SPAN}>>").alias("groups"))
    groups = F.sequence(F.lit(1), F.size(parts), F.lit(GROUP))
    return F.when(text.rlike(pattern), F.aggregate(groups, start, add_group, lambda x: F.flatten(x["groups"]))).otherwise(none)


def _joined(spans: Column) -> Column:
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Find credentials in every whole text.

    ``docs`` needs ``doc_id`` and ``text`` (null counts as empty); other
    columns are ignored.  Returns a row per input row: ``doc_id``, ``n_assign``,
    ``n_access``, ``n_hex``, ``base_spans`` and ``spans``.  Spans are written
    ``kind:start:end`` in code points, end exclusive, ordered by start, then
    kind, and joined by commas; a text without any has an empty string.

    ``assign`` (a value given to a password, token or the like), ``access``
    (an access key id) and ``hex`` (a long hexadecimal string) count wherever
    they stand.  ``identifier`` (a user name or client id), ``key`` (a long
    mixed string) and ``endpoint`` (an address) are weak by themselves and
    count only if at most ``scope`` code points lie between them and a part
    that completes them.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select("doc_id", *(_spans(text, k).alias(k) for k in KINDS)).withColumn("row", F.monotonically_increasing_id())
    found = stored(found, "secrets")

    names = F.array(*(F.lit(ROLES.get(k)) for k in KINDS))
    parts = found.where(F.size("identifier") + F.size("key") + F.size("endpoint") > 0).select(
        "row", F.explode(F.concat(*(F.col(k) for k in ROLES))).alias("span"))
    parts = parts.select("row", "span", names[F.col("span.kind")].alias("role"),
                         F.floor(F.col("span.start") / scope).alias("first"), F.floor(F.col("span.end") / scope).alias("last"))
    needs = F.array(*(F.array(*(F.lit(r) for r in COUNTERPARTS.get(k, ()))).cast("array<string>") for k in KINDS))
    weak = parts.where(F.col("span.kind") >= len(BASE_KINDS)).withColumn("need", F.explode(needs[F.col("span.kind")]))
    # A span stands in every stretch that it covers, a weak one also in those before and after.
    weak = weak.withColumn("stretch", F.explode(F.sequence(F.col("first") - 1, F.col("last") + 1)))
    parts = parts.withColumn("stretch", F.explode(F.sequence("first", "last")))
    l, r = weak.alias("l"), parts.alias("r")
    near = l.join(r, (F.col("l.row") == F.col("r.row")) & (F.col("l.stretch") == F.col("r.stretch")) & (F.col("l.need") == F.col("r.role"))
                  & (F.greatest("l.span.start", "r.span.start") - F.least("l.span.end", "r.span.end") <= scope), "left_semi")
    linked = near.groupBy("row").agg(F.collect_set("span").alias("linked"))

    base = F.concat(*(F.col(k) for k in BASE_KINDS))
    every = F.concat(base, F.coalesce("linked", F.array().cast(f"array<{_SPAN}>")))
    return found.join(linked, "row", "left").select("doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in BASE_KINDS),
                                                    _joined(base).alias("base_spans"), _joined(every).alias("spans"))


def run_find_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in all documents, with a digest of the spans that count by themselves."""
    found = find_secrets(read_table(spark, base_dir, "documents"))
    return found.withColumn("base_sha256", F.sha2("base_spans", 256)).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans")

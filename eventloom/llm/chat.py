"""Logged conversations as training text, each only in its longest form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.tables import read_table, stored

TURN = "<|im_start|>{role}\n{text}<|im_end|>\n"
_STATE = "struct<a:bigint,b:bigint>"


def _prefix_hashes(turns: Column) -> Column:
    """A 128-bit hash of the first k turns, for every k."""

    def add(seen: Column, turn: Column) -> Column:
        last = F.try_element_at(seen, F.lit(-1))
        new = F.struct(F.xxhash64(last["a"], turn["role"].isNull(), turn["role"], turn["text"]).alias("a"),
                       F.xxhash64(F.lit("second"), turn["text"], turn["role"], last["b"]).alias("b"))
        return F.concat(seen, F.array(new))

    return F.aggregate(turns, F.array().cast(f"array<{_STATE}>"), add)


def _rendered(turns: Column, template: str) -> Column:
    """Turns in order in the chat template; marks that the text itself holds are broken up."""
    before, rest = template.split("{role}")
    between, after = rest.split("{text}")
    plain = lambda x: F.replace(x, F.lit("<|"), F.lit("< |"))
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(before), plain(F.coalesce(t["role"], F.lit("unknown"))), F.lit(between), plain(t["text"]), F.lit(after))), "")


def format_conversations(conversations: DataFrame, template: str = TURN) -> DataFrame:
    """Keep the longest logged form of every conversation and render it.

    Chat logs often hold a conversation again after each answer, so a logged
    conversation may be the beginning of another one.  ``conversations`` needs
    ``conv_id``, ``turn``, ``role`` and ``text``, a row per turn.  A
    conversation whose turns (roles and texts, in order) all begin a longer one
    is left out; of equal ones the smallest ``conv_id`` stays.

    Returns ``conv_id``, ``n_turns`` and ``text``.  Turns with the same number
    are ordered by role and text, those without a number come last; a null text
    counts as empty, a null role is rendered as ``unknown``.  Rows without a
    ``conv_id`` belong to no conversation and are ignored.

    Only hashes of beginnings are compared, a row per different beginning, so
    an opening that very many conversations share costs one row.
    """
    turn = F.struct(F.col("turn").isNull().alias("last"), "turn", "role", F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    whole = stored(whole.withColumn("hashes", _prefix_hashes(F.col("turns"))), "conversations")

    full = whole.select("conv_id", F.size("turns").alias("n"), F.element_at("hashes", -1).alias("hash"))
    first = full.groupBy("n", "hash").agg(F.min("conv_id").alias("conv_id"))
    begun = whole.select(F.posexplode(F.slice("hashes", F.lit(1), F.size("hashes") - 1)).alias("n", "hash"))
    begun = begun.select((F.col("n") + 1).alias("n"), "hash").distinct()
    kept = first.join(begun, ["n", "hash"], "left_anti").select("conv_id")
    return whole.join(kept, "conv_id").select("conv_id", F.size("turns").cast("long").alias("n_turns"), _rendered(F.col("turns"), template).alias("text"))


def run_format_conversations(spark: SparkSession, base_dir: str) -> DataFrame:
    """All logged conversations in their longest form, rendered for training."""
    return format_conversations(read_table(spark, base_dir, "conversations"))

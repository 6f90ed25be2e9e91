"""Chat logs as training text, without snapshots of the same conversation.

Services log a conversation after every turn, so that short logs are prefixes
of longer ones. A hash rolls over the turns of each log; a log whose hash is
that of a proper prefix of another log is left out before rendering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Turns whose hashes are rolled up in one task at once.
BLOCK_TURNS = 1024
KEY = ["h1", "h2", "n"]


def _turns(turns: DataFrame) -> DataFrame:
    return turns.select(
        F.col("conv_id").cast("long"), F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("unknown")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).where("conv_id IS NOT NULL")


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The logs that no longer log starts with: conv_id, n_turns and n_copies
    (logs of exactly these turns, of which the smallest id stays).

    A turn is its number, role and text. Rows that repeat a turn count once;
    different rows of one number belong together. A null turn counts as -1, a
    null role as ``unknown``, a null text as empty; rows without conv_id are
    left out, as they belong to no log.

    Turns are hashed where they are, then rolled up in blocks of a log, so
    that a log of any length spreads over tasks.
    """
    rows = _turns(turns).select(
        "conv_id", "turn", F.floor(F.col("turn") / BLOCK_TURNS).alias("block"),
        F.xxhash64(F.lit(1), "turn", "role", "text").alias("a"), F.xxhash64("text", "role", "turn", F.lit(2)).alias("b")).distinct()
    rolled = [F.bit_xor("a").alias("h1"), F.bit_xor("b").alias("h2"), F.count("*").alias("n")]
    blocks = rows.groupBy("conv_id", "block").agg(*rolled)
    whole = blocks.groupBy("conv_id").agg(F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"), F.sum("n").alias("n"))

    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("conv_id", "block", *(F.coalesce(f(c).over(earlier), F.lit(0)).alias(f"{c}_0") for f, c in (
        (F.bit_xor, "h1"), (F.bit_xor, "h2"), (F.sum, "n"))))
    inside = Window.partitionBy("conv_id", "block").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    prefixes = (rows.select("conv_id", "block", *(F.coalesce(c.over(inside), F.lit(0)).alias(k) for c, k in (
                    (F.bit_xor("a"), "h1"), (F.bit_xor("b"), "h2"), (F.count("*"), "n"))))
                .join(before, ["conv_id", "block"])
                .select(F.col("h1").bitwiseXOR(F.col("h1_0")).alias("h1"), F.col("h2").bitwiseXOR(F.col("h2_0")).alias("h2"),
                        (F.col("n") + F.col("n_0")).alias("n")).where("n > 0").distinct())
    logs = whole.groupBy(*KEY).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    return logs.join(prefixes, KEY, "left_anti").select("conv_id", F.col("n").alias("n_turns"), "n_copies")


def render(turns: DataFrame, logs: DataFrame) -> DataFrame:
    """``logs`` (with conv_id) and their turns as one text each.

    Every turn is ``<|im_start|>role``, a new line, its text, ``<|im_end|>``
    and a new line. Such marks inside a role or text get a space after the
    ``<``, so that no text can open or close a turn.
    """
    plain = lambda c: F.regexp_replace(c, r"<(?=\|im_(?:start|end)\|>)", "< ")
    parts = _turns(turns).select("conv_id", F.struct("turn", plain("role").alias("role"), plain("text").alias("text")).alias("part"))
    text = F.transform(F.array_sort(F.collect_set("part")), lambda p: F.concat(
        F.lit("<|im_start|>"), p["role"], F.lit("\n"), p["text"], F.lit("<|im_end|>\n")))
    texts = parts.join(logs.select("conv_id"), "conv_id", "left_semi").groupBy("conv_id").agg(F.array_join(text, "").alias("text"))
    return logs.join(texts, "conv_id")

"""Quality rules as a ledger of failure bits.

Every rule is evaluated once for each document. The ledger keeps what was
measured and one bit for each rule that failed; a policy is a mask over those
bits, so that policies can change, and be compared, without reading texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The characters between words.
SPACE = " \t\n\x0b\f\r"

#: Rules by bit: the name and the condition on the ledger's measurements under
#: which a document fails. Bits are never given to another rule.
RULES = (
    ("few_words", "n_words < 10"),
    ("repeated_windows", "100 * n_repeat_words > 20 * n_words"),
    ("symbols", "100 * n_symbols > 10 * word_chars"),
    ("duplicate_lines", "100 * n_dup_lines > 30 * n_lines"),
    ("exclamations", "2 * n_exclamations > n_words"),
)


@dataclass(frozen=True)
class Policy:
    """A version of what documents must pass: the names of its rules."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        bits = {name: 1 << k for k, (name, _) in enumerate(RULES)}
        return sum(bits[name] for name in self.rules)


BASE = Policy("base", ("few_words", "repeated_windows"))
STANDARD = Policy("standard-1", tuple(name for name, _ in RULES))


def _covered(placed: str, width: int) -> Column:
    """Words in windows whose hash occurs more than once. The column holds the
    hash and place of each window, sorted: equal ones are neighbours there, and
    each adds the words up to the next one."""
    same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
    # the column is named each time: an expression would be worked out again for every window
    at = F.array_sort(F.filter(F.transform(placed, lambda x, k: F.when(
        same(x, F.get(placed, k - 1)) | same(x, F.get(placed, k + 1)), x["i"])), lambda i: i.isNotNull()))
    state = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(-width).alias("last"))
    return F.aggregate(at, state, lambda s, i: F.struct(
        (s["n"] + F.least(F.lit(width), i - s["last"])).alias("n"), i.alias("last")), lambda s: s["n"])


def ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with measurements and failures, a bit for each of ``RULES``.

    Measurements (long): n_words, word_chars (code points in words), n_symbols
    (characters of ``#*$%&|<>``), n_lines (lines with a word), n_dup_lines
    (those equal to an earlier one), n_repeat_words (words in five-word windows
    that occur more than once) and n_exclamations. A null text counts as
    empty; all its measurements are 0. Columns of the same names are replaced.
    """
    own = [c for c in docs.columns if c not in MEASURES and c != "failures"]
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACE))
    split = docs.select(
        *own, F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+")).alias("_words"),
        F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "").alias("_lines"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]++", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, "[^!]++", "")).cast("long").alias("n_exclamations"))
    hashed = split.select(
        *own, "n_symbols", "n_exclamations",
        F.size("_words").cast("long").alias("n_words"), F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"))
    windows = hashed.withColumn("_windows", F.when(F.col("n_words") >= 5, F.slice(
        F.transform("_hashes", lambda h, i: F.xxhash64(h, *(F.get("_hashes", i + k) for k in range(1, 5)))),
        F.lit(1), F.col("n_words").cast("int") - 4)))
    placed = windows.withColumn("_placed", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    measured = placed.withColumn("n_repeat_words", F.when(
        F.col("_placed").isNotNull(), _covered("_placed", 5)).otherwise(F.lit(0)).cast("long"))
    bits = [F.when(F.expr(condition), F.lit(1 << k)).otherwise(F.lit(0)) for k, (_, condition) in enumerate(RULES)]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.select(*own, *MEASURES, failures.cast("long").alias("failures"))


MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_exclamations")


def passes(policy: Policy) -> Column:
    """Whether a document of the ledger passes all rules of ``policy``."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) == 0


def passing(docs: DataFrame, policy: Policy, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass ``policy``, with their own columns only."""
    rows = docs.select(F.struct("*").alias("_row"), F.col(text_col).alias("text"))
    # Spark would otherwise work all measurements into the filter, again for each use.
    entries = ledger(rows).withColumn("_at", F.monotonically_increasing_id())
    return entries.where(passes(policy) & (F.col("_at") >= 0)).select("_row.*")


def ablation(entries: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of ``policy`` does: rule, failed (documents that fail it)
    and only (documents that would pass without it).

    The ledger is first counted by its failure bits, of which there are at
    most two to the number of rules.
    """
    counts = entries.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask)).alias("bits")).count()
    names = {name: 1 << k for k, (name, _) in enumerate(RULES)}
    rules = F.explode(F.array(*(F.struct(F.lit(n).alias("rule"), F.lit(names[n]).cast("long").alias("bit")) for n in policy.rules)))
    return (counts.select("bits", "count", rules.alias("r")).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only")))

"""Personal data in texts: exact patterns, and boosted trees for what they miss.

Four patterns find well-formed addresses and numbers. Two generators with high
recall propose further spans, written in looser ways. Boosted trees weigh the
format and context of each proposal, and a threshold, calibrated on rows that
training did not see, selects those to redact. All of it is SQL functions and
MLlib; the trees are applied as a column expression inside the scan.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Each starts only where the run before it ends, so that a long run is read once.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    # all of a run of digits with single separators, if it has 14 to 19 digits
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Looser writing: numbers in groups, and addresses with words for their signs.
PROPOSALS = {
    "number": r"(?<![\p{L}0-9+.,(-])\(?[0-9][0-9\x20()./-]{7,24}[0-9](?![\p{L}0-9])",
    "mail": r"(?:(?<![\p{L}0-9._%+-])|\G)[\p{L}0-9._%+-]{1,64}+\x20?[\[(](?:at|AT)[\])]\x20?[\p{L}0-9-]++"
            r"(?:\x20?(?:\.|[\[(](?:dot|DOT)[\])])\x20?[\p{L}0-9-]++)++",
}
#: A quick test of what a text must hold for a pattern to match at all.
TRIGGERS = {
    "email": lambda t: t.contains("@"), "phone": lambda t: t.contains("+"), "mail": lambda t: t.rlike(r"[\[(](?:at|AT)[\])]"),
    "ip": lambda t: t.rlike(r"[0-9]\.[0-9]++\."), "card": lambda t: t.rlike(r"(?:[0-9][\x20-]?+){14}"),
    "number": lambda t: t.rlike(r"(?:[0-9][\x20()./-]{0,3}+){9}"),
}
#: Words that often stand before personal data.
CONTEXT = r"(?i)\b(?:tel|phone|call|mobile|cell|fax|mail|e-mail|contact|card|visa|ip|host|address)\b[^\p{L}]*$"
FEATURES = ("digits", "chars", "groups", "longest", "separators", "plus", "brackets", "at", "luhn", "context", "years")
CONTEXT_CHARS = 24
SPAN = "struct<start:int,kind:int,stop:int>"


@dataclass(frozen=True)
class Model:
    """Trees as nested tuples (feature, limit, below, above) or a number, with
    their weights, and the least score that redacts for each of ``KINDS``."""

    trees: list = field(default_factory=list)
    weights: list[float] = field(default_factory=list)
    thresholds: tuple[float, ...] = (float("inf"),) * len(KINDS)

    @property
    def threshold(self) -> float:
        """The least score that redacts anything."""
        return min(self.thresholds)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(text: Column) -> Column:
    """Whether the digits pass the Luhn check."""
    value = F.transform(F.split(F.reverse(_digits(text)), ""), lambda d, i: F.when(
        i % 2 == 1, F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), F.coalesce(d.try_cast("int"), F.lit(0)) + 1)
    ).otherwise(F.coalesce(d.try_cast("int"), F.lit(0))))
    return F.aggregate(value, F.lit(0), lambda a, d: a + d) % 10 == 0


VALID = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: m.rlike(r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])){3}$"),
    "card": _luhn,
    "phone": lambda m: F.length(_digits(m)).between(10, 15),
}


def _valid(kind: str) -> Column:
    """The matches in the column ``kind`` that pass its check."""
    return F.filter(kind, lambda x: VALID[kind](x["match"]))


def _located(texts: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """``texts`` with an array for each pattern: start, stop and text of its
    matches in ``_text``, counted in code points."""
    text, own = F.col("_text"), texts.columns
    none = F.array().cast("array<string>")
    found = texts.select(*own, *(F.when(TRIGGERS[k](text), F.regexp_extract_all("_text", F.lit(p), F.lit(0))).otherwise(none).alias(f"_m_{k}")
                                 for k, p in patterns.items()))
    gaps = found.select("*", *(F.when(F.size(f"_m_{k}") > 0, F.transform(F.split("_text", p, -1), F.length)).alias(f"_g_{k}")
                               for k, p in patterns.items()))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,stop:int,match:string>>").alias("out"))

    def add(state: Column, x: Column) -> Column:
        begin = state["at"] + x["1"]
        end = begin + F.length(x["0"])
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(
            F.struct(begin.alias("start"), end.alias("stop"), x["0"].alias("match")))).alias("out"))

    def zipped(k: str) -> Column:
        return F.transform(f"_m_{k}", lambda m, i: F.struct(m.alias("0"), F.get(f"_g_{k}", i).alias("1")))

    return gaps.select(*own, *(F.when(F.size(f"_m_{k}") > 0, F.aggregate(zipped(k), start, add, lambda s: s["out"]))
                               .otherwise(F.array().cast("array<struct<start:int,stop:int,match:string>>")).alias(k) for k in patterns))


def _features(match: Column, before: Column) -> list[Column]:
    groups = F.regexp_extract_all(match, F.lit("[0-9]+"), F.lit(0))
    return [c.cast("double").alias(n) for n, c in zip(FEATURES, (
        F.length(_digits(match)), F.length(match), F.size(groups), F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)),
        F.length(F.regexp_replace(match, r"[^\x20./-]", "")), match.contains("+"), match.contains("("), match.rlike("@|(?i)[(\\[]at"),
        _luhn(match), before.rlike(CONTEXT),
        F.size(F.regexp_extract_all(match, F.lit("(?<![0-9])(?:19|20)[0-9]{2}(?![0-9])"), F.lit(0)))), strict=True)]


def _tree(lines: list[str]):
    """A tree from the indented text that MLlib prints."""
    line = lines.pop(0).strip()
    if line.startswith("Predict"):
        return float(line.split(":")[1])
    number, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    below = _tree(lines)
    lines.pop(0)
    return int(number), float(limit), below, _tree(lines)


def _value(tree, x: Column) -> Column:
    if isinstance(tree, float):
        return F.lit(tree)
    number, limit, below, above = tree
    return F.when(x[FEATURES[number]] <= limit, _value(below, x)).otherwise(_value(above, x))


def score(model: Model, x: Column) -> Column:
    """The margin of the trees for a struct of ``FEATURES``."""
    total = F.lit(0.0)
    for tree, weight in zip(model.trees, model.weights, strict=True):
        total = total + F.lit(weight) * _value(tree, x)
    return total


def _kind(x: Column) -> Column:
    """The place in ``KINDS`` of a proposal with the features ``x``."""
    return F.when(x["at"] > 0, 0).when((x["luhn"] > 0) & (x["digits"] >= 14), 2).otherwise(3)


def _lowest(counts: list[tuple[float, int, float]], precision: float) -> float:
    """The lowest threshold with at least ``precision``, from each score with
    its number of examples and of true ones. Where all are true, none speaks
    against the trees' own boundary, 0."""
    threshold, n, good = float("inf"), 0, 0.0
    for value, more, true in sorted(counts, reverse=True):
        n, good = n + more, good + true
        if good >= precision * n:
            threshold = value - 0.005
    return min(threshold, 0.0) if n and good == n else threshold


def train(docs: DataFrame, text_col: str = "text", precision: float = 0.99, fit_rows: int = 100_000) -> Model:
    """Fit the trees on what the exact patterns find in all documents. Equal
    examples count once, and of more than ``fit_rows`` for the trees, about so
    many are taken by hash; the thresholds rest on all that are held out.

    True spans, also in looser writing, are examples of personal data, except
    ip addresses, which are never proposed. The counterexamples are numbers of the same look that cannot be: parts of
    true spans, card numbers with a wrong last digit, and dates and years. Parts that still are
    a whole phone number or have the sign of an address are left out. A fifth of the
    examples, by hash, sets for each kind of proposal the lowest threshold with
    at least ``precision``. Without examples of either label nothing is proposed.
    """
    texts = docs.select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_text"))

    def kept(k: str) -> Column:
        return F.transform(_valid(k), lambda x: F.struct(F.lit(k).alias("kind"), x["start"].alias("start"), x["match"].alias("match")))

    spans = _located(texts, PATTERNS).select("_text", F.explode(F.concat(*map(kept, KINDS))).alias("s")).select("s.*", F.substring("_text", F.greatest(F.lit(1), F.col("s.start") - CONTEXT_CHARS + 1), F.least(
            F.lit(CONTEXT_CHARS), F.col("s.start"))).alias("before"))
    match, n = F.col("match"), F.length("match")
    example = lambda text, label: F.struct(text.alias("match"), F.lit(label).alias("label"))
    wrong = F.concat(F.substring(match, F.lit(1), n - 1), ((F.substring(match, -1, 1).try_cast("int") + 1) % 10).cast("string"))
    unfit = lambda text: text.contains("@") | ((F.col("kind") == "phone") & (F.length(_digits(text)) >= 10))
    national = F.regexp_replace(match, r"^\+[0-9]*\x20?", "")
    in_fours = lambda text: F.regexp_replace(_digits(text), "(.{4})(?=.)", "$1/")
    loose = (F.when(F.col("kind") == "phone", F.regexp_replace(national, "[()]", "")).when(F.col("kind") == "email", F.regexp_replace(F.regexp_replace(match, r"\.?[0-9]+", ""), "@", " (at) "))
             .otherwise(in_fours(match)))
    # a date of the years from 1960 to 2041 for each number, by its hash
    date = F.when(F.col("kind") != "email", F.date_add(F.lit("1960-01-01").cast("date"), F.pmod(F.hash("match"), F.lit(30_000))))
    year = lambda more: F.date_format(F.date_add(date, 365 * more), "yyyy")
    dates = [F.concat(F.date_format(date, form), F.lit(" "), F.date_format(date, "dd")) for form in ("yyyy-MM-dd", "dd/MM/yyyy")]
    dates += [F.concat_ws("-", date, year(1)), F.concat(year(0), F.lit("-"), year(5), F.lit(" "), year(9))]
    rows = spans.where("kind <> 'ip'").select("kind", "before", F.explode(F.array(
        example(match, 1.0), example(national, 1.0), example(loose, 1.0),
        example(F.when(F.col("kind") == "email", F.replace(match, F.lit("@"), F.lit(" [at] "))), 1.0), *(example(d, 0.0) for d in dates),
        example(F.substring(match, F.lit(1), (n / 2).cast("int")), 0.0), example(F.substring(match, (n / 3).cast("int"), n), 0.0),
        example(F.when(F.col("kind") == "card", wrong).otherwise(F.substring(match, F.lit(1), n - 3)), 0.0),
        example(F.when(F.col("kind") == "card", in_fours(wrong)), 0.0))).alias("e"))
    table = (VectorAssembler(inputCols=list(FEATURES), outputCol="features")
             .transform(rows.where(F.col("e.match").isNotNull() & ((F.col("e.label") == 1) | ~unfit(F.col("e.match")))).select(F.col("e.label").alias("label"), F.xxhash64("e.match").alias("hash"), *_features(F.col("e.match"), F.col("before"))).distinct())
             .select("label", "features", "hash", (F.pmod("hash", F.lit(5)) == 0).alias("held_out")).checkpoint())
    sizes = [r["count"] for r in table.where("NOT held_out").groupBy("label").count().collect()]
    if len(sizes) < 2:
        return Model()
    taken = F.pmod(F.xxhash64("hash"), F.lit(sum(sizes))) < fit_rows
    fitted = GBTClassifier(maxIter=8, maxDepth=4, seed=1).fit(table.where(~F.col("held_out") & taken))
    trees = [_tree([x for x in t.toDebugString.splitlines()[1:] if x.strip()]) for t in fitted.trees]
    x = F.struct(*(vector_to_array("features")[k].alias(n) for k, n in enumerate(FEATURES)))
    model = Model(trees, list(fitted.treeWeights))
    scores = table.where("held_out").select("label", x.alias("x")).select(
        "label", _kind(F.col("x")).alias("kind"), F.round(score(model, F.col("x")), 2).alias("score"))
    counts = scores.groupBy("kind", "score").agg(F.count("*").alias("n"), F.sum("label").alias("good")).collect()  # as many rows as leaves combine to
    return Model(trees, model.weights, tuple(
        _lowest([(r["score"], r["n"], r["good"]) for r in counts if r["kind"] == k], precision) for k in range(len(KINDS))))


def find_spans(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with base_spans and spans, arrays of (start, kind, stop) in
    order: code points, stop exclusive, kind as a place in ``KINDS``.

    Base spans are what the exact patterns find and their checks confirm. The
    others come from proposals that the model selects and that touch no base
    span: looser addresses as email, numbers that pass the Luhn check and have
    14 digits or more as card, the rest as phone. A null text counts as empty.
    Columns named base_spans or spans are replaced.
    """
    own = [c for c in docs.columns if c not in ("base_spans", "spans")]
    texts = docs.select(*own, F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_text"))
    located = _located(texts, PATTERNS | PROPOSALS)
    span = lambda x, kind: F.struct(x["start"].alias("start"), kind.cast("int").alias("kind"), x["stop"].alias("stop"))
    base = F.array_sort(F.concat(*(F.transform(_valid(k), lambda x: span(x, F.lit(KINDS.index(k)))) for k in KINDS)))
    proposed = F.transform(F.concat("number", "mail"), lambda x: F.struct(
        x["start"].alias("start"), x["stop"].alias("stop"), *_features(x["match"], F.substring(
            F.col("_text"), F.greatest(F.lit(1), x["start"] - CONTEXT_CHARS + 1), F.least(F.lit(CONTEXT_CHARS), x["start"])))))
    found = located.select(*own, base.alias("base_spans"), F.when(F.size("number") + F.size("mail") > 0, proposed).alias("_proposed"))
    if not model.trees:
        return found.select(*own, "base_spans", F.col("base_spans").alias("spans"))
    chosen = F.filter("_proposed", lambda x: (score(model, x) >= F.get(F.array(*map(F.lit, model.thresholds)), _kind(x))) & ~F.exists(
        "base_spans", lambda b: (b["start"] < x["stop"]) & (x["start"] < b["stop"])))
    added = F.when(F.col("_proposed").isNotNull(), F.transform(chosen, lambda x: span(x, _kind(x)))).otherwise(F.array().cast(f"array<{SPAN}>"))
    return found.select(*own, "base_spans", added.alias("_added")).select(
        *own, "base_spans", F.array_sort(F.concat("base_spans", "_added")).alias("spans"))


def listed(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` (with spans) with the spans of the text replaced by their kind
    in brackets, as ``[email]``. Where spans overlap, the first one counts up
    to its end. Null texts stay null."""
    names = F.array(*(F.lit(f"[{k}]") for k in KINDS))
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    text = F.col(text_col)

    def step(s: Column, x: Column) -> Column:
        fits = x["start"] >= s["at"]
        return F.struct(F.when(fits, x["stop"]).otherwise(F.greatest(s["at"], x["stop"])).alias("at"), F.when(fits, F.concat(
            s["out"], F.array(F.substring(text, s["at"] + 1, x["start"] - s["at"]), F.get(names, x["kind"])))).otherwise(s["out"]).alias("out"))

    done = F.aggregate("spans", state, step, lambda s: F.concat(F.array_join(s["out"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    return docs.withColumn(text_col, F.when(F.size("spans") > 0, done).otherwise(text))

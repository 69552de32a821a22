"""Finding personal data: e-mail and IP addresses, card and phone numbers.

Generators propose every span that looks like one of the four kinds, also in forms
that are unusual or meant to mislead a search: name (at) host, 10[.]0[.]0[.]1,
4111.1111.1111.1111, 0049 30 1234567. Spans in the usual form that meet a kind's
rule are always reported. An unusual one has to meet the rule as well, and boosted
trees judge it by its surroundings: 0049 30 1234567 is a phone number after "call", but
not after "part no.". The trees learn where usual spans meet or fail the rule, from
all documents; what a name says about a number is given to them beforehand. A kind's
threshold is the score that nearly all of its rule-abiding spans reach.
"""

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlog.runtime import materialize

KINDS = ("email", "ip", "card", "phone")

# Possessive forms of the rules: a match starts where a run of its characters does,
# or where the last match ended, so long runs take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Unusual forms of the same kinds.
UNUSUAL = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[\[(](?:at|AT)[\])] ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(](?:dot|DOT)[\])] ?)[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]{1,3}(?:[\[(]\.[\])][0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:(?:[._/\xA0]| - )[0-9]{4}){3}(?![0-9])",
    "phone": r"(?<![0-9A-Za-z.-])00[1-9][0-9]{0,2}[\x20().-][\x20().0-9-]{4,}[0-9]",
}
# What a text must hold, one of each list, for a span of a kind to be in it: a cheap
# test, as most texts hold none.
MARKS = {"email": ["@"], "ip": ["."], "card": [""], "phone": ["+"]}
UNUSUAL_MARKS = {"email": ["(at)", "[at]", "(AT)", "[AT]"], "ip": ["[.]", "(.)"], "card": [""], "phone": ["00"]}
# Digits a span needs to be worth judging when it fails its rule.
LEAST_DIGITS = {"email": 0, "ip": 4, "card": 12, "phone": 9}
# What surrounds a span. None of it depends on the span's digits, which the rule judges.
FEATURES = ("kind", "named", "before_word", "after_word", "label_before")
GROUP = 256
CONTEXT = 32

# Words right before a span that name it as personal data, or a number as something else.
_NUMBER = r"(?:[\s.:#-]*(?:no|nr|num|number|nummer|num[eé]ro|n[uú]mero|n°|nº))?[\s.:=#-]*$"
NAMED_PERSONAL = r"(?i)(?<!\p{L})(?:call|phone|tel|telephone|telefon|t[eé]l[eé]phone|tel[eé]fono|mobile|cell|handy|fax|card|karte|kreditkarte|carte|tarjeta|visa|mastercard|ip)" + _NUMBER
NAMED_OTHERWISE = (r"(?i)(?<!\p{L})(?:part|order|item|article|product|model|serial|invoice|ticket|tracking|reference|ref|version|build|sku|isbn|ean"
                   r"|teil|teile|bestell|bestellung|artikel|rechnung|rechnungs|serien|pi[eè]ce|commande|facture|pieza|pedido|art[ií]culo|factura)" + _NUMBER)
# Weight of what names say, against all spans of a kind, and the number of spans from
# which a kind has more than half of its full weight.
PRIOR, FEW = 0.1, 100


def spans_of(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches of a pattern as structs (start, end, found),
    counted in characters."""
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    both = F.zip_with(gaps, found, lambda g, m: F.struct(F.length(g).alias("gap"), m.alias("m"), (F.length(g) + F.coalesce(F.length(m), F.lit(0))).alias("n")))

    def placed(parts: Column) -> Column:
        total = lambda some: F.aggregate(some, F.lit(0), lambda a, x: a + x["n"])
        groups = F.transform(F.sequence(F.lit(0), F.floor(F.size(parts) / GROUP).cast("int")), lambda g: F.struct(total(F.slice(parts, g * GROUP + 1, GROUP)).alias("n")))

        def one(groups: Column) -> Column:
            starts = F.transform(groups, lambda _, g: total(F.slice(groups, F.lit(1), g)))
            return _bind(starts, lambda s: F.transform(parts, lambda p, i: F.struct(
                (F.get(s, F.floor(i / GROUP).cast("int")) + total(F.slice(parts, F.floor(i / GROUP).cast("int") * GROUP + 1, i % GROUP)) + p["gap"]).alias("start"), p["m"].alias("found"))))
        return _bind(groups, one)

    made = F.filter(_bind(both, placed), lambda s: s["found"].isNotNull())
    return F.transform(made, lambda s: F.struct(s["start"].alias("start"), (s["start"] + F.length(s["found"])).alias("end"), s["found"].alias("found")))


def _bind(value: Column, use) -> Column:
    """`use(value)` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def meets_rule(found: Column, kind: str) -> Column:
    """Whether a match is one: IP parts of 255 at most, 12 to 19 card digits with a
    right check digit, 9 to 15 phone digits."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))).between(0, 3) & (F.coalesce(p.try_cast("decimal(38,0)"), F.lit(0)) <= 255))
    if kind == "phone":
        return F.length(digits).between(9, 15)
    value = lambda d, i: d.cast("int") * (1 + i % 2)
    total = F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda a, v: a + F.when(v > 9, v - 9).otherwise(v))
    return F.when(F.length(digits).between(12, 19), total % 10 == 0).otherwise(False)


def candidates(text: Column, forms: tuple[bool, ...] = (True, False)) -> Column:
    """Spans of all kinds in usual (True) and unusual forms: start, rank and end for
    ordering, kind, digits (their number), checks (meeting the rule), valid (that in the
    usual form), features."""
    def of(rank: int, kind: str, usual: bool) -> Column:
        def described(s: Column) -> Column:
            left = F.substring(text, F.greatest(s["start"] - CONTEXT + 1, F.lit(1)), F.least(s["start"], F.lit(CONTEXT)))
            right = F.substring(text, s["end"] + 1, F.lit(2))
            checks = meets_rule(s["found"] if usual else F.regexp_replace(s["found"], r"[\[\]()]|^00", ""), kind)
            named = F.lit(0) if kind == "email" else F.when(left.rlike(NAMED_PERSONAL), 1).when(left.rlike(NAMED_OTHERWISE), -1).otherwise(0)
            features = [F.lit(rank), named, left.rlike(r"[\p{L}0-9._-]$"), right.rlike(r"^[.-]?[\p{L}0-9]"), left.rlike(r"[:=#]\s*$")]
            return F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"),
                            F.length(F.regexp_replace(s["found"], "[^0-9]", "")).alias("digits"), checks.alias("checks"),
                            (checks & F.lit(usual)).alias("valid"), F.array(*[f.cast("double") for f in features]).alias("features"))
        pattern, marks = (PATTERNS[kind], MARKS[kind]) if usual else (UNUSUAL[kind], UNUSUAL_MARKS[kind])
        seen = functools.reduce(operator.or_, [F.contains(text, F.lit(m)) for m in marks])
        worth = lambda s: s["valid"] | (s["digits"] >= LEAST_DIGITS[kind])
        if kind != "email":
            seen = seen & text.rlike("[0-9]" if usual else "[0-9]{4}[^0-9A-Za-z]" if kind == "card" else pattern)
        return F.when(seen, F.filter(F.transform(spans_of(text, pattern), described), worth)).otherwise(F.array())
    return F.concat(*[of(rank, kind, usual) for usual in forms for rank, kind in enumerate(KINDS)])


def fit(found: DataFrame) -> tuple[list, list[float]]:
    """Boosted trees and a threshold for each kind, from rows of one usual candidate each.

    The trees tell the surroundings of spans that meet their rule from those of spans
    that fail it. Spans with equal surroundings are counted, so all of them take part
    however many there are, and every common kind weighs the same. A kind without any
    rule-abiding span has the threshold that spans reach that are not named otherwise.
    """
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.functions import array_to_vector

    counted = materialize(found.groupBy(F.col("c.valid").cast("double").alias("label"), F.col("c.features").alias("f")).agg(F.count("*").alias("n")), "surroundings")
    totals = {int(r["rank"]): r["n"] for r in counted.groupBy(F.col("f")[0].alias("rank")).agg(F.sum("n").alias("n")).collect()}
    total = F.array(*[F.lit(float(FEW + totals.get(k, 0))) for k in range(len(KINDS))])
    before = [F.struct(F.lit(float(named >= 0)).alias("label"), F.array(*[F.lit(float(x)) for x in (k, named, 0, 0, after_label)]).alias("f"), F.lit(PRIOR).alias("w"))
              for k in range(len(KINDS)) for named in (-1, 0, 1) for after_label in (0, 1)]
    rows = (counted.select("label", "f", (F.col("n") / total[F.col("f")[0].cast("int")]).alias("w"))
            .union(found.sparkSession.range(1).select(F.inline(F.array(*before)))))
    model = GBTClassifier(featuresCol="v", labelCol="label", weightCol="w", maxIter=8, maxDepth=5, seed=1).fit(rows.withColumn("v", array_to_vector("f")).select("v", "label", "w"))
    trees = [(w, _tree(t._java_obj.rootNode() if hasattr(t, "_java_obj") else t.rootNode())) for w, t in zip(model.treeWeights, model.trees)]
    lowest = lambda some: {r["rank"]: r["low"] for r in some.collect()}
    rank, reached = F.col("f")[0].cast("int").alias("rank"), score(trees, F.col("f"))
    fallback = lowest(found.sparkSession.range(1).select(F.inline(F.array(*before))).where("label = 1").groupBy(rank).agg(F.min(reached).alias("low")))
    low = lowest(counted.where("label = 1").groupBy(rank).agg(F.percentile(reached, 0.02, F.col("n")).alias("low")))
    return trees, [low.get(k, fallback[k]) for k in range(len(KINDS))]


def _tree(node):
    """A fitted tree as nested tuples (feature, threshold, left, right) or a leaf's value."""
    if node.subtreeDepth() == 0:
        return node.prediction()
    return node.split().featureIndex(), node.split().threshold(), _tree(node.leftChild()), _tree(node.rightChild())


def score(trees: list, features: Column) -> Column:
    """The trees' weighted sum as an expression."""
    def value(tree) -> Column:
        if not isinstance(tree, tuple):
            return F.lit(float(tree))
        feature, threshold, left, right = tree
        return F.when(features[feature] <= threshold, value(left)).otherwise(value(right))
    return functools.reduce(operator.add, [F.lit(w) * value(t) for w, t in trees], F.lit(0.0))


def find(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with the columns base and spans, arrays of (start, rank, end, kind) in
    that order: spans that meet a rule, and these with the ones the trees add.

    An added span never overlaps one that meets a rule. A null text is an empty one,
    with no spans.
    """
    held = docs.drop("base", "spans").withColumn("_found", candidates(F.coalesce(F.col(text), F.lit(""))))
    trees, thresholds = fit(docs.select(F.explode(candidates(F.coalesce(F.col(text), F.lit("")), (True,))).alias("c")))
    slim = lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))
    base = F.filter("_found", lambda s: s["valid"])
    least = F.array(*[F.lit(t) for t in thresholds])
    added = F.filter("_found", lambda s: ~s["valid"] & s["checks"] & (score(trees, s["features"]) >= least[s["rank"]])
                     & ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return (held.withColumn("base", F.array_sort(F.transform(base, slim)))
            .withColumn("spans", F.array_sort(F.concat("base", F.transform(added, slim)))).drop("_found"))


def redact(found: DataFrame, text: str = "text") -> DataFrame:
    """The result of `find` with every span of the text replaced by its kind in
    brackets. Overlapping spans are replaced together, named by the first."""
    step = lambda a, s: F.when(s["start"] >= a["at"], F.struct(
        F.concat(a["out"], F.array(F.substring(F.col(text), a["at"] + 1, s["start"] - a["at"]), F.concat(F.lit("["), s["kind"], F.lit("]")))).alias("out"), s["end"].alias("at"))
    ).otherwise(F.struct(a["out"].alias("out"), F.greatest(a["at"], s["end"]).alias("at")))
    done = F.aggregate("spans", F.struct(F.array().cast("array<string>").alias("out"), F.lit(0).alias("at")), step,
                       lambda a: F.concat(F.array_join(a["out"], ""), F.substring(F.col(text), a["at"] + 1, F.length(F.col(text)))))
    return found.withColumn(text, F.when(F.size("spans") > 0, done).otherwise(F.col(text)))


def joined(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

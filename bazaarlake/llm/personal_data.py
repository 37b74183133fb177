"""Personal data in texts: exact patterns, and look-alikes that a model accepts.

Four kinds have an exact pattern: email addresses, IPv4 addresses, payment
cards and phone numbers with a country code. Looser generators propose further
spans, which may overlap. Gradient-boosted trees judge these by format and
surroundings. The trees learn from the corpus itself: exact matches are rewritten
in their places to forms that the patterns miss, such as a phone number without
country code or an address with "[at]", and to harmless forms like dates. The
former are examples, the latter and other proposed spans are counterexamples.
Thresholds per kind are set on examples kept from training, so that accepted
spans are right with a given precision.

The trained trees become SQL expressions, so that a text is searched, judged and
redacted within its own row, without Python and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlake.llm.quality import bind
from bazaarlake.llm.tables import Shelf

KINDS = ["email", "ip", "card", "phone"]
SPANS = "array<struct<kind:int,start:int,end:int>>"
PROPOSED_SPANS = "array<struct<kind:int,start:int,end:int,f:array<double>>>"

# Possessive quantifiers and look-behinds keep the search linear in the text's length.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?+[0-9]){15,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Looser formats: anything around an @ or a spelled-out one, and numbers with or without spaces.
GENERATORS = {
    "mail": r"(?<![^\s<>()\[\]\"',;:])[^\s@<>()\[\]\"',;:]++(?:@|\s?+[\[(]at[\])]\s?+)[\p{L}\p{N}_-]++(?:\.[\p{L}\p{N}_-]++)*+",
    "number": r"(?<![0-9A-Za-z])[+(]?+[0-9][0-9 ().-]{5,38}[0-9](?![0-9A-Za-z])",
    "tight number": r"(?<![0-9A-Za-z])[0-9][0-9().-]{5,38}[0-9](?![0-9A-Za-z])",
}
CONTEXT = r"(?i)(mail|phone|tel|call|fax|mobile|card|visa|account|host|server|address|contact|\bip)\b"


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as an array of (start, end, value), in characters."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def placed(values: Column) -> Column:
        steps = F.zip_with(values, F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values)), lambda value, gap: F.struct(F.length(gap).alias("gap"), F.length(value).alias("size")))
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
        step = lambda done, x: F.struct((done["at"] + x["gap"] + x["size"]).alias("at"), F.concat(done["starts"], F.array(done["at"] + x["gap"])).alias("starts"))
        starts = F.aggregate(steps, start, step)["starts"]
        return F.zip_with(starts, values, lambda a, v: F.struct(a.alias("start"), (a + F.length(v)).alias("end"), v.alias("value")))

    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return bind(found, lambda values: F.when(F.size(values) > 0, placed(values)).otherwise(none))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


VALID: dict[str, Callable[[Column], Column]] = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: F.forall(F.split(v, r"\."), lambda part: F.coalesce(part.try_cast("bigint") <= 255, F.lit(False))),
    "card": lambda v: F.length(digits(v)).between(16, 19) & F.call_function("luhn_check", digits(v)),
    "phone": lambda v: F.length(digits(v)).between(8, 15),
}


def exact_spans(text: Column) -> Column:
    """Spans of the exact patterns, by kind and start: an array of (kind, start, end)."""
    def of(kind: str) -> Column:
        valid = F.filter(matches(text, PATTERNS[kind]), lambda m: VALID[kind](m["value"]))
        return F.transform(valid, lambda m: F.struct(F.lit(KINDS.index(kind)).alias("kind"), m["start"].alias("start"), m["end"].alias("end"))).cast(SPANS)

    none = F.array().cast(SPANS)
    mail = F.when(text.contains("@"), of("email")).otherwise(none)
    return F.concat(mail, F.when(text.rlike(r"[0-9]{2}|[0-9][ .-][0-9]|\+[0-9]"), F.concat(of("ip"), of("card"), of("phone"))).otherwise(none))


FEATURES: dict[str, Callable[[Column, Column, Column], Column]] = {
    "size": lambda v, before, after: F.length(v),
    "digits": lambda v, before, after: F.length(digits(v)),
    "groups": lambda v, before, after: F.size(F.split(v, "[^0-9]+")),
    "dots": lambda v, before, after: F.length(v) - F.length(F.replace(v, F.lit("."), F.lit(""))),
    "plus": lambda v, before, after: v.startswith("+").cast("int"),
    "brackets": lambda v, before, after: v.contains("(").cast("int"),
    "luhn": lambda v, before, after: F.call_function("luhn_check", digits(v)).cast("int"),
    "at": lambda v, before, after: v.contains("@").cast("int"),
    "dot_after_at": lambda v, before, after: v.rlike(r"(@|[\[(]at[\])]).*[a-z]\.[a-z]").cast("int"),
    "large_part": lambda v, before, after: v.rlike(r"(^|\.)([3-9][0-9]{2}|[0-9]{4,})").cast("int"),
    "word_before": lambda v, before, after: before.rlike(CONTEXT).cast("int"),
    "joined": lambda v, before, after: (before.rlike(r"[=\"'/:#]\s?$") | after.rlike(r"^[\"'/:=%]")).cast("int"),
}


def proposed_spans(text: Column) -> Column:
    """Spans of the loose generators: an array of (kind, start, end, f), f being the features."""
    def of(name: str) -> Column:
        def described(m: Column) -> Column:
            value = m["value"]
            kind = F.lit(0) if name == "mail" else F.when(value.rlike(r"^[0-9]+(\.[0-9]+){3}$"), 1).when(F.length(digits(value)) >= 13, 2).otherwise(3)
            before, after = F.substring(text, F.greatest(m["start"] - 23, F.lit(1)), F.least(m["start"], F.lit(24))), F.substring(text, m["end"] + 1, F.lit(2))
            features = F.array(*(F.coalesce(f(value, before, after), F.lit(0)).cast("double") for f in FEATURES.values()))
            return F.struct(kind.alias("kind"), m["start"].alias("start"), m["end"].alias("end"), features.alias("f"))

        return F.transform(matches(text, GENERATORS[name]), described).cast(PROPOSED_SPANS)

    none = F.array().cast(PROPOSED_SPANS)
    mail = F.when(text.contains("@") | text.rlike(r"[\[(]at[\])]"), of("mail")).otherwise(none)
    return F.concat(mail, F.when(text.rlike("[0-9][0-9 ().-]{5}"), F.concat(of("number"), of("tight number"))).otherwise(none))


def rewritten(kind: Column, value: Column) -> Column:
    """Other forms of an exact email or phone match: an array of (value, right), right if still personal data."""
    form = lambda v, right: F.struct(v.alias("value"), F.lit(right).alias("right"))
    mails = [form(F.replace(value, F.lit("@"), F.lit(at)), True) for at in (" [at] ", "[at]", " (at) ", "(at)")]
    mails.append(form(F.regexp_replace(value, "@([A-Za-z0-9-]+).*", " [at] $1"), False))
    local, d = F.regexp_replace(value, r"^\+[0-9]{1,3}[ .-]+", ""), digits(value)
    phones = [form(local, True), *(form(F.trim(F.regexp_replace(local, "[ ().-]+", " ")) if x == " " else F.regexp_replace(F.regexp_replace(local, "^[(]", ""), "[ ().-]+", x), True) for x in " -.")]
    part = lambda *sizes: [F.substring(d, 1 + sum(sizes[:i]), n) for i, n in enumerate(sizes)]
    phones += [form(x, False) for x in (d, F.concat_ws("-", *part(4, 2, 2)), F.concat_ws(".", *part(2, 2, 4)), F.concat_ws(" - ", *part(4, 4)), F.concat_ws(" ", *part(2, 3, 3)), F.concat_ws(".", *part(4, 4)))]
    return F.when(kind == KINDS.index("email"), F.array(*mails)).when((kind == KINDS.index("phone")) & ~local.startswith("+"), F.array(*phones))


@dataclass
class SpanModel:
    """Trees as nested (feature, threshold, left, right) or leaf values, with weights; a threshold per kind."""

    trees: list = field(default_factory=list)
    weights: list[float] = field(default_factory=list)
    thresholds: dict[int, float] = field(default_factory=dict)

    def margin(self, kind: Column, features: Column) -> Column:
        values = [kind.cast("double"), *(F.get(features, F.lit(i)) for i in range(len(FEATURES)))]

        def score(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, threshold, left, right = node
            return F.when(values[feature] <= threshold, score(left)).otherwise(score(right))

        return reduce(lambda a, b: a + b, (w * score(t) for w, t in zip(self.weights, self.trees)), F.lit(0.0))

    def accepts(self, span: Column) -> Column:
        """Whether the trees put a proposed span above its kind's threshold."""
        if not self.thresholds:
            return F.lit(False)
        edge = reduce(lambda rest, x: rest.when(span["kind"] == x[0], F.lit(x[1])), self.thresholds.items(), F.when(F.lit(False), F.lit(0.0)))
        return F.coalesce(self.margin(span["kind"], span["f"]) >= edge, F.lit(False))


def train(spark: SparkSession, docs: DataFrame, precision: float = 0.98) -> SpanModel:
    """Learn from all different texts that hold a digit or an @.

    Only spans with their features and a few letters around them leave a text's row.
    Equal ones are counted, so that the trees read each once, with its weight. The
    model accepts nothing if the texts lack examples or counterexamples.
    """
    shelf = Shelf(spark, "personal-data")
    text = F.col("text")
    overlap = lambda s, start, end: (s["start"] < end) & (start < s["end"])
    value = lambda s: F.substring(text, s["start"] + 1, s["end"] - s["start"]).alias("value")

    def parts(exact: Column) -> Column:
        """Proposed spans beside the exact ones, and exact emails and phone numbers in their surroundings."""
        free = F.filter(proposed_spans(text), lambda s: ~F.exists(exact, lambda e: overlap(e, s["start"], s["end"])))
        before, after = lambda s: F.substring(text, F.greatest(s["start"] - 60, F.lit(0)) + 1, F.least(s["start"], F.lit(60))), lambda s: F.substring(text, s["end"] + 1, F.lit(60))
        matched = F.transform(F.filter(exact, lambda s: s["kind"].isin(0, 3)), lambda s: F.struct(s["kind"].alias("kind"), value(s), before(s).alias("before"), after(s).alias("after")))
        return F.struct(F.transform(free, lambda s: F.struct(s.alias("s"), value(s))).alias("free"), matched.alias("matched"))

    found = docs.where(text.rlike("[0-9@]")).select(F.xxhash64("text").alias("at"), bind(exact_spans(text), parts).alias("found"))
    found = shelf.put(found.select("at", "found.free", "found.matched").dropDuplicates(["at"]))
    free = found.select("at", F.inline("free")).select("at", "s", "value", F.lit(False).alias("right"), F.lit(False).alias("made"))

    # The exact matches are rewritten in their places, and the spans proposed there are examples or counterexamples.
    forms = found.select("at", F.inline("matched")).select("at", "kind", "before", "after", F.explode(rewritten(F.col("kind"), F.col("value"))).alias("form"))
    forms = forms.select("at", "kind", "form.right", F.length("before").alias("start"), F.length(F.concat("before", "form.value")).alias("end"), F.concat("before", "form.value", "after").alias("text"))
    made = forms.select("*", F.explode(proposed_spans(text)).alias("s")).where(overlap(F.col("s"), F.col("start"), F.col("end")))
    whole = (F.col("s.start") == F.col("start")) & (F.col("s.end") == F.col("end")) & (F.col("s.kind") == F.col("kind"))
    made = made.select("at", "s", value(F.col("s")), (F.col("right") & whole).alias("right"), F.lit(True).alias("made"))

    # Spans of the corpus that look like the examples may be personal data themselves: they are no counterexamples.
    mail = F.concat(F.col("value").rlike(r"[\[(]at[\])]").cast("string"), F.get("s.f", F.lit(list(FEATURES).index("dot_after_at"))).cast("string"))
    shape = F.when(F.col("s.kind") == 0, mail).otherwise(F.regexp_replace("value", "[0-9]", "9"))
    spans = free.unionByName(made).select((F.pmod("at", F.lit(10)) < 7).alias("fitted"), "made", "right", "s.kind", "s.f", shape.alias("shape"))
    spans = shelf.put(spans.groupBy(*spans.columns).count())
    examples = spans.where("right").select("shape").distinct()
    spans = spans.where("made").unionByName(spans.where("not made").join(examples, "shape", "left_anti"))

    names = ["kind", *FEATURES]
    values = [F.col("kind").cast("double").alias("kind"), *(F.get("f", F.lit(i)).alias(x) for i, x in enumerate(FEATURES))]
    rows = spans.select("fitted", F.col("right").cast("double").alias("label"), *values, "count")
    rows = shelf.put(rows.groupBy("fitted", "label", *names).agg(F.sum("count").cast("double").alias("weight")).sortWithinPartitions("label", *names))
    labels, weight = rows.where("fitted").agg(F.count_distinct("label"), F.sum("weight")).first()
    if labels < 2:
        return SpanModel()
    table = VectorAssembler(inputCols=names, outputCol="features").transform(rows.where("fitted"))
    least = min(5 / weight, 0.49)  # each leaf stands for five spans
    fitted = GBTClassifier(maxIter=8, maxDepth=4, seed=1, weightCol="weight", minWeightFractionPerNode=least).fit(table)

    def tree(node):
        if node.subtreeDepth() == 0:
            return float(node.prediction())
        return node.split().featureIndex(), float(node.split().threshold()), tree(node.leftChild()), tree(node.rightChild())

    model = SpanModel([tree(t._java_obj.rootNode()) for t in fitted.trees], [float(w) for w in fitted.treeWeights])
    margin = F.round(model.margin(F.col("kind"), F.array(*FEATURES)), 2)
    right_wrong = rows.where("not fitted").groupBy("kind", margin.alias("margin")).agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("all")).collect()
    for kind in range(len(KINDS)):
        good, total = 0.0, 1.0  # one imagined mistake, for small numbers
        for row in sorted((r for r in right_wrong if r["kind"] == kind), key=lambda r: -r["margin"]):
            good, total = good + row["right"], total + row["all"]
            if good >= precision * total:
                model.thresholds[kind] = row["margin"] - 0.005
    return model


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with two more columns, exact and spans: arrays of (kind, start, end).

    ``exact`` has the matches of the exact patterns, ``spans`` also what the model
    accepts and no exact match overlaps. Kinds are places in KINDS; ends are
    exclusive; both arrays are ordered by kind, then start. A null text has none.
    """
    text = F.coalesce("text", F.lit(""))
    plain = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))

    def with_accepted(exact: Column) -> Column:
        free = lambda s: ~F.exists(exact, lambda e: (e["start"] < s["end"]) & (s["start"] < e["end"]))
        accepted = F.transform(F.filter(proposed_spans(text), lambda s: model.accepts(s) & free(s)), plain).cast(SPANS)
        return F.struct(exact.alias("exact"), F.sort_array(F.array_distinct(F.concat(exact, accepted))).alias("spans"))

    found = docs.withColumn("_found", bind(exact_spans(text), with_accepted))
    return found.select(*docs.columns, "_found.exact", "_found.spans")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in square brackets; overlapping spans become one."""
    names = F.array(*(F.lit(f"[{x.upper()}]") for x in KINDS))
    by_start = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, s: Column) -> Column:
        parts = F.concat(done["parts"], F.array(F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.get(names, s["kind"])))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(s["start"] >= done["at"], parts).otherwise(done["parts"]).alias("parts"))

    end = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(by_start, start, step, end)).otherwise(text)


def span_list(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    names = F.array(*(F.lit(x) for x in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: counts and digest of the exact matches, and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, train(spark, docs))
    of_kind = lambda i: F.size(F.filter("exact", lambda s: s["kind"] == i)).cast("long")
    return found.select("doc_id", *(of_kind(i).alias(f"n_{x}") for i, x in enumerate(KINDS)), F.sha2(span_list(F.col("exact")), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))

"""Personal data in text: exact rules, and a boosted model for what they miss.

Plain patterns find e-mail and network addresses, payment cards and
phone numbers.  Wider generators then propose further spans, such as a
card number that stands beside another number.  Boosted trees judge the
proposals by their format and surroundings, and thresholds calibrated on
held-out proposals decide which are added.  All steps are Spark SQL
expressions and MLlib models.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.sources.storage import materialize

KINDS = ("email", "ip", "card", "phone")
#: Possessive quantifiers keep matching linear; a match begins where a run of its characters does, or at the last match's end.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What may be personal data of each kind.
PROPOSALS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]++(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9.])",
    "card": r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])",
    "phone": r"(?<![0-9+])(?:\+|00)[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?(?:[ .-]?[0-9]{2,4}){2,3}(?![0-9])",
}
MIN_PRECISION = 0.98
FEATURES = ["kind", "size", "digits", "marks", "groups", "checksum", "before", "after", "digits_near", "symbols_near"]


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether the last digit of a string of digits is its Luhn check digit."""
    each = F.transform(F.split(F.reverse(number), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int") + 1)))
    return F.aggregate(each, F.lit(0), lambda s, d: s + F.coalesce(d, F.lit(0))) % 10 == 0


def valid(kind: str, text: Column) -> Column:
    """Whether a match of the kind's pattern is personal data by the plain rules."""
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return F.forall(F.split(text, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))) <= F.lit(3)) & F.forall(
            F.split(text, r"\."), lambda p: F.right(F.concat(F.lit("000"), p), F.lit(3)).cast("int") <= 255)
    n = F.length(digits(text))
    return n.between(13, 19) & passes_luhn(digits(text)) if kind == "card" else n.between(9, 15)


def matches(text: Column, kind: str, pattern: str) -> Column:
    """All matches as (kind, start, end, text) in characters, end exclusive."""
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    lengths = F.transform(F.arrays_zip(gaps.alias("gap"), found.alias("hit")), lambda x: F.struct(
        F.char_length(x["gap"]).alias("gap"), x["hit"].alias("hit")))
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,text:string>>")
    state = F.struct(F.lit(0).alias("at"), empty.alias("out"))

    def step(s: Column, x: Column) -> Column:
        start = s["at"] + x["gap"]
        end = start + F.coalesce(F.char_length(x["hit"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), x["hit"].alias("text"))
        return F.struct(end.alias("at"), F.when(x["hit"].isNull(), s["out"]).otherwise(F.concat(s["out"], F.array(span))).alias("out"))

    possible = text.contains("@") | text.contains("at") if kind == "email" else text.rlike("[0-9]")
    return F.when(possible & (F.size(found) > 0), F.aggregate(lengths, state, step)["out"]).otherwise(empty)


def valid_matches(text: Column, kind: str) -> Column:
    return F.filter(matches(text, kind, PATTERNS[kind]), lambda m: valid(kind, m["text"]))


def plain_spans(text: Column) -> Column:
    """Spans found by the plain rules, by kind and then start."""
    return F.concat(*[valid_matches(text, k) for k in KINDS])


def proposals(found: DataFrame) -> DataFrame:
    """One row per proposed span, with its features.

    ``found`` has doc_id, text and ``plain``.  ``known`` tells whether the
    plain rules hold for the span by itself; ``free`` whether it touches
    none of the plain spans.
    """
    rows = found.select("doc_id", "text", "plain", F.explode(F.concat(*[matches(F.col("text"), k, PROPOSALS[k]) for k in KINDS])).alias("m"))
    text, kind = F.col("m.text"), F.col("m.kind")
    near = F.concat(F.substring(F.col("text"), F.greatest(F.col("m.start") - 19, F.lit(1)), F.least(F.col("m.start"), F.lit(20))),
                    F.substring(F.col("text"), F.col("m.end") + 1, F.lit(20)))
    code = lambda at: F.when(at.rlike("^[A-Za-z]$"), 1.0).when(at.rlike("^[0-9]$"), 2.0).when(at.rlike(r"^\s$"), 3.0).when(at == "", 0.0).otherwise(4.0)
    rule = F.lit(False)
    for k in KINDS:
        rule = F.when(kind == k, text.rlike(f"^(?:{PATTERNS[k]})$") & valid(k, text)).otherwise(rule)
    n = F.length(digits(text)).cast("double")
    return rows.select(
        "doc_id", "m", rule.alias("known"), (~F.exists("plain", lambda p: (p["start"] < F.col("m.end")) & (p["end"] > F.col("m.start")))).alias("free"),
        F.array_position(F.array(*map(F.lit, KINDS)), kind).cast("double").alias("kind"), F.length(text).cast("double").alias("size"), n.alias("digits"),
        F.regexp_count(text, F.lit("[^A-Za-z0-9]")).cast("double").alias("marks"), F.regexp_count(text, F.lit("[0-9]+")).cast("double").alias("groups"),
        passes_luhn(digits(text)).cast("double").alias("checksum"),
        code(F.when(F.col("m.start") == 0, "").otherwise(F.substring(F.col("text"), F.col("m.start"), F.lit(1)))).alias("before"),
        code(F.substring(F.col("text"), F.col("m.end") + 1, F.lit(1))).alias("after"),
        F.regexp_count(near, F.lit("[0-9]")).cast("double").alias("digits_near"), F.regexp_count(near, F.lit(r"[^\p{L}0-9\s]")).cast("double").alias("symbols_near"))


def fit_judge(rows: DataFrame) -> tuple[GBTClassificationModel | None, float]:
    """The boosted trees and the lowest score that keeps MIN_PRECISION on held-out proposals.

    All proposals take part; a hash holds a quarter of them out.  Proposals
    with equal features are one row with their number as weight.  None
    without examples of both classes.
    """
    held = F.pmod(F.xxhash64("doc_id", "m"), F.lit(4)) == 0
    groups = rows.groupBy(*FEATURES, F.col("known").cast("double").alias("label"), held.alias("_held")).agg(F.count("*").cast("double").alias("n"))
    ready = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(materialize(groups, rows.sparkSession, "proposal_counts"))
    if ready.where("not _held").select("label").distinct().count() < 2:
        return None, 1.0
    model = GBTClassifier(maxIter=10, maxDepth=4, seed=7, weightCol="n").fit(ready.where("not _held"))
    score = F.round(vector_to_array("probability")[1], 2)
    by = model.transform(ready.where("_held")).groupBy(score.alias("score")).agg(
        F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n")).orderBy(F.desc("score")).collect()
    threshold, right, n = 1.0, 0.0, 0.0
    for row in by:  # at most 101 rows
        right, n = right + row.right, n + row.n
        if right >= MIN_PRECISION * n:
            threshold = row.score
    return model, max(threshold, 0.5)


SPAN = "array<struct<kind:string,start:int,end:int,text:string>>"


def find_private_data(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, plain, added): spans by the plain rules and those the model adds.

    Spans have kind, start, end (characters, end exclusive) and text.
    Added spans touch no plain one, nor each other: the longer one stays,
    then the earlier.  Null texts are empty.  doc_id must be unique for
    the added spans to land in the right text.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", text.alias("text"), F.when(text.rlike("[@0-9]"), plain_spans(text)).otherwise(F.array().cast(SPAN)).alias("plain"))
    plain = materialize(found.select("doc_id", "plain", F.when(text.rlike("[0-9]|@|[(\\[]at[)\\]]"), text).alias("text")), spark, "plain_spans")
    rows = materialize(proposals(plain.where("text is not null")), spark, "proposals")
    model, threshold = fit_judge(rows)
    if model is None:
        return plain.select("doc_id", "plain", F.array().cast(SPAN).alias("added"))
    scored = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows.where("free")))
    chosen = scored.where(vector_to_array("probability")[1] >= threshold).groupBy("doc_id").agg(F.collect_set("m").alias("m"))
    size = lambda s: s["end"] - s["start"]
    beaten = lambda a: F.exists("m", lambda b: (a["start"] < b["end"]) & (b["start"] < a["end"]) & (
        (size(b) > size(a)) | (size(b) == size(a)) & ((b["start"] < a["start"]) | (b["start"] == a["start"]) & (b["kind"] < a["kind"]))))
    added = chosen.select("doc_id", F.filter("m", lambda a: ~beaten(a)).alias("added"))
    return plain.drop("text").join(added, "doc_id", "left").withColumn("added", F.coalesce("added", F.array().cast(SPAN)))


def of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def in_order(spans: Column) -> Column:
    """Spans sorted by kind as listed in KINDS, then start."""
    return F.concat(*[F.array_sort(of_kind(spans, k)) for k in KINDS])


def as_text(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

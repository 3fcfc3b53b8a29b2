"""Finding personal data in texts by weak supervision, in Spark's own functions throughout.

Patterns with a check (octets, card checksum, digit counts) find the certain cases. What only resembles them, such as a
telephone number without its country code or an address with a spelled-out "at", is a candidate. Labelers vote on every
candidate: the pattern with its check, a gazetteer of words that announce such data or numbers of another kind, the
characters around it, and the variety of its digits. Expectation-maximisation estimates from the agreement between them
how reliable each labeler is, and so how likely each candidate is personal data. With those probabilities as labels, a naive
Bayes classifier learns from the form of the spans, and decides on the candidates.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.tables import row_key, settle

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_DIGITS = "regexp_replace(found, '[^0-9]', '')"
# Every second digit from the right counts double, less nine if above nine; the sum ends in zero.
_LUHN = f"""aggregate(transform(split(reverse({_DIGITS}), ''), (d, i) -> if(i % 2 = 0, int(d), int(d) * 2 - if(int(d) > 4, 9, 0))),
  0, (total, d) -> total + d) % 10 = 0"""


class Kind(NamedTuple):
    """``pattern`` finds candidates, ``must`` is a text without which there are none, ``check`` tells the certain ones, and
    ``words`` announce them. Repeats are possessive where giving characters back could never lead to a match."""

    name: str
    pattern: str
    must: str
    check: str
    words: str


KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", "true", "e-?mail|contact|write|kontakt|correo|courriel"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", ".", rf"found rlike '^{_OCTET}(?:[.]{_OCTET}){{3}}$'", r"\bip\b|host|server|address"),
    Kind("card", r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++", "", f"if(length({_DIGITS}) between 13 and 19, {_LUHN}, false)", "card|visa|karte|tarjeta|carte"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", f"length({_DIGITS}) between 9 and 15", "phone|call|fax|mobile|tel|telefon"),
]
# Forms that are never certain.
LOOSE = [
    Kind("email", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]++)++", "at", "false", KINDS[0].words),
    Kind("phone", r"(?<![0-9+.-])(?:\([0-9]{2,5}\)\x20?|[0-9]{2,5}[\x20/.-])[0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9])", "", "false", KINDS[3].words),
]
OTHER_NUMBERS = r"isbn|order|invoice|version|page|vol|part|\bno\b|\bid\b|\bref\b"
LABELERS = ["by_form", "by_words", "by_edges", "by_digits"]
EM_STEPS = 25
# A candidate counts as personal data from this probability on.
ACCEPTED = 0.9


def _runs(kind: Kind, certain: bool) -> Column:
    """A text's matches in order: the characters between each and the one before, and what stands next to it."""
    pattern = F.lit(kind.pattern)
    between = F.transform(F.split("text", kind.pattern), lambda p: F.struct(F.length(p).alias("gap"), F.right(p, F.lit(30)).alias("before"), F.left(p, F.lit(1)).alias("first")))
    found = F.arrays_zip(between.alias("between"), F.regexp_extract_all("text", pattern, F.lit(0)).alias("found"))
    present = F.col("text").contains(kind.must) if kind.must else F.col("text").rlike("[0-9]")
    return F.struct(F.lit(kind.name).alias("kind"), F.lit(certain).alias("strict"), F.when(present, found).alias("runs"))


def candidate_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row``, ``kind``, ``start``, ``end``, ``found`` and what stands ``before`` and ``after`` each candidate.

    ``strict`` tells candidates of a form with a check, ``certain`` those that pass it.
    """
    texts = docs.select(row_key(id_col, text_col).alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kinds = F.array(*[_runs(k, True) for k in KINDS], *[_runs(k, False) for k in LOOSE])
    runs = texts.select("row", F.explode(kinds).alias("k")).select("row", "k.kind", "k.strict", F.posexplode("k.runs").alias("i", "run"))
    runs = runs.select("row", "kind", "strict", "i", "run.between.gap", "run.between.before", "run.between.first", "run.found")
    in_text = Window.partitionBy("row", "kind", "strict").orderBy("i")
    start = F.sum("gap").over(in_text) + F.coalesce(F.sum(F.length("found")).over(in_text.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    check = F.lit(False)
    for kind in KINDS:
        check = F.when(F.col("strict") & (F.col("kind") == kind.name), F.expr(kind.check)).otherwise(check)
    return (
        runs.withColumn("start", start)
        .withColumn("after", F.lead("first").over(in_text))
        # Numbers too short for their kind are no candidates.
        .where(f"found is not null and (kind != 'card' or length({_DIGITS}) >= 13)")
        .select("row", "kind", "strict", "start", (F.col("start") + F.length("found")).alias("end"), "found", check.alias("certain"), "before", "after")
    )


def _votes(spans: DataFrame) -> DataFrame:
    """``spans`` with a vote of each labeler: 1 for personal data, -1 against it, 0 for no opinion."""
    before, digits = F.lower("before"), F.regexp_replace("found", "[^0-9]", "")
    announced = F.lit(False)
    for kind in KINDS:
        announced = F.when(F.col("kind") == kind.name, before.rlike(kind.words)).otherwise(announced)
    joined = F.col("before").rlike(r"[\p{L}\p{N}@/_-]$") | F.coalesce("after", F.lit("")).rlike(r"^[\p{L}\p{N}@/_-]")
    variety = F.size(F.array_distinct(F.split(digits, "")))
    return (
        spans.withColumn("by_form", F.when(F.col("certain"), 1).when(F.col("strict"), -1).otherwise(0))
        .withColumn("by_words", F.when(announced, 1).when(before.rlike(OTHER_NUMBERS), -1).otherwise(0))
        .withColumn("by_edges", F.when(joined, -1).otherwise(1))
        .withColumn("by_digits", F.when(F.col("kind") == "email", 0).when(variety < 4, -1).otherwise(1))
    )


def labeler_weights(votes: DataFrame) -> DataFrame:
    """One row: ``prior`` and ``weights``, the log-odds of personal data and of each labeler being right.

    All candidates enter as counts of the few combinations of votes that exist. Each step takes the probabilities that
    the weights give, and from those the share of votes in which each labeler was right.
    """
    table = votes.groupBy(*LABELERS).count().agg(F.collect_list(F.struct(F.array(*LABELERS).alias("v"), F.col("count").cast("double").alias("n"))).alias("seen"))
    odds = "s.prior + aggregate(zip_with(r.v, s.weights, (v, w) -> v * w), 0D, (a, b) -> a + b)"
    logit = "ln({0} / (1 - {0}))"
    labelled = f"transform(seen, r -> struct(r.v as v, r.n as n, 1 / (1 + exp(-({odds}))) as p))"
    total = "aggregate({0}, 0D, (a, r) -> a + {1})"
    prior = f"least(0.99D, greatest(0.01D, {total.format('l', 'r.n * r.p')} / greatest(1D, {total.format('l', 'r.n')})))"
    right = total.format("l", "if(r.v[j] = 1, r.n * r.p, if(r.v[j] = -1, r.n * (1 - r.p), 0D))")
    # One vote right and one wrong are added, and no labeler is taken to be wrong more often than right.
    share = f"least(0.99D, greatest(0.5D, ({right} + 1) / ({total.format('l', 'r.n * abs(r.v[j])')} + 2)))"
    step = f"""transform(array({labelled}), l -> struct({logit.format(prior)} as prior,
        transform(sequence(0, {len(LABELERS) - 1}), j -> {logit.format(share)}) as weights))[0]"""
    start = f"struct(0D as prior, array_repeat({logit.format('0.8D')}, {len(LABELERS)}) as weights)"
    return table.select(F.expr(f"aggregate(sequence(1, {EM_STEPS}), {start}, (s, step) -> {step})").alias("model")).select("model.*")


def _features(spans: DataFrame) -> Column:
    """What the classifier sees of a span: a few values of a fixed number each."""
    digits = F.least(F.length(F.regexp_replace("found", "[^0-9]", "")), F.lit(20))
    marks = F.array_join(F.array_sort(F.array_distinct(F.regexp_extract_all("found", F.lit(r"[\x20().@+\[-]"), F.lit(0)))), "")
    last = F.when(F.col("before").rlike(r"[\p{L}\p{N}]$"), "letter").when(F.col("before").rlike(r"\s$"), "space").otherwise("mark")
    return F.array(F.concat_ws("|", F.lit("digits"), "kind", digits), F.concat_ws("|", F.lit("marks"), "kind", marks), F.concat_ws("|", F.lit("last"), last))


def likely_spans(spans: DataFrame) -> DataFrame:
    """``spans`` with ``probability`` of being personal data by their form (see the module's text)."""
    votes = _votes(spans)
    model = labeler_weights(votes).first()
    odds = F.lit(model["prior"])
    for labeler, weight in zip(LABELERS, model["weights"]):
        odds = odds + F.col(labeler) * F.lit(weight)
    labelled = votes.withColumn("features", _features(votes)).withColumn("p", 1 / (1 + F.exp(-odds)))
    yes, no = F.sum("p") + 1, F.sum(1 - F.col("p")) + 1
    learned = {r["feature"]: r["odds"] for r in labelled.select(F.explode("features").alias("feature"), "p").groupBy("feature").agg(F.log(yes / no).alias("odds")).collect()}
    prior = model["prior"]
    if not learned:
        return labelled.withColumn("probability", F.lit(0.0))
    known = F.create_map(*(F.lit(x) for feature, value in learned.items() for x in (feature, value - prior)))
    total = F.aggregate("features", F.lit(float(prior)), lambda a, f: a + F.coalesce(F.element_at(known, f), F.lit(0.0)))
    return labelled.withColumn("probability", 1 / (1 + F.exp(-total)))


def private_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row`` and ``spans`` of every document with personal data: ``kind``, ``start``, ``end`` and ``certain``.

    Ends are exclusive and places count characters. Candidates are added where the classifier accepts them and no certain
    span overlaps them. Null texts have none; rows that repeat an id and a text have one row here.
    """
    spans = settle(candidate_spans(docs, id_col, text_col).distinct())
    judged = likely_spans(spans).where(F.col("certain") | (F.col("probability") >= ACCEPTED))
    order = {kind.name: i for i, kind in enumerate(KINDS)}
    rank = F.element_at(F.create_map(*(F.lit(x) for item in order.items() for x in item)), F.col("kind"))
    # Running ends of the certain spans, from either side, show whether one overlaps a candidate.
    earlier = Window.partitionBy("row").orderBy("start", F.desc("certain")).rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("row").orderBy("start", F.desc("certain")).rowsBetween(1, Window.unboundedFollowing)
    ends = F.coalesce(F.max(F.when(F.col("certain"), F.col("end"))).over(earlier), F.lit(0))
    starts = F.min(F.when(F.col("certain"), F.col("start"))).over(later)
    kept = judged.withColumn("free", (F.col("start") >= ends) & F.coalesce(F.col("end") <= starts, F.lit(True))).where("certain or free")
    found = kept.groupBy("row").agg(F.array_sort(F.collect_set(F.struct(rank.alias("rank"), "start", "end", "kind", "certain"))).alias("spans"))
    return found


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def private_data(docs: DataFrame) -> DataFrame:
    """How much certain personal data of each kind every document holds, a digest of it, and all that was found."""
    found = settle(private_spans(docs))
    rows = docs.select("doc_id", row_key().alias("row")).join(found, "row", "left")
    certain = F.filter("spans", lambda s: s.certain)
    counts = [F.expr(f"size(filter(spans, s -> s.certain and s.kind = '{kind.name}'))") for kind in KINDS]
    return rows.select(
        "doc_id",
        *[F.greatest(c, F.lit(0)).cast("long").alias(f"n_{k.name}") for c, k in zip(counts, KINDS)],
        F.sha2(F.coalesce(_joined(certain), F.lit("")), 256).alias("base_sha256"),
        F.coalesce(_joined(F.col("spans")), F.lit("")).alias("spans"),
    )

"""Find personal data by weak supervision, with built-in Spark functions only.

Patterns propose spans of text.  Labelers then vote on each: does it keep its
kind's format, does a list of known prefixes or endings hold it, do the words
before it announce it, do they speak against it.  Expectation-maximisation
estimates how reliable each labeler is and how likely each voting pattern means
personal data.  From that a logistic classifier is trained, which decides on
the spans that the strict formats alone don't settle.  Only counts of
voting patterns, of which there are at most a few hundred, reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import product
from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcorr.llm.common import documents, free_name

KINDS = ("email", "ip", "card", "phone")

# Strict formats.  They accept what the plain forms in the comments accept, but never go back
# over characters already read, so that long runs of letters or digits cost no more than others.
FORMATS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?=[0-9])(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+
    # Only runs of 12 digits or more, as no shorter one passes: plain numbers are never collected.
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,}+",
    # \+[0-9][\x20().0-9-]+[0-9]
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Looser forms that the strict ones miss: spelled-out addresses and numbers without a plus sign.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[\[(](?:at|AT)[\])]\x20?[A-Za-z0-9-]++"
             r"(?:\x20?(?:\.|[\[(](?:dot|DOT)[\])])\x20?[A-Za-z0-9-]++)++",
    "phone": r"(?=[0-9(])(?<![0-9A-Za-z+.-])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[\x20./-][0-9]{2,9}){1,4}"
             r"(?![.-]?[0-9A-Za-z])",
}
# What a text must hold for an address to be worth a search, which is slow in long words.
ADDRESS_SIGNS = {True: "@", False: r"[\[(](?:at|AT)[\])]"}
# What commonly ends or begins values of a kind.
KNOWN = {
    "email": r"(?i)(?:\.|dot[\])]\x20?)(?:com|org|net|edu|gov|io|info|de|fr|es|uk|it|nl|eu)$",
    "ip": r"^(?!0)[0-9]+\.",
    "card": r"^(?:3[47]|4|5[1-5]|2[2-7]|6)",
    "phone": r"^(?:\+[1-9]|\(?0|\([0-9]{2,5}\)|[2-9][0-9]{2}[\x20.-][2-9][0-9]{2}[\x20.-][0-9]{4}$)",
}
CUES = (r"(?i)(?:e-?mail|contact|phone|tel|call|mobile|fax|reach|card|visa|ip|address|write|kontakt|telefon|anruf|"
        r"llam|correo|courriel|appel|number|nummer|n[uú]mero)[^\n]{0,20}$")
COUNTER_CUES = r"(?i)(?:version|isbn|issn|order|invoice|page|section|chapter|serial|total|sum)[^\n]{0,8}$"
# Days and IP addresses look like phone numbers, but are none.
NO_PHONE = r"^(?:[0-9]+(?:\.[0-9]+){3}|[0-9]{1,2}([./\x20-])[0-9]{1,2}\1(?:[0-9]{2}|[12][0-9]{3})|[12][0-9]{3}([./-])[0-9]{1,2}\2[0-9]{1,2})$"
BEFORE = 40   # characters before a span that count as its context
# The votes of each labeler: 1 for personal data, -1 against it, 0 to abstain.
LABELERS = {"strict": (0, 1), "known": (-1, 1), "announced": (0, 1), "opposed": (-1, 0)}
# What is assumed of the labelers weighs as much as this share of all candidates, so one that hardly ever
# votes keeps its assumed reliability instead of losing it to chance.
PRIOR = 0.2
SPANS = "array<struct<start:int,no:int,end:int,kind:string,value:string,strict:boolean,before:string>>"
BLOCK = 256   # elements that are gathered at once, see _scan


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _blocks(items: Column) -> Column:
    """``items`` cut into arrays of ``BLOCK`` elements."""
    count = F.ceil(F.size(items) / BLOCK).cast("int")
    return F.when(count > 0, F.transform(F.sequence(F.lit(0), F.greatest(count - 1, F.lit(0))),
                                         lambda k: F.slice(items, k * BLOCK + 1, F.lit(BLOCK)))).otherwise(F.array())


def _scan(items: Column, start: Column, step: Callable[[Column, Column], tuple[Column, Column]], out: str) -> Column:
    """What ``step(state, item)`` gives for each item beside the next state, as an array of type ``out``.

    Appending to an array copies it.  Results are gathered in blocks, so a text with very many spans costs little more
    per span than others.
    """
    def one(done: Column, item: Column) -> Column:
        state, result = step(done["state"], item)
        return _with(F.struct(state.alias("state"), result.alias("result")), lambda r: F.struct(
            r["state"].alias("state"), F.concat(done["out"], F.array(r["result"])).alias("out")))

    def block(done: Column, some: Column) -> Column:
        inner = F.aggregate(some, F.struct(done["state"].alias("state"), F.array().cast(out).alias("out")), one)
        return _with(inner, lambda r: F.struct(r["state"].alias("state"),
                                               F.concat(done["out"], F.array(r["out"])).alias("out")))

    return F.aggregate(_with(items, _blocks), F.struct(start.alias("state"), F.array().cast(f"array<{out}>").alias("out")),
                       block, lambda done: F.flatten(done["out"]))


def _matches(text: Column, pattern: str, kind: str, strict: bool) -> Column:
    """All matches of ``pattern`` with their places and the characters before them, as an array of structs."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = _with(found, lambda values: F.zip_with(
        F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values)), values,
        lambda gap, value: F.struct(gap.alias("gap"), value.alias("value"))))

    def step(state: Column, pair: Column) -> tuple[Column, Column]:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        before = F.right(F.concat(state["tail"], pair["gap"]), F.lit(BEFORE))
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("no"), end.alias("end"),
                        F.lit(kind).alias("kind"), pair["value"].alias("value"), F.lit(strict).alias("strict"),
                        before.alias("before"))
        tail = F.right(F.concat(before, pair["value"]), F.lit(BEFORE))
        return F.struct(end.alias("at"), tail.alias("tail")), span

    worth = text.rlike(ADDRESS_SIGNS[strict]) & text.rlike(pattern) if kind == "email" else text.rlike(pattern)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("tail"))
    return F.when(worth, _scan(pairs, start, step, SPANS)).otherwise(F.array().cast(SPANS))


def _valid(kind: str, value: Column) -> Column:
    """The checks that a strict match must pass."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike(
            "^(?:|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def with_candidates(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add the spans that patterns propose in column ``text`` as array ``name``; strict ones passed their checks."""
    body = F.coalesce(F.col(text), F.lit(""))

    def strict(kind: str) -> Column:
        return F.filter(_matches(body, FORMATS[kind], kind, True), lambda s: _valid(kind, s["value"]))

    def loose(kind: str) -> Column:
        return F.filter(_matches(body, LOOSE[kind], kind, False),
                        lambda s: F.length(s["value"]).between(9, 200) & ~s["value"].rlike(NO_PHONE))

    return docs.withColumn(name, F.concat(*map(strict, FORMATS), *map(loose, LOOSE)))


def _votes(span: Column) -> list[Column]:
    """What each labeler says of a span."""
    known = F.lit(False)
    for kind, pattern in KNOWN.items():
        known = known | ((span["kind"] == kind) & span["value"].rlike(pattern))
    return [span["strict"].cast("int"), F.when(known, 1).otherwise(-1), span["before"].rlike(CUES).cast("int"),
            -span["before"].rlike(COUNTER_CUES).cast("int")]


def estimate(counts: dict[tuple[int, ...], float], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that each combination of votes means personal data, by expectation-maximisation.

    Labelers are taken to err independently.  Each is assumed to be right four times out of five when it votes, which
    weighs as much as ``PRIOR`` says.  Without votes, a candidate is as likely personal data as not.
    """
    prior = 1 + PRIOR * sum(counts.values())
    right = [0.8] * len(LABELERS)
    sure = {}
    for _ in range(rounds):
        for votes in counts:
            odds = sum(vote * log(p / (1 - p)) for vote, p in zip(votes, right))
            sure[votes] = 1 / (1 + exp(-odds))
        for k in range(len(right)):
            cast = sum(n for votes, n in counts.items() if votes[k])
            hits = sum(n * (sure[votes] if votes[k] > 0 else 1 - sure[votes]) for votes, n in counts.items() if votes[k])
            right[k] = min(0.99, (hits + 0.8 * prior) / (cast + prior))
    return sure


def train(counts: dict[tuple[int, ...], float], steps: int = 500) -> list[float]:
    """Coefficients (bias first) of a logistic classifier fitted to the estimated probabilities."""
    weights = [0.0] * (len(LABELERS) + 1)
    if not counts:
        return weights
    # Every combination takes part, so that votes which are rare here get their weight too.
    combinations = list(product(*LABELERS.values()))
    rare = PRIOR * sum(counts.values()) / len(combinations)
    counts = {votes: counts.get(votes, 0) + rare for votes in combinations}
    sure, total = estimate(counts), sum(counts.values())
    for _ in range(steps):
        slope = [0.001 * w for w in weights]
        for votes, n in counts.items():
            x = (1, *votes)
            error = 1 / (1 + exp(-sum(w * v for w, v in zip(weights, x)))) - sure[votes]
            slope = [s + n / total * error * v for s, v in zip(slope, x)]
        weights = [w - s for w, s in zip(weights, slope)]
    return weights


def learn(docs: DataFrame) -> list[float]:
    """Train the span classifier on all candidates in ``docs(text)``."""
    # An outer explode adds no filter of its own, which would search the text again.
    spans = with_candidates(docs.select("text"), "text", "spans") \
        .select(F.explode_outer("spans").alias("span")).where("span is not null")
    votes = spans.select(*[v.alias(n) for n, v in zip(LABELERS, _votes(F.col("span")))])
    return train({tuple(r[:-1]): r[-1] for r in votes.groupBy(*LABELERS).count().collect()})


def with_private_spans(docs: DataFrame, weights: list[float], name: str) -> DataFrame:
    """Add array ``name`` with the personal data in ``text``, sorted by start, then kind.

    Strict matches always count.  Looser ones count if the classifier says so and no strict match overlaps.
    """
    far = 1 << 30

    def free(spans: Column) -> Column:
        """Strict spans, and others that the classifier takes and no strict one overlaps; ``spans`` are sorted."""
        def after(end: Column, span: Column) -> tuple[Column, Column]:
            return (F.when(span["strict"], F.greatest(end, span["end"])).otherwise(end),
                    F.struct(span.alias("span"), (span["strict"] | (span["start"] >= end)).alias("free")))

        def ahead(begin: Column, item: Column) -> tuple[Column, Column]:
            strict = item["span"]["strict"]
            return (F.when(strict, item["span"]["start"]).otherwise(begin),
                    F.struct(item["span"].alias("span"), (item["free"] & (strict | (item["span"]["end"] <= begin))).alias("free")))

        kind = f"array<struct<span:{SPANS[6:-1]},free:boolean>>"
        marked = _scan(F.reverse(_scan(spans, F.lit(0), after, kind)), F.lit(far), ahead, kind)
        return F.reverse(F.transform(F.filter(marked, lambda item: item["free"]), lambda item: item["span"]))

    def accept(span: Column) -> Column:
        score = F.lit(weights[0])
        for weight, vote in zip(weights[1:], _votes(span)):
            score = score + weight * vote
        return span["strict"] | (score > 0)

    def chosen(spans: Column) -> Column:
        return free(F.array_sort(F.filter(spans, accept)))

    docs = with_candidates(docs, "text", name)
    return docs.withColumn(name, F.when(F.size(name) > 0, chosen(F.col(name))).otherwise(F.col(name)))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind in angle brackets; no row is dropped.

    NULL texts stay NULL.  Of overlapping spans the first one names the kind.
    """
    spans = free_name(docs, "spans")
    found = with_private_spans(docs, learn(docs), spans)
    text = F.col("text")

    def step(at: Column, span: Column) -> tuple[Column, Column]:
        label = F.when(span["start"] >= at, F.concat(F.lit("<"), span["kind"], F.lit(">"))).otherwise("")
        return F.greatest(at, span["end"]), F.struct(at.alias("at"), F.greatest(at, span["start"]).alias("to"), label.alias("label"))

    def masked(cuts: Column) -> Column:
        """The text before each span of a block and the label in its place; the block's text is cut out once."""
        first = F.get(cuts, F.lit(0))["at"]
        own = F.substring(text, first + 1, F.element_at(cuts, -1)["to"] - first)
        return _with(F.struct(first.alias("first"), own.alias("own")), lambda b: F.array_join(F.transform(cuts, lambda c: F.concat(
            F.substring(b["own"], c["at"] - b["first"] + 1, c["to"] - c["at"]), c["label"])), ""))

    cuts = _scan(F.col(spans), F.lit(0), step, "array<struct<at:int,to:int,label:string>>")
    end = F.array_max(F.transform(spans, lambda s: s["end"]))
    clean = F.concat(F.array_join(F.transform(_with(cuts, _blocks), masked), ""), F.substring(text, end + 1, F.length(text)))
    return found.withColumn("text", F.when(F.size(spans) > 0, clean).otherwise(text)).select(*docs.columns)


def private_spans(docs: DataFrame) -> DataFrame:
    """Personal data in each row of ``docs(doc_id, text)``, with counts and places per document.

    ``base_sha256`` is the digest of the strict matches alone.  NULL counts as empty text, which
    holds none; repeated rows are all returned.
    """
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    strict = F.filter("found", lambda s: s["strict"])
    number = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == F.lit(kind))).cast("long")
    # The explodes of one element keep Spark from copying the search into each expression that uses it.
    return with_private_spans(docs.select("doc_id", "text"), learn(docs), "found") \
        .select("doc_id", F.explode_outer(F.array("found")).alias("found")) \
        .select("doc_id", F.explode_outer(F.array(F.struct("found", strict.alias("base")))).alias("s")) \
        .select("doc_id", "s.*") \
        .select("doc_id", *[number(k).alias(f"n_{k}") for k in KINDS],
                F.sha2(listed("base"), 256).alias("base_sha256"), listed("found").alias("spans"))


def document_private_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents."""
    return private_spans(documents(spark, root))

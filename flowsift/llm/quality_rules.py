"""Judges text quality with rules whose reliability is estimated instead of assumed.

Each rule looks at one measure of a text and votes for it, against it, strongly against it, or
abstains. Nobody says which rules to trust: expectation-maximisation finds how often good and
bad texts get each vote, over all documents, from the counts of the distinct vote patterns. A
text is kept by its posterior probability of being good, so one vote against it does not reject
it, however many texts share that trait. A measure far beyond its limit is stronger evidence and
can. Everything here is built from Spark's own functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.llm.tables import read_documents, written

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Further measures that only rules use.
_EXTRA = ("n_lines", "n_shouted", "n_stops", "n_distinct_words")

#: What a rule can say of a text: it is good, it is past the limit, it is far beyond.
VOTES = (1, 0, -1)
#: How often a rule gives each vote to good texts, to texts that are bad in its way and to other
#: bad ones. The estimates start there, and these weigh only as much as PRIOR_ROWS rows.
_GOOD, _OWN, _OTHER = (0.95, 0.0495, 0.0005), (0.1, 0.3, 0.6), (0.8, 0.12, 0.08)
PRIOR_ROWS = 1

_SPACE = "[ \\t-\\r]+"


def _per_word(column: str) -> Column:
    return F.col(column) / F.greatest(F.col("n_words"), F.lit(1))


def _votes() -> dict[str, Column]:
    """One of VOTES by rule, or null to abstain."""
    def rule(value: Column, good: Column, bad: Column, far: Column) -> Column:
        return F.when(value.isNotNull() & good, 1).when(value.isNotNull() & far, -1).when(value.isNotNull() & bad, 0)

    length, symbols, shouted, stops = map(_per_word, ("word_chars", "n_symbols", "n_shouted", "n_stops"))
    repeated, distinct = map(_per_word, ("n_repeat_words", "n_distinct_words"))
    copied = F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))
    return {
        "word_length": rule(length, length.between(3, 10), ~length.between(2, 14), ~length.between(1.5, 20)),
        "symbols": rule(symbols, symbols < 0.03, symbols > 0.1, symbols > 0.3),
        "shouting": rule(shouted, shouted < 0.05, shouted > 0.3, shouted > 0.6),
        "sentences": rule(stops, stops.between(0.01, 0.4), stops > 0.8, stops > 1.5),
        "repeated_words": rule(repeated, repeated < 0.15, repeated > 0.3, repeated > 0.5),
        "repeated_lines": rule(copied, copied < 0.1, copied > 0.3, copied > 0.6),
        "vocabulary": rule(distinct, (distinct > 0.3) | (F.col("n_distinct_words") > 200), distinct < 0.15, distinct < 0.05),
    }


def measure(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Adds the measures of every whole text; a null text has no words. Input columns named
    like the added ones are replaced."""
    added = {*MEASURES, *_EXTRA}
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in added]
    row = F.struct(*kept).alias("row")
    text = F.coalesce(F.col(text_column), F.lit("")).alias("text")
    split = docs.select(row, text).select("row", "text", F.array_remove(F.split("text", _SPACE), "").alias("words"),
                                          F.filter(F.split("text", "\n"), lambda x: x.rlike("[^ \\t-\\r]")).alias("lines"))
    triple = lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))
    triples = F.when(F.size("words") >= 3, F.transform(F.sequence(F.lit(0), F.size("words") - 3), triple))
    hashed = split.withColumn("triples", triples)
    # Only texts with a repeated triple need to know where: equal triples meet by sorting.
    placed = F.when(F.size(F.array_distinct("triples")) < F.size("triples"),
                    F.sort_array(F.transform("triples", lambda x, i: F.struct(x.alias("hash"), i.alias("at")))))
    placed = hashed.withColumn("placed", placed)
    again = F.filter("placed", lambda x, i: (x["hash"] == F.get("placed", i + 1)["hash"])
                     | ((i > 0) & (x["hash"] == F.get("placed", F.greatest(i - 1, F.lit(0)))["hash"])))
    found = placed.withColumn("places", F.sort_array(F.transform(again, lambda x: x["at"])))
    covered = F.aggregate("places", F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
                          lambda a, at: F.struct((a["n"] + F.least(F.lit(3), at - a["last"])).alias("n"), at.alias("last")), lambda a: a["n"])
    symbols = F.col("text")
    for mark in "#*$%&|<>":
        symbols = F.replace(symbols, F.lit(mark), F.lit(""))
    measures = {
        "n_words": F.size("words"), "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.octet_length("text") - F.octet_length(symbols),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")), "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_lines": F.size("lines"), "n_shouted": F.regexp_count("text", F.lit("\\p{Lu}{3,}")),
        "n_stops": F.regexp_count("text", F.lit("[.!?]")), "n_distinct_words": F.size(F.array_distinct("words")),
    }
    return found.select("row", *[c.cast("long").alias(n) for n, c in measures.items()]).select("row.*", *measures)


#: Shares of good texts and of each kind of bad ones, and by rule and kind, how often it gives
#: each of VOTES when it votes.
Model = tuple[list[float], dict[str, list[tuple[float, ...]]]]


def _with_posteriors(cast: DataFrame, model: Model) -> DataFrame:
    """Adds ``kinds``, the probability of each kind, good first, to rows that hold votes."""
    shares, rates = model
    weights = []
    for kind, share in enumerate(shares):
        evidence = F.lit(math.log(share))
        for name, by_kind in rates.items():
            good, past, far = map(math.log, by_kind[kind])
            evidence += F.when(F.col(name) == 1, good).when(F.col(name) == 0, past).when(F.col(name) == -1, far).otherwise(0.0)
        weights.append(F.exp(evidence))
    weighed = cast.withColumn("kinds", F.array(*weights)).withColumn("total", F.aggregate("kinds", F.lit(0.0), lambda a, x: a + x))
    return weighed.withColumn("kinds", F.transform("kinds", lambda x: x / F.col("total"))).drop("total")


def estimate(measured: DataFrame, rounds: int = 6) -> Model:
    """Fits the kinds by expectation-maximisation over all rows. There is one kind of bad text
    for each rule to start from, because a text can be bad in one way only. The rows reduce to
    at most four to the power of the number of rules vote patterns."""
    votes = _votes()
    patterns = written(measured.groupBy(*[v.alias(n) for n, v in votes.items()]).agg(F.count("*").alias("n")), "vote-patterns")
    kinds = range(len(votes) + 1)
    shares = first_shares = [0.85, *[0.15 / len(votes)] * len(votes)]
    rates = first_rates = {name: [_GOOD, *(_OWN if i == own else _OTHER for i in range(len(votes)))] for own, name in enumerate(votes)}
    for _ in range(rounds):
        members = _with_posteriors(patterns, (shares, rates)).select(*votes, *[(F.col("n") * F.col("kinds")[k]).alias(f"kind{k}") for k in kinds])
        sums = iter(members.agg(*[F.sum(f"kind{k}") for k in kinds],
                                *[F.sum(F.when(F.col(n) == vote, F.col(f"kind{k}"))) for n in votes for k in kinds for vote in VOTES]).first())

        def updated(first: tuple[float, ...]) -> tuple[float, ...]:
            found = [(next(sums) or 0.0) + PRIOR_ROWS * x for x in first]
            return tuple(x / sum(found) for x in found)

        shares = updated(first_shares)
        rates = {name: [updated(by_kind) for by_kind in first_rates[name]] for name in votes}
    return shares, rates


def judge(measured: DataFrame, model: Model) -> DataFrame:
    """Adds quality (the posterior probability), base_failed (fewer than 50 words, or more than
    half of them in repeated triples) and kept to measured rows."""
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    cast = measured.select(F.struct(*[F.col(f"`{c}`") for c in measured.columns]).alias("row"), *[v.alias(n) for n, v in _votes().items()])
    judged = _with_posteriors(cast, model).select("row.*", F.col("kinds")[0].alias("quality")).withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))


def rate(docs: DataFrame) -> DataFrame:
    """Measures all rows, fits the rules to them and adds the verdict: quality, base_failed and
    kept. The measures are written once, because fitting and judging both read them."""
    measured = written(measure(docs), "text-measures")
    return judge(measured, estimate(measured))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and quality verdict of every document."""
    measured = written(measure(read_documents(spark, data_dir).select("doc_id", "text")).drop("text"), "text-measures")
    return judge(measured, estimate(measured)).select("doc_id", *MEASURES, "base_failed", "kept", "quality")

r"""Quality filtering by weak supervision: simple rules vote or abstain, and the data tell how far to trust each.

Every rule looks at one measure of a text and votes for good, for bad, or abstains in between. No rule is
right on its own. Expectation-maximisation estimates, without any labelled text, how often each rule votes
"bad" on good and on bad texts; a text's quality is the posterior probability of being good given its votes.
Kinds of bad text that only one rule notices look like that rule's mistakes. What keeps them apart is that the
rules are known to be careful: none is taken to vote "bad" on more than MOST_MISTAKEN of the good texts.

The many texts fall into few combinations of votes. Those are counted once, and all turns of the estimation
run over the counts. Texts with fewer than LEAST_WORDS words, or with over MOST_REPEATED of their words in
repeated eight-word windows, fail whatever the rules say.

Only built-in functions run. Words are what white space separates. Null and empty texts have no words: every
rule abstains and they fail. Each row counts for itself: ids may be null or repeat. Windows are compared by
64-bit hashes within a text.
"""

from __future__ import annotations

from functools import reduce
from operator import mul
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.scratch import Scratch

WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED = 0.3
MOST_MISTAKEN = 0.003
TURNS = 30
# Counts that each estimated rate starts with, so that a rule with few votes keeps a sensible one.
_PRIOR_VOTES = 10
_SPACE = r"[\x20\x09-\x0D]+"


class Rule(NamedTuple):
    """Votes "good" where `measure` lies in `good`, "bad" outside `fair`; both are closed ranges."""

    name: str
    measure: Column
    good: tuple[float, float]
    fair: tuple[float, float]

    def vote(self) -> Column:
        """1 for good, -1 for bad, 0 for an abstention, which a null measure gives as well."""
        vote = F.when(self.measure.between(*self.good), 1).when(~self.measure.between(*self.fair), -1)
        return F.coalesce(vote, F.lit(0)).cast("tinyint").alias(f"vote_{self.name}")


def _share(part: str, whole: str) -> Column:
    return F.try_divide(F.col(part), F.col(whole))


def default_rules() -> list[Rule]:
    """Rules over the measures of `text_measures`."""
    return [
        Rule("symbols", _share("n_symbols", "n_words"), (0, 0.02), (0, 0.1)),
        Rule("capitals", _share("n_capitals", "word_chars"), (0, 0.1), (0, 0.3)),
        Rule("shouting", _share("n_exclamations", "n_words"), (0, 0.05), (0, 0.3)),
        Rule("word_length", _share("word_chars", "n_words"), (4, 7), (2.5, 12)),
        Rule("letterless_words", _share("n_letterless", "n_words"), (0, 0.1), (0, 0.3)),
        Rule("repeated_lines", F.when(F.col("n_lines") > 1, _share("n_dup_lines", "n_lines")), (0, 0.1), (0, 0.3)),
        Rule("repeated_windows", F.when(F.col("n_words") >= 2 * WINDOW_WORDS, _share("n_repeat_words", "n_words")), (0, 0.05), (0, MOST_REPEATED)),
    ]


def _left(text: str, others: str) -> Column:
    """How many characters of a text remain without those that the pattern `others` matches."""
    return F.length(F.regexp_replace(text, others, "")).cast("long")


def _repeated_words(words: str, hashes: str) -> Column:
    """How many words lie in a window whose hash occurs twice or more."""
    size = F.size(hashes)
    places = F.sort_array(F.zip_with(hashes, F.sequence(F.lit(1), size), lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ordered = F.zip_with(F.slice(places, 1, size - 1), F.slice(places, 2, size - 1), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")))
    starts = F.sort_array(F.array_distinct(F.flatten(ordered)))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda done, start: F.struct((done["n"] + start + WINDOW_WORDS - F.greatest(start, done["end"])).alias("n"), (start + WINDOW_WORDS).alias("end")),
        lambda done: done["n"].cast("long"),
    )
    return F.when(F.size(F.array_distinct(hashes)) < size, covered).otherwise(F.lit(0).cast("long"))


def text_measures(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, more counts) for each row of `docs`."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.select(
        "doc_id",
        "text",
        F.array_remove(F.split("text", _SPACE), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    starts = F.sequence(F.lit(1), F.size("words") - (WINDOW_WORDS - 1))
    hashes = F.transform(starts, lambda at: F.xxhash64(F.slice("words", at, WINDOW_WORDS)))
    rows = rows.withColumn("hashes", F.when(F.size("words") >= WINDOW_WORDS, hashes).otherwise(F.array().cast("array<bigint>")))
    return rows.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _left("text", r"[^#*$%&|<>]++").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words("words", "hashes").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        _left("text", r"\P{Lu}++").alias("n_capitals"),
        _left("text", "[^!]++").alias("n_exclamations"),
        F.regexp_count("text", F.lit(r"(?<!\S)[^\s\p{L}]++(?!\S)")).cast("long").alias("n_letterless"),
    )


class _Rates(NamedTuple):
    """The share of good texts, and each rule's rate of "bad" votes on good and on bad texts."""

    good: float
    on_good: dict[str, float]
    on_bad: dict[str, float]

    def posterior(self) -> Column:
        """The probability that a text is good, from its votes."""

        def likelihood(prior: float, rates: dict[str, float]) -> Column:
            factors = [F.when(F.col(vote) == -1, rate).when(F.col(vote) == 1, 1 - rate).otherwise(1.0) for vote, rate in rates.items()]
            return reduce(mul, factors, F.lit(prior))

        good, bad = likelihood(self.good, self.on_good), likelihood(1 - self.good, self.on_bad)
        return good / (good + bad)


def estimate_rates(votes: DataFrame, names: list[str]) -> _Rates:
    """Expectation-maximisation over `votes` (the columns `names`, n: how many texts voted so)."""
    start = rates = _Rates(0.8, dict.fromkeys(names, MOST_MISTAKEN), dict.fromkeys(names, 0.2))
    votes_cast = F.array(F.struct(F.lit("").alias("rule"), F.lit(1).alias("vote")), *[F.struct(F.lit(v).alias("rule"), F.col(v).cast("int").alias("vote")) for v in names])
    for _ in range(TURNS):
        each = votes.coalesce(1).select((rates.posterior() * F.col("n")).alias("good"), "n", F.explode(votes_cast).alias("cast"))
        sums = each.groupBy("cast.rule", "cast.vote").agg(F.sum("good").alias("good"), F.sum(F.col("n") - F.col("good")).alias("bad"))
        found = {(r["rule"], r["vote"]): r for r in sums.collect()}  # three rows for each rule at most

        def rate(rule: str, side: str, first: float, found: dict = found) -> float:
            """The smoothed share of -1 among the votes that a rule casts on one side."""
            against, pro = (found[rule, vote][side] if (rule, vote) in found else 0.0 for vote in (-1, 1))
            return (against + _PRIOR_VOTES * first) / (against + pro + _PRIOR_VOTES)

        good, bad = (found["", 1][side] if found else 0.0 for side in ("good", "bad"))
        share = (good + _PRIOR_VOTES * start.good) / (good + bad + _PRIOR_VOTES)
        settled = abs(share - rates.good) < 1e-4
        rates = _Rates(share, {v: min(MOST_MISTAKEN, rate(v, "good", start.on_good[v])) for v in names}, {v: rate(v, "bad", start.on_bad[v]) for v in names})
        if settled:
            break
    return rates


def quality_verdicts(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """The measures of each row of `docs` (doc_id, text), its votes, `base_failed`, `quality` and `kept`.

    A text is kept if it did not fail and its quality is at least a half.
    """
    scratch, rules = Scratch(docs.sparkSession, "quality-rules"), rules or default_rules()
    names = [f"vote_{rule.name}" for rule in rules]
    measured = text_measures(docs)
    voted = scratch.keep(measured.select("*", *[rule.vote() for rule in rules]), "votes")
    # At most three to the power of the number of rules, whatever the number of texts.
    combinations = scratch.keep(voted.groupBy(*names).agg(F.count("*").alias("n")).coalesce(1), "combinations")
    rates = estimate_rates(combinations, names)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 100 * MOST_REPEATED * F.col("n_words"))
    judged = voted.select("*", failed.alias("base_failed"), rates.posterior().alias("quality"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))

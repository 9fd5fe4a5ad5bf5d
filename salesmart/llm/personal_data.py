r"""Personal data in documents: fixed patterns, and identifiers found through their contexts.

Seeds are email addresses, IP addresses, card numbers (16 to 19 digits with a valid check digit) and
international phone numbers. The two words before a seed form a lexical pattern. A bipartite graph links
patterns with the identifier-like words (six characters or more, with a digit) that follow them, and a few
turns score it: a pattern's score is the confidence of the distinct values behind it over the number of
distinct values and other words behind it, so that copies do not count; a value's confidence is the chance
that one of its patterns is right. Values behind patterns of high confidence are reported as kind `id`. They
are seeds in their turn: the words before them elsewhere may form further patterns, ROUNDS times at most.

Only built-in functions run. Positions are code points; `end` is exclusive. Null counts as empty.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.scratch import Scratch

LEAST_SEEDS = 3
LEAST_CONFIDENCE = 0.5
TURNS = 3
ROUNDS = 3
# One text in so many is looked at first, which saves work and changes no result.
LOOK_AHEAD = 50
BLOCK_PATTERNS = 200_000
KINDS = ("email", "ip", "card", "phone", "id")

# A joint stands for a single separator between two characters that may follow each other. It keeps the
# text's length and turns repeated groups into plain character classes, which need no recursion. Spaces
# have a joint of their own, as a word ends there.
_JOINT, _SPACE = "\u0001", "\u0003"
_LOCAL = rf"A-Za-z0-9._%+{_JOINT}-"
_PATTERNS = {
    "email": (r"(?<=[A-Za-z0-9-])\.(?=[A-Za-z0-9-])", rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++{_JOINT}[A-Za-z0-9{_JOINT}-]++"),
    "ip": (None, r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": (r"(?<=[0-9])-(?=[0-9])", rf"(?<![0-9{_JOINT}{_SPACE}])[0-9][0-9{_JOINT}{_SPACE}]++"),
    "phone": (None, r"\+[0-9][\x20().0-9-]+[0-9]"),
    "id": (None, r"(?<!\S)(?=[^\s0-9]*+[0-9])\S{6,}+"),
}
_JOINED = {"email": ".", "card": "-"}
_HINTS = {"email": "@", "ip": ".", "phone": "+"}
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"


def _found(text: Column, kind: str) -> Column:
    """An array of (kind, start, end, value, before, word) for the pattern's matches, from left to right.

    `before` holds the two words before the match, `word` all of the word that the match begins with; it
    is empty for kind `id`, whose values are whole words.
    """
    joint, pattern = _PATTERNS[kind]
    likely = F.contains(text, F.lit(_HINTS[kind])) if kind in _HINTS else text.rlike("[0-9]")
    if joint:
        text = F.regexp_replace(F.translate(text, _JOINT + _SPACE, "\u0002\u0002"), joint, _JOINT)
    if kind == "card":
        text = F.regexp_replace(text, r"(?<=[0-9])\x20(?=[0-9])", _SPACE)
    between, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    empty = F.expr("cast(array() as array<struct<kind:string,start:int,end:int,value:string,before:string,word:string>>)")

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        # Read backwards, so that the pattern begins where the text does and its words may be of any length.
        before = F.lower(F.reverse(F.regexp_extract(F.reverse(pair["gap"]), r"^\s+(\S+\s+\S+)", 1)))
        word = F.lit("") if kind == "id" else F.regexp_extract(F.concat(pair["value"], pair["after"]), rf"^[^\s{_SPACE}]+", 0)
        word = F.translate(word, _JOINT, _JOINED[kind]) if joint else word
        value = F.translate(pair["value"], _SPACE, _JOINT) if kind == "card" else pair["value"]
        match = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), value.alias("value"), before.alias("before"), word.alias("word"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(match)).alias("found"))

    pairs = F.arrays_zip(F.slice(between, F.lit(1), F.size(values)).alias("gap"), values.alias("value"), F.slice(between, F.lit(2), F.size(values)).alias("after"))
    matches = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("found")), step, lambda done: done["found"])
    return F.when(likely & text.rlike(pattern), matches).otherwise(empty)


def _check_digit(digits: Column) -> Column:
    """Whether a number's digits pass the Luhn check."""
    reverse = F.reverse(digits)

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(reverse, place, F.lit(1)).cast("int") * (2 - place % 2)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match["value"], "[^0-9]", "")
    if kind == "ip":
        return match["value"].rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & _check_digit(F.when(F.length(digits).between(16, 19), digits).otherwise("0"))
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row of `docs` (doc_id, text).

    `spans` is an array of (kind, start, end, value), by kind in the order of KINDS, then by start.
    """
    scratch = Scratch(docs.sparkSession, "personal-data")
    text = docs.select(F.col("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    base = F.concat(*[F.filter(_found(F.col("text"), kind), partial(_valid, kind)) for kind in KINDS[:-1]])
    rows = scratch.keep(text.select(F.monotonically_increasing_id().alias("row"), "doc_id", base.alias("base"), _found(F.col("text"), "id").alias("candidates")), "matches")
    learned = _by_context(rows, text, scratch).groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("learned"))
    plain = F.transform("base", lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value")))
    joined = rows.select("row", "doc_id", plain.alias("spans")).join(learned, "row", "left")
    return joined.select("doc_id", F.when(F.col("learned").isNull(), F.col("spans")).otherwise(F.concat("spans", F.transform("learned", lambda m: F.struct(F.lit("id").alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value"))))).alias("spans"))


def _by_context(rows: DataFrame, text: DataFrame, scratch: Scratch) -> DataFrame:
    """(row, span) for the identifier-like words behind patterns of high confidence."""
    seeds = rows.select(F.explode("base").alias("m")).select(F.col("m.before").alias("pattern"), F.col("m.value").alias("value"), F.col("m.word").alias("word")).where("pattern != ''")
    seeds = scratch.keep(seeds.distinct(), "seeds")
    apart = F.filter("candidates", lambda c: ~F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])))
    unseen = rows.select("row", F.explode(apart).alias("m")).select("row", F.struct("m.start", "m.end", "m.value").alias("span"), F.col("m.before").alias("pattern"), "m.value")
    fresh, trusted = seeds, None
    for _ in range(ROUNDS):
        # A pattern matters if a value behind it is not known yet.
        open_patterns = unseen.join(seeds.select("value").distinct(), "value", "left_anti").select("pattern").distinct()
        supported = seeds.join(fresh.select("pattern").distinct(), "pattern", "left_semi").groupBy("pattern").agg(F.countDistinct("value").alias("seeds")).where(F.col("seeds") >= LEAST_SEEDS)
        induced = scratch.keep(supported.join(open_patterns, "pattern", "left_semi"), "patterns")
        if induced.isEmpty():
            break
        good = scratch.keep(_confident(induced, seeds, unseen, text, scratch), "confident")
        trusted = good if trusted is None else trusted.union(good)
        values = unseen.join(good, "pattern", "left_semi").select("value").distinct()
        fresh = unseen.join(values, "value", "left_semi").select("pattern", "value", F.col("value").alias("word")).where("pattern != ''").distinct()
        fresh = scratch.keep(fresh.join(seeds, ["pattern", "value"], "left_anti"), "found")
        seeds = seeds.union(fresh)
    if trusted is None:
        return unseen.select("row", "span").where(F.lit(False))
    return unseen.join(trusted.distinct(), "pattern", "left_semi").select("row", "span")


def _confident(induced: DataFrame, seeds: DataFrame, unseen: DataFrame, text: DataFrame, scratch: Scratch) -> DataFrame:
    """The patterns of `induced` (pattern, seeds) whose score in the graph of patterns and values is high.

    The graph holds the patterns that would reach that score if all unseen values behind them were right. The
    others, mostly pairs of very common words, have too many other words behind them. Most of these show it
    in a part of the texts already, as more texts only add words, and are not counted in full.
    """
    values = unseen.join(induced, "pattern", "left_semi").groupBy("pattern").agg(F.countDistinct("value").alias("unseen"))
    induced = scratch.keep(induced.join(values, "pattern", "left").select("pattern", "seeds", F.coalesce("unseen", F.lit(0)).alias("unseen"), _pair("pattern").alias("pair")), "induced")

    def able(texts: DataFrame) -> DataFrame:
        """The patterns that can still reach the score, with `others`, the other words behind them in `texts`."""
        counted = induced.join(_other_words(induced, seeds, texts), "pair", "left").withColumn("others", F.coalesce("others", F.lit(0)))
        return scratch.keep(counted.where(F.col("seeds") + F.col("unseen") >= LEAST_CONFIDENCE * (F.col("seeds") + F.col("others"))), "able")

    induced = able(text.where(F.pmod(F.xxhash64("text"), F.lit(LOOK_AHEAD)) == 0)).drop("others")
    sized = able(text).select("pattern", "seeds", (F.col("seeds") + F.col("others")).alias("n"))
    edges = unseen.join(sized, "pattern", "left_semi").select("pattern", "value").distinct().join(seeds.select("value").distinct(), "value", "left_anti")
    edges = scratch.keep(edges, "edges")
    scores = sized.select("pattern", F.least(F.lit(1.0), F.col("seeds") / F.col("n")).alias("score"))
    for _ in range(TURNS):
        trust = edges.join(scores, "pattern").groupBy("value").agg((1 - F.product(1 - F.col("score"))).alias("trust"))
        gained = edges.join(trust, "value").groupBy("pattern").agg(F.sum("trust").alias("gained"))
        scores = sized.join(gained, "pattern", "left").select("pattern", F.least(F.lit(1.0), (F.col("seeds") + F.coalesce("gained", F.lit(0.0))) / F.col("n")).alias("score"))
        scores = scratch.keep(scores, "scores")
    return scores.where(F.col("score") >= LEAST_CONFIDENCE).select("pattern")


def _pair(pattern: str) -> Column:
    """A pattern's two words with a single space between them."""
    return F.regexp_replace(pattern, r"\s+", " ")


def _other_words(patterns: DataFrame, seeds: DataFrame, text: DataFrame) -> DataFrame:
    """(pair, others): how many different words that begin no seed follow each pattern's words in all texts."""
    blocks = max(1, -(-patterns.count() // BLOCK_PATTERNS))
    pairs = patterns.select(_pair("pattern").alias("pair")).distinct()
    known = seeds.select(_pair("pattern").alias("pair"), "word", F.lit(True).alias("known")).distinct()
    size = F.greatest(F.size("w") - 2, F.lit(0))
    places = F.arrays_zip(*[F.slice("w", F.lit(k + 1), size).alias(name) for k, name in enumerate(("a", "b", "word"))])
    follow = text.select(F.split("text", r"\s+").alias("w")).select(F.explode(places).alias("p"))
    follow = follow.select(F.lower(F.concat_ws(" ", "p.a", "p.b")).alias("pair"), "p.word").where("word != ''")
    total = None
    for block in range(blocks):
        own = pairs.where(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == block)
        distinct = follow.join(F.broadcast(own), "pair").distinct().join(known, ["pair", "word"], "left")
        counted = distinct.groupBy("pair").agg(F.count_if(F.col("known").isNull()).alias("others"))
        total = counted if total is None else total.union(counted)
    return total

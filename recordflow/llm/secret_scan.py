"""Secrets in texts: known shapes, and strings that are too random to be writing.

Passwords in assignments, access keys and long hex strings are found by their shape.  Any
other long token is put through randomness tests: chi-squared uniformity of its characters
over the alphabet its encoding uses, the number of runs of one character class, and the
serial correlation of neighbouring characters.  Each test asks how likely ordinary writing in
the same characters is to look that random; the evidence is combined, and a false-discovery
rate is held within each encoding and length class, since short tokens can look random by
chance and some encodings hardly occur in writing.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
TOKEN = "[A-Za-z0-9+/_=-]{20,}"
# The kinds of findings, in the order in which those with one start are listed.
KINDS = ("assign", "access", "hex", "random")

# Encodings by the characters they use, narrowest first: pattern, alphabet size, and what
# ordinary writing in these characters, compound names and paths included, looks like: chance
# that two of its characters are equal, chance that a run starts at a character, correlation of
# neighbours.
ENCODINGS = (("^([0-9a-f]+|[0-9A-F]+)$", 16, 0.12, 0.1, 0.4),
             ("^([a-z]+|[A-Z]+)$", 26, 0.065, 0.1, 0.3),
             ("^[A-Z2-7]+=*$", 32, 0.065, 0.1, 0.4),
             ("^([a-z0-9]+|[A-Z0-9]+)$", 36, 0.065, 0.1, 0.4),
             ("^[A-Za-z0-9]+$", 62, 0.065, 0.2, 0.3),
             ("", 64, 0.065, 0.22, 0.3))
CLASSES = (string.ascii_uppercase + string.digits + "+/_=-", "U" * 26 + "D" * 10 + "S" * 5)
# Runs of one class; a separator and a capital belong to the word that they begin.
RUNS = "S?(?:U?L+|U+|D+)|S+"

SPAN = "struct<start:int,kind:int,end:int,value:string>"


def _spans(text: Column, pattern: str, kind: str, keep: Callable[[Column], Column]) -> Column:
    """Leftmost matches of a pattern that ``keep`` accepts, with code point positions.

    The pieces between matches and the matches themselves add up to each match's start.
    """
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["0"])
        end = start + F.coalesce(F.length(piece["1"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                        end.alias("end"), piece["1"].alias("value"))
        found = F.when(F.coalesce(keep(piece["1"]), F.lit(False)),
                       F.array_append(state["found"], span)).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))
    renamed = pieces.cast("array<struct<`0`:string,`1`:string>>")
    return F.aggregate(renamed, start, step, lambda s: s["found"])


def shaped_spans(text: Column) -> Column:
    """Assignments of 6 or more characters, access keys of 20, hex strings of 24."""
    return F.concat(
        _spans(text, ASSIGN, "assign",
               lambda m: F.length(F.regexp_extract(m, ASSIGN, 1)) >= 6),
        _spans(text, ACCESS, "access", F.isnotnull),
        _spans(text, HEX, "hex", F.isnotnull))


def _encoding(token: Column) -> Column:
    """The first of ENCODINGS that a token fits: its index and expected values."""
    rows = [F.struct(F.lit(i).alias("index"), F.lit(size).alias("size"),
                     F.lit(repeat).alias("repeat"), F.lit(switch).alias("switch"),
                     F.lit(correlation).alias("correlation"))
            for i, (_, size, repeat, switch, correlation) in enumerate(ENCODINGS)]
    found = rows[-1]
    for (pattern, *_), row in reversed(list(zip(ENCODINGS[:-1], rows))):
        found = F.when(token.rlike(pattern), row).otherwise(found)
    return found


def evidence(token: Column, encoding: Column) -> Column:
    """How far a token is from ordinary writing, in standard deviations, all tests combined."""
    n = F.length(token).cast("double")
    size, switch = encoding["size"], encoding["switch"]
    letters = F.filter(F.split(token, ""), lambda c: c != "")
    squares = F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda total, c: total + F.pow(
        n - F.length(F.replace(token, c, F.lit(""))), F.lit(2)))
    chi = size * squares / n - n
    excess = size * encoding["repeat"] - 1
    uniform = ((size - 1 + n * excess - chi)
               / F.sqrt(2 * (size - 1) + 4 * n * F.greatest(excess, F.lit(0.0))))
    classes = F.regexp_replace(F.translate(token, *CLASSES), "[a-z]", "L")
    runs = F.size(F.regexp_extract_all(classes, F.lit(RUNS), F.lit(0)))
    mixed = (runs - 1 - (n - 1) * switch) / F.sqrt((n - 1) * switch * (1 - switch))
    codes = F.transform(letters, lambda c: F.ascii(c).cast("double"))
    mean = F.aggregate(codes, F.lit(0.0), lambda a, c: a + c) / n
    sums = F.aggregate(
        codes, F.struct(F.lit(None).cast("double").alias("last"), F.lit(0.0).alias("pairs"),
                        F.lit(0.0).alias("total"), F.lit(0.0).alias("squares")),
        lambda s, c: F.struct(c.alias("last"),
                              (s["pairs"] + F.coalesce(s["last"] * c, F.lit(0.0))).alias("pairs"),
                              (s["total"] + c).alias("total"),
                              (s["squares"] + c * c).alias("squares")),
        lambda s: F.struct(s["pairs"].alias("pairs"), s["squares"].alias("squares")))
    spread = sums["squares"] - n * mean * mean
    serial = F.when(spread > 0, (sums["pairs"] - (n - 1) * mean * mean) / spread).otherwise(1.0)
    steady = (encoding["correlation"] - F.abs(serial)) * F.sqrt(n - 3)
    return (uniform + mixed + steady) / F.sqrt(F.lit(3.0))


def _random_spans(text: Column) -> Column:
    """Long tokens with their evidence as ``score`` and the ``group`` they are judged in.

    A group holds the tokens of one encoding within a factor of the square root of two in length.
    """
    # The encoding is bound before it is used, so that each token is matched once.
    encoded = F.transform(_spans(text, TOKEN, "random", F.isnotnull),
                          lambda s: F.struct(s.alias("span"), _encoding(s["value"]).alias("as")))

    def judged(token: Column) -> Column:
        s, encoding = token["span"], token["as"]
        length = F.floor(2 * F.log2((s["end"] - s["start"]).cast("double"))).cast("int")
        return F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"),
                        evidence(s["value"], encoding).alias("score"),
                        (100 * encoding["index"] + length).alias("group"))

    return F.transform(encoded, judged)


def thresholds(docs: DataFrame, text: str = "text", rate: float = 0.01) -> dict[int, float]:
    """The least evidence that counts as a secret, for each group of tokens.

    Benjamini-Hochberg over all long tokens of all texts: the chance of evidence z in
    ordinary writing is at most exp(-z*z/2)/2, and the threshold is the lowest z at which
    that chance, times the group's tokens, stays below ``rate`` of the tokens found.
    Evidence is counted in steps of a twentieth, so only a small table is gathered.
    """
    token = F.col("token")
    steps = (docs.select(F.explode(_random_spans(F.coalesce(F.col(text), F.lit(""))))
                         .alias("token"))
             .select(token["group"].alias("group"),
                     F.floor(20 * F.least(F.greatest(token["score"], F.lit(0.0)), F.lit(40.0)))
                     .alias("step"))
             .groupBy("group", "step").agg(F.count("*").alias("n")))
    z = F.col("step") / 20.0
    group = Window.partitionBy("group")  # at most 801 steps
    found = (steps.withColumn("all", F.sum("n").over(group))
             .withColumn("found", F.sum("n").over(group.orderBy(F.desc("step"))))
             .where(F.exp(-z * z / 2) / 2 * F.col("all") <= rate * F.col("found"))
             .groupBy("group").agg(F.min(z).alias("z")))
    return {r.group: r.z for r in found.collect()}


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets",
                 rate: float = 0.01) -> DataFrame:
    """``docs`` with ``into``: an array of start, kind and end of every secret, by position.

    ``kind`` is an index of KINDS; positions count code points, the end is exclusive.  Random
    tokens that touch a finding of a known shape aren't repeated.  Null and empty texts have
    no secrets.  An input column named ``into`` is replaced.
    """
    least = thresholds(docs, text, rate)
    whole = F.coalesce(F.col(text), F.lit(""))
    shaped = F.transform(shaped_spans(whole), lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    found = docs.withColumn(into, F.array_sort(shaped))
    if not least:
        return found
    limits = F.create_map(*[F.lit(x) for pair in least.items() for x in pair])
    random = F.filter(_random_spans(whole), lambda s: s["score"] >= F.coalesce(
        F.try_element_at(limits, s["group"]), F.lit(float("inf"))))
    alone = F.filter(random, lambda s: ~F.exists(
        F.col(into), lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    return found.withColumn(into, F.array_sort(F.concat(F.col(into), F.transform(
        alone, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"),
                                  s["end"].alias("end"))))))


def redacted(text: Column, secrets: Column, mark: str = "[SECRET]") -> Column:
    """The text with each secret, or run of overlapping ones, replaced by ``mark``."""
    def step(state: Column, s: Column) -> Column:
        between = F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        parts = F.when(s["start"] >= state["at"], F.concat(
            state["parts"], F.array(between, F.lit(mark)))).otherwise(state["parts"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), parts.alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    clean = F.aggregate(secrets, start, step, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, clean).otherwise(text)

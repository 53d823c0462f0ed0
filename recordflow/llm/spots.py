"""Document fingerprints from the places that follow common words.

Function words are spread evenly through running text but rare in menus and lists.  Each is
an anchor, and the chain of content words that follows it forms a signature.  The set of a
text's signatures is its fingerprint: it survives edits elsewhere in the text.

Similar texts of a whole table are found by looking up sets that share one of their first
signatures, in an order that puts frequent ones last.  A few bits of each set rule out most pairs;
whole sets are large, so only those that still have a partner are made again from their texts.
"""

from __future__ import annotations

import math

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.llm.common import map_texts, saved
from recordflow.llm.components import connected_components

# Common function words of English, French, German and Spanish.
COMMON = frozenset("""
a an and are as at be by for from in is it of on that the this to was with
de des du elle en est et il la le les ou par pour que qui un une
das den der die ein eine ist mit und von zu
con del el los por su y
""".encode().split())
CHAIN = 3
PUNCTUATION = b" \t\n\v\f\r\"'(),-./:;<>[]{}|!?*_#="
SPACED = bytes.maketrans(PUNCTUATION, b" " * len(PUNCTUATION))

# Signatures are ordered by their counts in one of PART texts, for up to FREQUENT of them.
PART, FREQUENT = 32, 1 << 17
# Bits that are compared before whole sets, and places of the bitmap of wanted texts.
BITS, PLACES = ("bits0", "bits1", "bits2", "bits3"), 1 << 24
# Sets with the same signature are first compared with so many of them.
HUBS = 8


def signatures(text: str, chain: int = CHAIN) -> np.ndarray:
    """Sorted 64-bit hashes of an anchor and the ``chain`` content words after it.

    The start of the text and about one in eight content words, by their letters, are anchors
    too, so that texts without known common words have signatures.  Chains at the end of the
    text may be shorter.  A text without words has none.
    """
    content: list[bytes] = []
    anchors = [(b"", 0)]
    for word in text.encode("utf-8").lower().translate(SPACED).split():
        if word in COMMON:
            anchors.append((word, len(content)))
        else:
            content.append(word)
            if (word[0] + word[-1]) & 7 == 0:
                anchors.append((word, len(content)))
    if not content and len(anchors) == 1:
        return np.empty(0, dtype=np.uint64)
    spots = {xxhash.xxh64_intdigest(b" ".join((word, *content[at:at + chain])))
             for word, at in anchors}
    return np.sort(np.fromiter(spots, dtype=np.uint64, count=len(spots)))


def digest(spots: np.ndarray) -> str:
    """A short name of a signature set: equal for equal sets."""
    return xxhash.xxh128_hexdigest(spots.astype("<u8").tobytes())


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two sorted signature sets, 0 where it is below ``least``.

    The sizes alone bound it, so sets of too different length aren't compared.  Two empty
    sets are equal.
    """
    small, large = sorted((len(a), len(b)))
    if large == 0:
        return 1.0
    if small == 0 or small / large < least:
        return 0.0
    common = len(np.intersect1d(a, b, assume_unique=True))
    similarity = common / (small + large - common)
    return similarity if similarity >= least else 0.0


def fingerprints(docs: DataFrame, keep: list[str], text: str = "text", chain: int = CHAIN
                 ) -> DataFrame:
    """The ``keep`` columns, ``spots`` and ``fingerprint`` of each whole text.

    ``spots`` are the sorted signature hashes and ``fingerprint`` is their digest.  Null and
    empty texts have no signatures; rows are treated one by one.
    """
    def compute(texts: list[str]) -> list[list]:
        found = [signatures(t, chain) for t in texts]
        return [[s.view(np.int64) for s in found], [digest(s) for s in found]]

    return map_texts(docs, keep, "spots array<bigint>, fingerprint string", text, compute)


def similar_texts(spark: SparkSession, docs: DataFrame, text: str = "text", least: float = 0.8,
                  chain: int = CHAIN) -> DataFrame:
    """Groups of texts linked by signature sets with a Jaccard similarity of ``least`` or more.

    Returns fingerprint and group, the smallest fingerprint that links lead to, for every
    fingerprint with a similar other one.  Copies share a fingerprint.  Texts without signatures
    are in no group, and an empty table has none.

    Whatever the order of signatures, two similar sets share one of their first, so only those are
    looked up, and only among sets of the same or the next range of lengths.  All sets found by a
    signature are first compared with a few of them; after that, only those that aren't linked
    yet are compared with each other.  ``least`` lies between 0 and 1.
    """
    if not 0 < least < 1:
        raise ValueError("least must lie between 0 and 1")
    sets = saved(spark, _outlines(docs, text, least, chain, _frequent(docs, text, chain))
                 .withColumn("set", F.monotonically_increasing_id()), "signature_sets")
    similar = lambda pairs: _similar(spark, pairs, sets, docs, text, least, chain)
    shared = saved(spark, _shared(sets, least), "shared")
    links = similar(_pairs(shared, shared.where(F.col("number") <= HUBS), least))
    linked = connected_components(spark, links).withColumnRenamed("node", "set")
    shared = shared.join(linked, "set", "left").withColumn("root", F.coalesce("root", "set"))
    several = shared.groupBy("spot").agg(F.min("root").alias("a"), F.max("root").alias("b"))
    shared = saved(spark, shared.join(several.where("a < b").select("spot"), "spot"), "unlinked")
    longer = shared.withColumn("lengths", F.col("lengths") - 1)
    near = _pairs(shared, shared, least, "root").unionByName(_pairs(shared, longer, least, "root"))
    links = links.unionByName(similar(near))
    names = sets.select(F.col("set").alias("node"), "fingerprint")
    grouped = saved(spark, connected_components(spark, links).join(names, "node"), "groups")
    ends = sets.join(grouped.select(F.col("root").alias("set")).distinct(), "set").select(
        F.col("set").alias("root"), "fingerprint")
    every = grouped.select("root", "fingerprint").unionByName(ends).distinct()
    first = every.groupBy("root").agg(F.min("fingerprint").alias("group"))
    return every.join(first, "root").select("fingerprint", "group")


def _frequent(docs: DataFrame, text: str, chain: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures that are frequent in one of ``PART`` texts, sorted, and how often they occur.

    They only decide which signatures are looked up first, not which texts are similar.
    """
    part = fingerprints(docs.where(F.pmod(F.xxhash64(text), F.lit(PART)) == 0), [], text, chain)
    found = (part.groupBy("fingerprint").agg(F.first("spots").alias("spots"))
             .select(F.explode("spots").alias("spot")).groupBy("spot").count().where("count > 1")
             .orderBy(F.desc("count"), "spot").limit(FREQUENT).toArrow().sort_by("spot"))
    return found["spot"].to_numpy(), found["count"].to_numpy()


def _outlines(docs: DataFrame, text: str, least: float, chain: int,
              frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """What is looked up and compared first of each different signature set.

    ``leading`` are the leading 40 bits of its first signatures, of which similar sets share one.
    Each column of ``BITS`` holds 64 bits, and each signature flips one bit of the set.
    ``source`` is the hash of one text that has the set.
    """
    common, counts = (np.append(x, 0) for x in frequent)

    def outline(spots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        signed = spots.view(np.int64)
        at = np.searchsorted(common[:-1], signed)
        often = np.where(common[at] == signed, counts[at], 0)
        # The small amount keeps products that should be whole numbers from being rounded up.
        first = len(spots) - math.ceil(len(spots) * least - 1e-9) + 1
        flips = np.bincount((spots & np.uint64(64 * len(BITS) - 1)).view(np.int64),
                            minlength=64 * len(BITS))
        leading = spots[np.argsort(often, kind="stable")[:first]] >> np.uint64(24)
        return leading.view(np.int64), np.packbits(flips & 1).view(np.int64)

    def compute(texts: list[str]) -> list[list]:
        found = [signatures(t, chain) for t in texts]
        leading, bits = zip(*map(outline, found))
        return [[digest(s) for s in found], [len(s) for s in found], _hashes(texts), leading,
                *np.array(bits).T]

    schema = "fingerprint string, size int, source bigint, leading array<bigint>"
    every = map_texts(docs, [], ", ".join([schema, *(f"{b} bigint" for b in BITS)]), text, compute)
    return every.where("size > 0").groupBy("fingerprint").agg(
        F.min("source").alias("source"), *(F.first(c).alias(c) for c in ("size", "leading", *BITS)))


def _hashes(texts: list[str]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(t) for t in texts], dtype=np.uint64).view(np.int64)


def _shared(sets: DataFrame, least: float) -> DataFrame:
    """Leading signatures that several sets have: spot, set, size, place, lengths, number.

    ``place`` is the signature's place in the set, from 0.  ``lengths`` numbers ranges of set
    sizes; similar sets are at most one range apart.  ``number`` counts the sets with the same
    signature and range.
    """
    looked = sets.select("set", "size", F.posexplode("leading").alias("place", "spot"))
    lengths = F.floor(F.log("size") / -math.log(least) + 1e-9)
    alike = Window.partitionBy("spot", "lengths").orderBy("set")
    return (looked.withColumn("found", F.count("*").over(Window.partitionBy("spot")))
            .where("found > 1").withColumn("lengths", lengths)
            .withColumn("number", F.row_number().over(alike)).drop("found"))


def _pairs(some: DataFrame, others: DataFrame, least: float, apart: str = "set") -> DataFrame:
    """Pairs (set, other_set) with a common signature that may be similar and differ in ``apart``.

    No signature before the first common one is shared, which bounds how many can be.
    """
    others = others.select("spot", "lengths", *(F.col(c).alias(f"other_{c}") for c in dict.fromkeys(
        ["set", "size", "place", apart])))
    most = F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place"))
    return some.join(others, ["spot", "lengths"]).where(
        (F.col(apart) != F.col(f"other_{apart}"))
        & (most >= (F.col("size") + F.col("other_size")) * (least / (1 + least)) - 1e-9)).select(
        F.least("set", "other_set").alias("set"), F.greatest("set", "other_set").alias("other_set"))


def _similar(spark: SparkSession, pairs: DataFrame, sets: DataFrame, docs: DataFrame, text: str,
             least: float, chain: int) -> DataFrame:
    """The pairs (set, other_set) whose signature sets are similar, each once."""
    own = sets.select("set", "size", *BITS)
    other = own.select(*(F.col(c).alias(f"other_{c}") for c in own.columns))
    # Sets differ in at least as many signatures as bits.
    differing = sum(F.bit_count(F.col(b).bitwiseXOR(F.col(f"other_{b}"))) for b in BITS)
    near = saved(spark, pairs.distinct().join(own, "set")
                 .join(other, "other_set")
                 .where(differing <= (F.col("size") + F.col("other_size"))
                        * ((1 - least) / (1 + least)) + 1e-9)
                 .select("set", "other_set", "size", "other_size"), "near_sets")
    wanted = near.select("set").unionByName(near.select(F.col("other_set").alias("set"))).distinct()
    whole = saved(spark, _whole_sets(docs, sets.join(wanted, "set", "left_semi"), text, chain),
                  "whole_sets")
    others = whole.select(F.col("set").alias("other_set"), F.col("spots").alias("others"))
    common = F.size(F.array_intersect("spots", "others"))
    return saved(spark, near.join(whole, "set").join(others, "other_set")
                 .withColumn("common", common)
                 .where(F.col("common") / (F.col("size") + F.col("other_size") - F.col("common"))
                        >= least).select("set", "other_set"), "similar_sets")


def _whole_sets(docs: DataFrame, wanted: DataFrame, text: str, chain: int) -> DataFrame:
    """set and spots of the wanted sets, made again from their texts.

    A bitmap of fixed size tells tasks which texts to look at, so that texts aren't shuffled.
    """
    place = F.pmod("source", F.lit(PLACES)) + 1
    rows = wanted.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bitmap = np.zeros(PLACES // 8, dtype=np.uint8)
    for r in rows:
        part = np.frombuffer(r.bits, dtype=np.uint8)
        bitmap[(r.bucket - 1) * len(part):][:len(part)] = part

    def compute(texts: list[str]) -> list[list]:
        at = _hashes(texts) % PLACES
        marked = (bitmap[at >> 3] >> (at & 7) & 1).tolist()
        found = [signatures(t, chain) if m else None for t, m in zip(texts, marked)]
        return [[s if s is None else s.view(np.int64) for s in found],
                [s if s is None else digest(s) for s in found]]

    found = map_texts(docs, [], "spots array<bigint>, fingerprint string", text, compute)
    return (found.where("spots is not null").join(wanted.select("fingerprint", "set"), "fingerprint")
            .groupBy("set").agg(F.first("spots").alias("spots")))

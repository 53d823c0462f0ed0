"""Column functions checked against plain-Python models on generated inputs."""

from __future__ import annotations

import random
import struct
from decimal import Decimal

from pyspark.sql import functions as F
from recordflow.functions.ids import position_id
from recordflow.functions.numbers import int32_or_null, is_decimal_text, java_double_text
from recordflow.functions.text import split_words, utf8_text, utf16_length, whitespace_tokens


def java_split_space(s: str) -> list[str]:
    """Model of splitting at single spaces with trailing empty words removed."""
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def random_strings(n: int, alphabet: str, seed: int, max_len: int = 12) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, max_len)))
            for _ in range(n)]


def test_split_words_matches_model(spark):
    texts = random_strings(400, " a\tB,é😀", 1) + ["", " ", "   ", "a b a", " a  B ", "\t"]
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    got = [r[0] for r in df.select(split_words("line")).collect()]
    assert got == [java_split_space(t) for t in texts]


def test_whitespace_tokens_and_utf16_length(spark):
    import re
    texts = random_strings(300, " a\t\n\r\x0cb😀é", 2)
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    rows = df.select(whitespace_tokens("line"), utf16_length("line")).collect()
    assert [r[0] for r in rows] == [re.findall(r"[^ \t\n\r\f]+", t) for t in texts]
    assert [r[1] for r in rows] == [len(t.encode("utf-16-le")) // 2 for t in texts]


def test_utf8_text_replaces_each_invalid_run(spark):
    rng = random.Random(3)
    pool = [b"a", b"\xc3\xa9", b"\xf0\x9f\x98\x80", b"\xff", b"\xe2\x82", b"\xc3", b"\x80",
            b"\xed\xa0\x80", b"\xf4\x90\x80\x80", b"\xc0\xaf"]
    data = [b"".join(rng.choice(pool) for _ in range(rng.randint(0, 6))) for _ in range(300)]
    df = spark.createDataFrame([(d,) for d in data] + [(None,)], "b binary")
    got = [r[0] for r in df.select(utf8_text("b")).collect()]
    assert got == [d.decode("utf-8", "replace") for d in data] + [None]


def test_int32_or_null(spark):
    samples = ["1", "+1", "-1", "007", " 1", "1 ", "1.5", "", "2147483647", "2147483648",
               "-2147483648", "-2147483649", "+", "-", "١", "1e3", "n/a", "12,50", "\t5"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(int32_or_null("s")).collect()]

    def model(s):
        import re
        if not re.fullmatch(r"[+-]?[0-9]+", s):
            return None
        v = int(s)
        return v if -2 ** 31 <= v < 2 ** 31 else None
    assert got == [model(s) for s in samples]


def test_is_decimal_text(spark):
    good = ["1", "-1.5", "+.5", "1.", "1e5", "2.5E-3", "385.058600"]
    bad = ["", " 1", "1.5.2", "e5", "abc", "1e", "."]
    df = spark.createDataFrame([(s,) for s in good + bad], "s string")
    got = [r[0] for r in df.select(is_decimal_text("s")).collect()]
    assert got == [True] * len(good) + [False] * len(bad)


def java_double_model(d: float) -> str:
    """Shortest round-tripping digits laid out as Java prints doubles."""
    if d == 0:
        return "-0.0" if str(d).startswith("-") else "0.0"
    t = Decimal(repr(d)).as_tuple()
    digits = "".join(map(str, t.digits)).rstrip("0") or "0"
    exp = len(t.digits) + t.exponent - 1
    sign = "-" if d < 0 else ""
    if abs(d) >= 1e7 or abs(d) < 1e-3:
        return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exp}"
    if exp >= 0:
        whole = digits[: exp + 1].ljust(exp + 1, "0")
        frac = digits[exp + 1:] or "0"
    else:
        whole, frac = "0", "0" * (-exp - 1) + digits
    return f"{sign}{whole}.{frac}"


def test_java_double_text(spark):
    rng = random.Random(4)
    values = [35.0, 1e7, -12.5, 1e-3, 9.99e-4, 1e23, 0.1, 123456.789, 9999999.999999,
              1.25, 100.0, -0.0, 0.0, 5e-324, 1.7976931348623157e308]
    values += [struct.unpack("d", struct.pack("Q", rng.getrandbits(64)))[0] for _ in range(2000)]
    values += [round(rng.uniform(-1e8, 1e8), rng.randint(0, 6)) for _ in range(2000)]
    values = [v for v in values if v == v and abs(v) != float("inf")]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = [r[0] for r in df.select(java_double_text("d")).collect()]
    assert got == [java_double_model(v) for v in values]


# Datums of the person record written by the Avro library (hex), with their fields.
GOLDEN = [
    ("first1", "last1", 1, "0C6669727374310A6C6173743102"),
    ("first10", "last10", 10, "0E666972737431300C6C617374313014"),
    ("", "", 0, "000000"),
    ("é", "😀", -1, "04C3A908F09F988001"),
    ("a", "b", 64, "026102628001"),
    ("a", "b", 2147483647, "02610262FEFFFFFF0F"),
    ("a", "b", -2147483648, "02610262FFFFFFFF0F"),
]


def python_decode(b):
    """Brute-force decoder of (string, string, int) datums: fields, or the error reason."""
    if b is None:
        return "null"
    if len(b) == 0:
        return "empty"

    def varint(p):
        u = 0
        for k in range(5):
            if p + k >= len(b):
                return None, p
            x = b[p + k]
            u |= (x & 127) << (7 * k)
            if x < 128:
                return (None, p) if k == 4 and x >= 16 else (u, p + k + 1)
        return None, p
    out, p = [], 0
    for kind in ("s", "s", "i"):
        u, p2 = varint(p)
        if u is None:
            return "malformed"
        v = (u >> 1) ^ -(u & 1)
        if kind == "s":
            if v < 0 or p2 + v > len(b):
                return "malformed"
            out.append(bytes(b[p2:p2 + v]).decode("utf-8", "replace"))
            p = p2 + v
        else:
            out.append(v)
            p = p2
    return tuple(out)


def test_position_id_is_stable_uuid_text(spark):
    df = spark.createDataFrame([("t", 0, 1), ("t", 0, 1), ("t", 1, 1)],
                               "topic string, partition int, offset long")
    ids = [r[0] for r in df.select(position_id(F.col("topic"), F.col("partition"),
                                               F.col("offset"))).collect()]
    assert ids[0] == ids[1] != ids[2]
    import re
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", i)
               for i in ids)

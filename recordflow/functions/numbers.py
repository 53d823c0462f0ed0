"""Strict number parsing and Java-style number rendering as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordflow.functions.core import bind

# A decimal field: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# An amount in millionths, or else as its whole and fractional parts.  Each adds up exactly.
EXACT_AMOUNT = "struct<millionths:bigint,whole:decimal(38,0),part:decimal(38,28)>"
MILLION = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int32_or_null(c: Column | str) -> Column:
    """The 32-bit integer a field holds, or null when it is not one.

    Only an optional '+' or '-' followed by ASCII digits within range qualifies:
    surrounding spaces, decimals, empty text and non-ASCII digits do not.  Spark's
    integer cast already accepts only a sign and ASCII digits, but it trims
    surrounding whitespace first; checking the first and last characters rules
    that out without a regular expression.
    """
    c = _col(c)
    first = F.substring(c, 1, 1)
    last = F.substring(c, -1, 1)
    ends_ok = (((first >= "0") & (first <= "9")) | (first == "+") | (first == "-")) & (
        (last >= "0") & (last <= "9"))
    return F.when(ends_ok, c.try_cast("int"))


def is_decimal_text(c: Column | str) -> Column:
    """True when the field is a decimal number with optional sign, fraction and exponent."""
    return F.coalesce(_col(c).rlike(DECIMAL_PATTERN), F.lit(False))


def parse_int(c: Column | str, on_error: str = "null", name: str = "field") -> Column:
    """Parse a strict 32-bit integer; ``on_error`` is 'null' or 'fail'."""
    c = _col(c)
    value = int32_or_null(c)
    if on_error == "fail":
        return F.when(value.isNotNull() | c.isNull(), value).otherwise(
            F.raise_error(F.concat(F.lit(f"not an integer in {name}: "), c))
        )
    return value


def parse_amount(c: Column | str, amount_type: str = "double") -> Column:
    """A decimal field as ``amount_type``, null when the text is not a decimal number.

    A double is the one nearest the decimal text.
    """
    c = _col(c)
    return F.when(is_decimal_text(c), c.try_cast(amount_type))


def exact_amount(text: Column) -> Column:
    """A decimal text as EXACT_AMOUNT, null beyond 38 digits.

    Amounts with six decimals and up to six digits before the point, the usual form, become
    whole millionths.  Others below 10^10 keep 28 decimals, larger ones 10 and those from
    10^28 none, which is more than a double tells apart.
    """
    usual = (F.substring(text, -7, 1) == ".") & (F.length(text) <= 14)
    millionths = F.when(usual, F.replace(text, F.lit("."), F.lit("")).try_cast("bigint"))

    def parts(kind: str) -> Column:
        return bind(text.try_cast(kind), lambda v: F.when(v.isNotNull(), F.struct(
            F.lit(None).cast("bigint").alias("millionths"),
            (v - v % 1).cast("decimal(38,0)").alias("whole"),
            (v % 1).cast("decimal(38,28)").alias("part"))))

    short = bind(millionths, lambda m: F.when(m.isNotNull(), F.struct(
        m.alias("millionths"), F.lit(None).cast("decimal(38,0)").alias("whole"),
        F.lit(None).cast("decimal(38,28)").alias("part"))))
    return F.coalesce(short, *[parts(f"decimal(38,{s})") for s in (28, 10, 0)])


def exact_total(amount: Column) -> Column:
    """The exact sum of EXACT_AMOUNT values, rounded once to a double.

    Null for no values, or for a sum beyond 38 digits.
    """
    return bind(exact_sum(amount), rounded_amount)


def exact_sum(amount: Column) -> Column:
    """The exact sum of EXACT_AMOUNT values as a whole and a fractional decimal.

    Such sums can be added up further, part by part.  Null for no values.
    """
    short = amount["millionths"]
    # Units and the rest are summed apart: neither sum leaves 64 bits below 9 * 10^12 values.
    sums = F.struct(
        F.count(short).alias("n"), F.count(amount["whole"]).alias("n_wide"),
        F.coalesce(F.sum(F.call_function("div", short, F.lit(MILLION))), F.lit(0)).alias("units"),
        F.coalesce(F.sum(short % MILLION), F.lit(0)).alias("rest"),
        F.try_sum(amount["whole"]).alias("whole"), F.try_sum(amount["part"]).alias("part"))

    def joined(s: Column) -> Column:
        units = s["units"] + F.call_function("div", s["rest"], F.lit(MILLION))
        rest = (s["rest"] % MILLION).cast("decimal(7,0)") * F.lit("0.000001").cast("decimal(7,6)")
        wide = s["n_wide"] > 0
        zero = F.lit(0).cast("decimal(38,28)")
        return F.when(s["n"] + s["n_wide"] > 0, F.struct(
            F.try_add(F.when(wide, s["whole"]).otherwise(F.lit(0).cast("decimal(38,0)")),
                      units.cast("decimal(38,0)")).cast("decimal(38,0)").alias("whole"),
            F.try_add(F.when(wide, s["part"]).otherwise(zero), rest.cast("decimal(38,28)"))
            .cast("decimal(38,28)").alias("part")))

    return bind(sums, joined)


def rounded_amount(s: Column) -> Column:
    """A whole and a fractional decimal, of any signs, as the double nearest to their sum."""
    whole = F.try_add(s["whole"], (s["part"] - s["part"] % 1).cast("decimal(38,0)"))
    part = (s["part"] % 1).cast("decimal(30,28)")
    # Both parts must have one sign before their digits can stand side by side.
    carry = F.when((whole > 0) & (part < 0), -1).when(
        (whole < 0) & (part > 0), 1).otherwise(0).cast("decimal(1,0)")
    whole, part = whole + carry, part - carry
    digits = F.substring_index((F.abs(part) + 1).cast("string"), ".", -1)
    sign = F.when((whole < 0) | (part < 0), "-").otherwise("")
    return F.concat(sign, F.abs(whole).cast("decimal(38,0)").cast("string"), F.lit("."),
                    digits).cast("double")


def java_double_text(c: Column | str) -> Column:
    """A double printed as the shortest decimal that reads back as the same value.

    At least one digit follows the point; magnitudes of 10^7 and above or below
    10^-3 use the form 'd.dddE<exp>' (examples: '35.0', '1.0E7', '-12.5').
    """
    d = _col(c)

    def scientific(p: Column) -> Column:
        return F.call_function("format_string", F.concat(F.lit("%."), p.cast("string"),
                                                         F.lit("E")), d)

    # Shortest round-tripping scientific text: add digits until the text reads back
    # as the same double (the search stops at the first hit).
    sci = F.aggregate(
        F.sequence(F.lit(0), F.lit(16)), F.lit(None).cast("string"),
        lambda acc, p: F.coalesce(acc, F.when(scientific(p).cast("double") == d,
                                              scientific(p))))
    parts = bind(sci, lambda s: F.struct(
        F.regexp_replace(F.regexp_replace(F.substring_index(s, "E", 1), r"[-.]", ""),
                         "0+$", "").alias("digits"),
        F.substring_index(s, "E", -1).cast("int").alias("exp")))

    def layout(v: Column) -> Column:
        digits = F.when(v["digits"] == "", F.lit("0")).otherwise(v["digits"])
        exponent = v["exp"]
        sign = F.when(d < 0, F.lit("-")).otherwise(F.lit(""))
        frac = F.substring(digits, F.lit(2), F.lit(1000))
        e_form = F.concat(sign, F.substring(digits, 1, 1), F.lit("."),
                          F.when(frac == "", F.lit("0")).otherwise(frac),
                          F.lit("E"), exponent.cast("string"))
        # Plain form (1e-3 <= |d| < 1e7): the digits placed around the point.
        n = F.length(digits)
        whole = exponent + 1
        int_part = F.when(exponent < 0, F.lit("0")).when(
            n > whole, F.substring(digits, F.lit(1), whole)).otherwise(
            F.rpad(digits, whole, "0"))
        frac_part = F.when(
            exponent < 0, F.concat(F.repeat(F.lit("0"), -exponent - 1), digits)
        ).when(n > whole, F.substring(digits, whole + 1, F.lit(1000))).otherwise(F.lit("0"))
        plain = F.concat(sign, int_part, F.lit("."), frac_part)
        a = F.abs(d)
        return F.when((a >= 1e7) | (a < 1e-3), e_form).otherwise(plain)

    special = F.isnan(d) | (F.abs(d) == float("inf")) | (d == 0)
    return F.when(special, d.cast("string")).otherwise(bind(parts, layout))

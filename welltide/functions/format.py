"""Number and label formatting as column expressions: alert text and metric exposition text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# SI prefixes used when humanizing alert values: powers of 1000 upwards, then downwards.
SI_UP = ["k", "M", "G", "T", "P", "E", "Z", "Y"]
SI_DOWN = ["m", "µ", "n", "p", "f", "a", "z", "y"]


def _strip_zeros(text: Column) -> Column:
    """Drop trailing zeros after a decimal point, and the point itself if nothing follows."""
    return F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")


def let(value: Column, body) -> Column:
    """``body(x)`` with ``x`` bound to ``value`` once.

    A lambda variable is a reference, so a body that uses ``x`` many times does not copy (and
    re-evaluate) the expression behind it.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def format_g(value: Column, digits: int = 4) -> Column:
    """``printf("%.<digits>g")`` without trailing zeros: fixed or scientific notation.

    Scientific notation is used when the exponent of the rounded value is below -4 or at least
    ``digits``, with a signed exponent of at least two digits (``1.235e+04``).
    """
    return let(value, lambda v: _format_g(v, digits))


def _format_g(value: Column, digits: int) -> Column:
    a = F.abs(value)
    x = F.floor(F.log10(a)).cast("int")
    scaled = F.round(a / F.pow(F.lit(10.0), x - (digits - 1)))
    x = F.when(scaled >= F.lit(10.0 ** digits), x + 1).otherwise(x)
    fixed = None
    for decimals in range(0, digits + 4):
        exp = digits - 1 - decimals
        text = F.format_string(f"%.{decimals}f", value)
        fixed = (F.when(x == exp, text) if fixed is None else fixed.when(x == exp, text))
    mantissa = F.format_string(f"%.{digits - 1}f", value / F.pow(F.lit(10.0), x))
    exponent = F.format_string("%s%02d", F.when(x < 0, F.lit("-")).otherwise(F.lit("+")), F.abs(x))
    scientific = F.concat(_strip_zeros(mantissa), F.lit("e"), exponent)
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(value), F.lit("NaN"))
            .when(value == F.lit(float("inf")), F.lit("+Inf"))
            .when(value == F.lit(float("-inf")), F.lit("-Inf"))
            .when(value == 0, F.lit("0"))
            .when((x < -4) | (x >= digits), scientific)
            .otherwise(_strip_zeros(fixed)))


def humanize(value: Column) -> Column:
    """Four significant digits with an SI prefix: ``1234.5678`` -> ``1.235k``, ``0.25`` -> ``250m``.

    Values of at least 1 are divided by 1000 while they stay at or above 1000; smaller ones are
    multiplied by 1000 while they stay below 1, at most eight times each way.
    """
    return let(value, _humanize)


def _humanize(value: Column) -> Column:
    start = F.struct(value.alias("v"), F.lit("").alias("p"))
    up = F.aggregate(F.array(*[F.lit(p) for p in SI_UP]), start,
                     lambda acc, p: F.when(F.abs(acc.getField("v")) >= 1000,
                                           F.struct((acc.getField("v") / 1000).alias("v"),
                                                    p.alias("p"))).otherwise(acc))
    down = F.aggregate(F.array(*[F.lit(p) for p in SI_DOWN]), start,
                       lambda acc, p: F.when(F.abs(acc.getField("v")) < 1,
                                             F.struct((acc.getField("v") * 1000).alias("v"),
                                                      p.alias("p"))).otherwise(acc))
    scaled = F.when(F.abs(value) >= 1, up).otherwise(down)
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when((value == 0) | F.isnan(value) | F.abs(value).isin(float("inf")), format_g(value))
            .otherwise(let(scaled, lambda s: F.concat(format_g(s.getField("v")),
                                                      s.getField("p")))))


def humanize_percentage(value: Column) -> Column:
    """``value * 100`` with four significant digits and a percent sign: ``0.0123`` -> ``1.23%``."""
    return F.concat(format_g(value * 100), F.lit("%"))


def exposition_number(value: Column) -> Column:
    """Shortest decimal that reads back exactly, ``.0`` on whole numbers; ``+Inf``, ``-Inf``, ``NaN``.

    Plain notation for magnitudes from 1e-4 up to 1e16, otherwise ``<digits>e<sign><exp>`` with at
    least two exponent digits. Starts from Spark's round-trip text of the double (``8.3E7``) and
    moves the decimal point.
    """
    return let(value, _exposition_number)


def _shortest(size: Column) -> Column:
    """Text of a number that isn't negative, with the fewest digits that read back exactly. Spark's own
    text sometimes has more; then 15 or 16 digits do, or one for the very smallest numbers."""
    text = size.cast("string")
    fewer = [F.format_string(f"%.{n}E", size) for n in (0, 14, 15)]
    return F.when((F.length(text) > 16) | ((size > 0) & (size < 1e-320)), F.coalesce(*[F.when(t.cast("double") == size, t) for t in fewer], text)).otherwise(text)


def _exposition_number(value: Column) -> Column:
    return let(F.when(F.isnan(value) | F.abs(value).isin(float("inf")), 0.0).otherwise(F.abs(value)),
               lambda size: let(_shortest(size), lambda text: _with_text(value, text)))


def _with_text(value: Column, text: Column) -> Column:
    sign = F.when(value.cast("string").startswith("-"), F.lit("-")).otherwise(F.lit(""))
    parts = F.split(text, "E")
    exp = parts.getItem(1).cast("int")
    digits = F.regexp_replace(F.regexp_replace(parts.getItem(0), r"\.", ""), r"(?<=.)0+$", "")
    n = F.length(digits)
    p = exp + 1
    zero = F.lit(0)
    plain = (F.when(p >= n, F.concat(digits, F.repeat(F.lit("0"), F.greatest(p - n, zero)),
                                     F.lit(".0")))
             .when(p > 0, F.concat(F.substr(digits, F.lit(1), p), F.lit("."),
                                   F.substr(digits, p + 1)))
             .otherwise(F.concat(F.lit("0."), F.repeat(F.lit("0"), F.greatest(-p, zero)), digits)))
    rest = F.substr(digits, F.lit(2))
    scientific = F.concat(F.substr(digits, F.lit(1), F.lit(1)),
                          F.when(rest != "", F.concat(F.lit("."), rest)).otherwise(F.lit("")),
                          F.lit("e"), F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
                          F.when(F.abs(exp) < 10, F.lit("0")).otherwise(F.lit("")), F.abs(exp).cast("string"))
    body = (F.when(~text.contains("E"), text)
            .when((exp >= -4) & (exp < 16), plain)
            .otherwise(scientific))
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(value), F.lit("NaN"))
            .when(value == F.lit(float("inf")), F.lit("+Inf"))
            .when(value == F.lit(float("-inf")), F.lit("-Inf"))
            .otherwise(F.concat(sign, body)))


def label_escape(text: Column) -> Column:
    """Escape backslash, double quote and newline for a label value."""
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"),
                                             '"', r'\\"'), "\n", r"\\n")

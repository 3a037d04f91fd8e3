"""Numeric expressions: text-to-number rules, JSON alias picking and number text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with an optional point and fraction, optional exponent,
# surrounded by optional white space.
NUMERIC_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"


def text_to_double(text: Column) -> Column:
    """Numeric text to a double; anything else (NaN, 'n/a', '1,234.5', '') is NULL."""
    return F.when(text.rlike(NUMERIC_TEXT), F.trim(text).try_cast("double"))


def finite_or_null(x: Column) -> Column:
    """Turn NaN and infinities into NULL."""
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def safe_div(num: Column, den: Column) -> Column:
    """num / den; NULL when either is NULL, den is 0 or the result is not finite."""
    return finite_or_null(F.try_divide(num, F.when(den != 0, den)))


# --- JSON payload values held as VARIANT --------------------------------------------

_NUMERIC_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def json_kind(v: Column) -> Column:
    """The JSON kind of a variant value: NULL when absent, else its variant type name."""
    return F.when(v.isNotNull(), F.schema_of_variant(v))


def _is_numeric_kind(kind: Column) -> Column:
    return kind.isin(*_NUMERIC_KINDS) | kind.startswith("DECIMAL")


def json_truthy(v: Column) -> Column:
    """Python truthiness of a parsed JSON value: null, false, 0, '' and empties are falsy."""
    kind = json_kind(v)
    return (
        F.when(v.isNull() | (kind == "VOID"), F.lit(False))
        .when(kind == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
        .when(_is_numeric_kind(kind), F.try_variant_get(v, "$", "double") != 0)
        .when(kind == "STRING", F.length(F.try_variant_get(v, "$", "string")) > 0)
        .when(kind.isin("OBJECT<>", "ARRAY<VOID>"), F.lit(False))
        .otherwise(F.lit(True))
    )


def json_to_double(v: Column) -> Column:
    """float() of a JSON value: numbers and booleans convert, numeric text converts,
    anything else (other text, NaN, infinities, objects) is NULL."""
    kind = json_kind(v)
    return finite_or_null(
        F.when(_is_numeric_kind(kind), F.try_variant_get(v, "$", "double"))
        .when(kind == "BOOLEAN", F.try_variant_get(v, "$", "boolean").cast("double"))
        .when(kind == "STRING", text_to_double(F.try_variant_get(v, "$", "string")))
    )


def first_truthy(values: list[Column]) -> Column:
    """The first truthy value, else the last one as it is (Python ``a or b or c``)."""
    out = values[-1]
    for v in reversed(values[:-1]):
        out = F.when(json_truthy(v), v).otherwise(out)
    return out


# --- number text -------------------------------------------------------------------------

_SCI = r"^(-?)(\d+)\.(\d+)E(-?\d+)$"


def plain_number_text(x: Column) -> Column:
    """The shortest decimal text that reads back to the same double, without exponent
    and with at least one digit after the point (``1.5E10`` becomes ``15000000000.0``).
    NULL and non-finite values give NULL."""
    s = x.cast("string")
    sign = F.regexp_extract(s, _SCI, 1)
    int_part = F.regexp_extract(s, _SCI, 2)
    raw_frac = F.regexp_extract(s, _SCI, 3)
    exp = F.regexp_extract(s, _SCI, 4).try_cast("int")
    # The JVM may print one digit more than needed; keep 16 fraction digits when
    # that still reads back to the same double.
    shorter = F.regexp_replace(
        F.round(F.concat(int_part, F.lit("."), raw_frac).try_cast("decimal(38,20)"), 16).cast("string"),
        r"0+$", "",
    )
    shorter_frac = F.regexp_extract(shorter, r"\.(\d*)$", 1)
    reads_back = F.concat(sign, shorter, F.lit("E"), exp.cast("string")).try_cast("double") == F.abs(x) * F.when(
        sign == "-", F.lit(-1.0)).otherwise(F.lit(1.0))
    frac_part = F.when(
        (F.length(raw_frac) > 16) & reads_back & (F.regexp_extract(shorter, r"^(\d+)\.", 1) == int_part),
        F.when(shorter_frac == "", F.lit("0")).otherwise(shorter_frac),
    ).otherwise(raw_frac)
    digits = F.concat(int_part, frac_part)
    n = F.length(digits)
    point = F.length(int_part) + exp
    expanded = (
        F.when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0")))
        .when(point > 0, F.concat(digits.substr(F.lit(1), point), F.lit("."), digits.substr(point + 1, n)))
        .otherwise(F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
    )
    # drop trailing zeros of the fraction but keep at least one digit after the point
    stripped = F.regexp_replace(expanded, r"(\.\d*?\d)0+$", "$1")
    return (
        F.when(x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(None).cast("string"))
        .when(s.rlike(_SCI), F.concat(sign, stripped))
        .otherwise(s)
    )


def plain_number_texts(values: Column) -> Column:
    """``plain_number_text`` over every element of an array of doubles.

    Applying it through one lambda keeps the generated code small when a row has
    many numbers to format.
    """
    return F.transform(values, plain_number_text)


def differs(a: Column, b: Column) -> Column:
    """Whether two values differ beyond rounding, since sums of the same values in another
    order may differ in the last digits; two NULLs are equal, one is not."""
    equal = F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b))
    return ~F.coalesce(equal, a.isNull() & b.isNull())

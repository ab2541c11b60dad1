"""Column expressions that turn typed-in text into numbers and keys.

All of them are plain Spark SQL expressions (``translate``, ``try_cast``, ``CASE``), so they
run inside whole-stage code generation and never depend on the session's ANSI setting: malformed
input becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
)

# The characters of a signed decimal number with an optional exponent: "-3.5", ".5", "5.", "+2.5E-1".
NUMBER_CHARACTERS = "0123456789.+-eE"
# The special values a number field may carry, compared in lower case.
NAN_TEXTS = ("nan", "+nan", "-nan")
POSITIVE_INFINITY_TEXTS = ("inf", "+inf", "infinity", "+infinity")
NEGATIVE_INFINITY_TEXTS = ("-inf", "-infinity")
# The characters a key written as an integer or a plain decimal number may contain.
KEY_CHARACTERS = "0123456789.+-"
# The white space characters stripped from both ends of a field: space, tab, line feed,
# vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"

INTEGRAL_TYPES = (ByteType, ShortType, IntegerType, LongType)


def strip_space(text: Column) -> Column:
    """Remove white space at both ends (tabs and line breaks included, unlike ``trim``)."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def parse_number_text(text: Column) -> Column:
    """Parse one text field as a double, reading every comma as a decimal point.

    Surrounding white space is ignored. Signed decimal and exponent forms, NaN and Infinity parse;
    anything else (``'n/a'``, ``'5 g'``, ``'1,234.5'``, ``'<0.5'``, ``''``) is NULL. ``'12,5'``
    gives 12.5 and ``'1,234'`` gives 1.234.

    Over the characters of decimal numbers, ``try_cast`` accepts exactly the signed decimal and
    exponent forms, so no regular expression is needed.
    """
    t = strip_space(F.replace(text, F.lit(","), F.lit(".")))
    lower = F.lower(t)
    return (
        F.when(F.translate(t, NUMBER_CHARACTERS, "") == "", t.try_cast(DoubleType()))
        .when(lower.isin(*NAN_TEXTS), F.lit(float("nan")))
        .when(lower.isin(*POSITIVE_INFINITY_TEXTS), F.lit(float("inf")))
        .when(lower.isin(*NEGATIVE_INFINITY_TEXTS), F.lit(float("-inf")))
        .otherwise(F.lit(None).cast(DoubleType()))
    )


def number_status(present: Column, parsed: Column, low: float, high: float) -> Column:
    """Classify a field: ``null`` (no value given), ``unparseable``, ``out_of_range`` or ``valid``."""
    return (
        F.when(~present, F.lit("null"))
        .when(parsed.isNull(), F.lit("unparseable"))
        .when(parsed.between(low, high), F.lit("valid"))
        .otherwise(F.lit("out_of_range"))
    )


def parse_key_text(text: Column) -> Column:
    """Turn a typed-in key into a 64-bit integer.

    The text is trimmed; an integer or decimal number is truncated toward zero (``'12.0'`` gives
    12, ``'.5'`` gives 0, ``'-3.9'`` gives -3). NULL, empty text, junk, exponent forms and values
    outside the 64-bit range give NULL.

    Written without regular expressions: over the characters ``0-9 . + -`` the double grammar
    that ``try_cast`` accepts is exactly a signed integer or decimal number, so the character
    check plus that cast validates the text, and the part before the point is the key.
    """
    t = strip_space(text)
    numeric = (F.translate(t, KEY_CHARACTERS, "") == "") & t.try_cast(DoubleType()).isNotNull()
    whole = F.substring_index(t, ".", 1)
    no_digits = whole.isin("", "+", "-")
    return F.when(numeric, F.when(no_digits, F.lit(0).cast(LongType())).otherwise(whole.try_cast(LongType())))


def to_key(column: Column, source_type: DataType) -> Column:
    """Coerce a key column of any type to bigint; anything that is no number, or overflows, is NULL.

    Fractions are truncated toward zero, as text keys are by ``parse_key_text``.
    """
    if isinstance(source_type, LongType):
        return column
    if isinstance(source_type, INTEGRAL_TYPES):
        return column.cast(LongType())
    if isinstance(source_type, StringType):
        return parse_key_text(column)
    return column.try_cast(LongType())


def to_feature(column: Column, source_type: DataType) -> Column:
    """Coerce one feature column to double.

    Doubles pass unchanged and integers widen. Any other type is read through its text form with
    commas as decimal points, so a float 0.1 stays 0.1 and a boolean becomes NULL.
    """
    if isinstance(source_type, DoubleType):
        return column
    if isinstance(source_type, INTEGRAL_TYPES):
        return column.cast(DoubleType())
    return parse_number_text(column.cast(StringType()))

"""String helpers: line splitting, formatting and label lookup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class names of the flower model, in class-index order 0, 1, 2.
FLOWER_CLASSES = ("setosa", "versicolor", "virginica")


def split_lines(content: Column) -> Column:
    """Split text into lines ending at \\n, \\r\\n or the end of the text.

    A missing final line end never merges lines, a trailing line end does not
    produce an empty last line, and empty text gives an empty array. A lone
    \\r inside a line is kept as text.
    """
    body = F.regexp_replace(content, r"\r?\n\z", "")
    return F.when(
        content.isNull() | (content == ""), F.array().cast("array<string>")
    ).otherwise(F.split(body, r"\r?\n", -1))


def line_count(content: Column) -> Column:
    """Number of lines as defined by :func:`split_lines`."""
    return F.size(split_lines(content)).cast("long")


def utf8_length(content: Column) -> Column:
    """Length of a string in UTF-8 bytes."""
    return F.octet_length(content).cast("long")


def array_first(arr: Column) -> Column:
    """First element of an array; null for a null or empty array."""
    return F.get(arr, 0)


def int_key(c: Column) -> Column:
    """A text key read as an integer; text that is not an integer gives null."""
    return c.try_cast("int")


def decode_label(prediction: Column, names: tuple[str, ...] = FLOWER_CLASSES) -> Column:
    """Map a numeric class (0.0, 1.0, ...) to its name; other values give null."""
    pairs = []
    for index, name in enumerate(names):
        pairs += [F.lit(float(index)), F.lit(name)]
    return F.try_element_at(F.create_map(*pairs), prediction.cast("double"))


def shortest_double_text(c: Column) -> Column:
    """A double written as the shortest decimal that reads back to it, with at
    least one digit after the point (``5.0``, ``0.2``, ``0.0001``).

    Spark's double-to-string cast already yields round-trip digits but switches to
    scientific notation (``1.0E-4``) for very small or large values; there the decimal
    point is moved within the text, so no digit is lost at any size.
    """
    text = c.cast("string")
    sign = F.regexp_extract(text, r"^-?", 0)
    digits = F.concat(
        F.regexp_extract(text, r"^-?(\d)\.", 1), F.regexp_replace(F.regexp_extract(text, r"\.(\d+)E", 1), r"^0$", "")
    )
    exponent = F.regexp_extract(text, r"E(-?\d+)$", 1).try_cast("int")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    whole = F.rpad(digits, exponent + 1, "0")
    fraction = F.substring(digits, exponent + 2, F.length(digits))
    large = F.concat(sign, whole, F.lit("."), F.when(fraction == "", F.lit("0")).otherwise(fraction))
    return F.when(exponent < 0, small).when(exponent >= 0, large).otherwise(text)

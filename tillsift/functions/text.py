"""Whitespace trimming and missing-value normalization for source text."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, char_length, lit, octet_length, substring, when

# Case-sensitive sentinel that the source uses for missing values.
MISSING_MARKER = "NULL"

# Code points with the Unicode White_Space property. Spark's `trim` only strips ASCII spaces.
_WHITE_SPACE_CODE_POINTS = (
    *range(0x0009, 0x000E),
    *(0x0020, 0x0085, 0x00A0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODE_POINTS))


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    # Trimming by character set is slow, so skip it when both ends are visible ASCII.
    last_byte = substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(b"!", b"~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def normalize_optional(text: Column) -> Column:
    """Trim text and map the missing marker to null. Blanks are kept so they fail parsing later."""
    # Referencing the trim twice in the condition makes codegen extract it into its own method. With
    # `nullif`, the whole row's code goes in one method, which the JVM won't JIT above 8,000 bytes.
    trimmed = trim_whitespace(text)
    return when(trimmed.isNotNull() & (trimmed != MISSING_MARKER), trimmed)


def normalize_required(text: Column) -> Column:
    """Trim text and map empty strings and the missing marker to null."""
    trimmed = trim_whitespace(text)
    return when((trimmed != "") & (trimmed != MISSING_MARKER), trimmed)


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or only whitespace."""
    return trim_whitespace(text) == ""


def has_non_ascii(text: Column) -> Column:
    """Return whether the text contains a code point above 127."""
    return octet_length(text) != char_length(text)

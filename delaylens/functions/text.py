"""Column expressions for decoding file contents and sanitizing file names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    collate,
    decode,
    is_valid_utf8,
    lit,
    lower,
    nullif,
    replace,
    substr,
    when,
)

# Replacements for characters that are unsafe in file names.
FILE_NAME_REPLACEMENTS = {
    " ": "_",
    "/": "_",
    ",": "",
    "ä": "ae",
    "ö": "oe",
    "ü": "ue",
    "à": "a",
    "é": "e",
    "è": "e",
}

_BYTE_ORDER_MARK = "\ufeff"


def decode_text(content: Column) -> Column:
    """Decode bytes as UTF-8 and strip any byte order mark. Fall back to Latin-1 for invalid UTF-8."""
    text = content.cast("string")
    without_bom = when(
        text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    return when(is_valid_utf8(text), without_bom).otherwise(
        decode(content, "ISO-8859-1")
    )


def file_safe(name: Column) -> Column:
    """Lowercase ``name`` and replace characters that are unsafe in file paths."""
    # Use the Unicode collation so that lowercasing does not depend on the JVM locale.
    sanitized = collate(lower(collate(name, "UNICODE")), "UTF8_BINARY")
    for character, replacement in FILE_NAME_REPLACEMENTS.items():
        sanitized = replace(sanitized, lit(character), lit(replacement))
    return sanitized


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))

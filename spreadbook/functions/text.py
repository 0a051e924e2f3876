"""Text and time expressions: HTML cell cleaning, ISO times, JSON validity."""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_UTC = "yyyy-MM-dd'T'HH:mm:ss'Z'"

# Characters of the standard named references; a fixed space counts as a space.
NAMED_CHARACTERS = {name: chr(code) for name, code in name2codepoint.items()} | {"nbsp": " ", "apos": "'"}
REFERENCE_OR_TEXT = r"&#?[0-9A-Za-z]+;|&|[^&]+"


def iso_utc(ts: Column) -> Column:
    """Timestamp as ``yyyy-MM-ddTHH:mm:ssZ`` text (session zone is UTC)."""
    return F.date_format(ts, ISO_UTC)


def parse_utc(text: Column) -> Column:
    """ISO-8601 text such as ``2020-09-12T15:55:00Z`` to a timestamp; junk gives null."""
    return text.try_cast("timestamp")


def decode_entities(text: Column) -> Column:
    """Decode HTML character references, decimal, hexadecimal and named, in one pass.

    An escaped reference such as ``&amp;lt;`` becomes the text ``&lt;``; unknown names stay.
    """
    names = F.create_map(*[F.lit(part) for pair in NAMED_CHARACTERS.items() for part in pair])

    def decoded(piece: Column) -> Column:
        number = F.regexp_extract(piece, r"^&#([0-9]{1,7});$", 1)
        digits = F.regexp_extract(piece, r"^&#[xX]([0-9a-fA-F]{1,6});$", 1)
        code = F.when(number != "", F.conv(number, 10, 16)).when(digits != "", F.upper(digits))
        char = F.decode(F.unhex(F.lpad(code, 8, "0")), "UTF-32")
        named = F.try_element_at(names, F.regexp_extract(piece, r"^&([0-9A-Za-z]+);$", 1))
        return F.when(piece.startswith("&"), F.coalesce(char, named, piece)).otherwise(piece)

    pieces = F.regexp_extract_all(text, F.lit(REFERENCE_OR_TEXT), 0)
    return F.when(text.contains("&"), F.array_join(F.transform(pieces, decoded), "")).otherwise(text)


def clean_cell(raw: Column) -> Column:
    """Cell text: inner tags stripped, entities decoded, trimmed, empty as null."""
    no_tags = F.regexp_replace(raw, r"<[^>]*>", "")
    return F.nullif(F.regexp_replace(decode_entities(no_tags), r"^\s+|\s+$", ""), F.lit(""))


def is_json_array(text: Column) -> Column:
    """True when the text is a well-formed JSON array."""
    return F.json_array_length(text).isNotNull()


def is_json_object(text: Column) -> Column:
    """True when the text is a well-formed JSON object."""
    return F.json_object_keys(text).isNotNull()

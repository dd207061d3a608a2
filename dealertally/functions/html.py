"""Extract lines of text from HTML using Spark's built-in string functions."""

from __future__ import annotations

import functools
import html
import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

_MARKUP_PATTERN = "(?is)" + "|".join(
    [
        r"<!--.*?(?:-->|\z)",
        r"<(script|style)(?=[\s/>]).*?(?:</\1\s*>|\z)",
        r"""</?[a-z](?:=\s*"[^"]*+"|=\s*'[^']*+'|[^<>])*+>""",
        r"<[!?][^<>]*+>",
    ]
)
_ENTITY_PATTERN = r"^&(#[0-9]+|#[xX][0-9a-fA-F]+|[a-zA-Z][a-zA-Z0-9]*);"


@functools.cache
def _build_entity_lookup() -> str:
    """Build a JSON lookup of all named entities and the numeric references that HTML treats as Windows-1252.

    Spark map lookups are linear scans, so entries are sorted to put common characters first.
    """
    entity_map = {name[:-1]: text for name, text in html5.items() if name.endswith(";")}
    entity_map |= {
        str(code_point): html.unescape(f"&#{code_point};")
        for code_point in range(128, 160)
    }
    return json.dumps(dict(sorted(entity_map.items(), key=lambda entry: entry[1])))


def _decode_entity(entity: Column) -> Column:
    """Decode an entity such as ``amp``, ``#39`` or ``#x27``. Return null for an unknown name."""
    # Eight digits already exceed the maximum code point, so any further digits can be ignored.
    digits = F.regexp_extract(entity, r"^#[xX]?0*(\w{1,8})", 1)
    code_point = (
        F.when(entity.ilike("#x%"), F.conv(digits, 16, 10))
        .otherwise(digits)
        .try_cast("bigint")
    )
    entity_map = F.from_json(F.lit(_build_entity_lookup()), "map<string,string>")
    is_valid_code_point = code_point.between(1, 0x10FFFF) & ~code_point.between(
        0xD800, 0xDFFF
    )
    decoded_char = F.when(
        is_valid_code_point,
        F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32"),
    )
    return F.coalesce(
        F.try_element_at(entity_map, F.coalesce(code_point.cast("string"), entity)),
        decoded_char.when(code_point.isNotNull(), "\N{REPLACEMENT CHARACTER}"),
    )


def decode_entities(text: Column) -> Column:
    """Decode named and numeric entities in a single pass, so ``&amp;lt;`` becomes ``&lt;``."""

    def decode_leading_entity(segment: Column) -> Column:
        character = _decode_entity(F.regexp_extract(segment, _ENTITY_PATTERN, 1))
        return F.coalesce(
            F.concat(character, F.substr(segment, F.instr(segment, ";") + 1)), segment
        )

    return F.array_join(F.transform(F.split(text, "(?=&)"), decode_leading_entity), "")


def text_lines(markup: Column | str) -> Column:
    """Extract visible text as trimmed, non-empty lines, treating tags, scripts and comments as line breaks."""
    text = decode_entities(F.regexp_replace(markup, _MARKUP_PATTERN, "\n"))
    stripped = F.transform(
        F.split(text, r"\R"),
        lambda line: F.regexp_extract(line, r"(?Us)\S(?:.*\S)?", 0),
    )
    return F.array_remove(stripped, "")

"""Column expressions for URLs and HTML that run entirely in the JVM."""

import string
from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.llm.html_tree import BLOCK_TAGS, RAW_TAGS

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>?"""
_LINE_BREAK_TAGS = "|".join([*BLOCK_TAGS, "br", "hr"])
_INVISIBLE_MARKUP = (
    rf"(?is)<(?:!--.*?(?:-->|\z)|({'|'.join(RAW_TAGS)})[\s>].*?(?:</\1\s*>|\z)"
    rf"|(?!/?(?:{_LINE_BREAK_TAGS})[\s/>])[/!?]?[a-z]{_ATTRIBUTES})"
)
_TAG = rf"</?[a-zA-Z]{_ATTRIBUTES}"
_CHARACTER_REFERENCE = r"^(#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z0-9]{2,8});"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is no ``://``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1)
    return lower_ascii(host)


def url_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``, or an empty string if there is no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def visible_text(html: Column) -> Column:
    """Extract all visible text, including menus and footers, as one trimmed line per block."""
    single_line = F.replace(F.coalesce(html, F.lit("")), F.lit("\n"), F.lit(" "))
    blocks = F.split(F.regexp_replace(single_line, _INVISIBLE_MARKUP, ""), _TAG)
    lines = F.array_remove(
        F.transform(blocks, lambda block: F.btrim(block, F.lit(" \t\r\f"))), ""
    )
    return _decode_references(F.array_join(lines, "\n"))


def _decode_references(text: Column) -> Column:
    """Decode numeric character references and HTML 4 named entities; leave others unchanged."""
    # Map lookups are linear scans, so put the most common entities (lowest code points) first.
    entities = sorted(
        {**name2codepoint, "apos": ord("'")}.items(), key=lambda entry: entry[1]
    )
    code_points = F.expr(
        f"map({', '.join(f'{name!r}, {code_point}' for name, code_point in entities)})"
    )

    def decode_segment(segment: Column) -> Column:
        name = segment["name"]
        code_point = (
            F.when(
                name.rlike("^#[xX]"),
                F.conv(F.substr(name, F.lit(3)), 16, 10).cast("int"),
            )
            .when(name.startswith("#"), F.substr(name, F.lit(2)).cast("int"))
            .otherwise(F.try_element_at(code_points, name))
        )
        is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
        character = F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")
        rest = F.substr(segment["text"], F.length(name) + 2)
        original_text = F.concat(F.lit("&"), segment["text"])
        return F.when(is_valid, F.concat(character, rest)).otherwise(original_text)

    def parse_segment(segment: Column) -> Column:
        return F.struct(
            segment.alias("text"),
            F.regexp_extract(segment, _CHARACTER_REFERENCE, 1).alias("name"),
        )

    # Prepend a space so the first segment, which has no preceding ampersand, is not decoded.
    segments = F.transform(F.split(F.concat(F.lit(" "), text), "&"), parse_segment)
    return F.substr(F.array_join(F.transform(segments, decode_segment), ""), F.lit(3))

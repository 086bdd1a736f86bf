"""Serialize and parse the two word count formats: ``word<TAB>3`` and ``('word', 3)``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum number of digits in a BIGINT. Callers that know their count range may allow fewer.
BIGINT_DIGITS = 19

# Control characters and their escape sequences inside a quoted word.
CONTROL_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}

_BACKSLASH = "\\"


def format_tab_line(word: Column, count: Column) -> Column:
    """Format a word count as ``word<TAB>count``, without quoting."""
    return F.concat(word, F.lit("\t"), count.cast("string"))


def is_tab_line(line: Column, max_digits: int = BIGINT_DIGITS) -> Column:
    """Check whether the untrimmed ``line`` is a non-empty word, one tab and an unsigned BIGINT."""
    matches_format = line.rlike(rf"\A[^\t]++\t\d{{1,{max_digits}}}\z")
    return matches_format & tab_line_parts(line)["n"].isNotNull()


def tab_line_parts(line: Column) -> dict[str, Column]:
    """Extract ``word`` and ``n`` from a line that :func:`is_tab_line` accepts."""
    return {
        "word": F.substring_index(line, "\t", 1),
        "n": F.substring_index(line, "\t", -1).try_cast("bigint"),
    }


def format_tuple_line(word: Column, count: Column) -> Column:
    """Format a word count as ``('word', count)``.

    A word that contains single quotes but no double quotes is double-quoted to avoid escaping them.
    """
    escaped = _apply_replacements(word, {_BACKSLASH: _BACKSLASH * 2, **CONTROL_ESCAPES})
    quoted = F.when(
        word.contains("'") & ~word.contains('"'),
        F.concat(F.lit('"'), escaped, F.lit('"')),
    ).otherwise(
        F.concat(F.lit("'"), _apply_replacements(escaped, {"'": r"\'"}), F.lit("'"))
    )
    return F.concat(F.lit("("), quoted, F.lit(", "), count.cast("string"), F.lit(")"))


def trim_line(line: Column) -> Column:
    """Strip leading and trailing spaces and tabs from ``line``."""
    return F.btrim(line, F.lit(" \t"))


def is_tuple_line(line: Column, max_digits: int = BIGINT_DIGITS) -> Column:
    """Check whether a trimmed ``line`` is a tuple of a quoted word and an unsigned BIGINT.

    Both single and double quotes are accepted.
    """
    # Possessive quantifiers keep the matcher from recursing once per character of a long word.
    quoted_pattern = "|".join(
        rf"{q}[^{q}\\]*+(?:\\[^\n][^{q}\\]*+)*+{q}" for q in "'\""
    )
    matches_format = line.rlike(rf"\A\((?:{quoted_pattern}), \d{{1,{max_digits}}}\)\z")
    return matches_format & tuple_line_parts(line)["n"].isNotNull()


def tuple_line_parts(line: Column) -> dict[str, Column]:
    """Extract the unescaped ``word`` and ``n`` from a line that :func:`is_tuple_line` accepts."""
    count_suffix = F.substring_index(line, " ", -1)
    escaped = line.substr(
        F.lit(3), F.length(line) - F.length(count_suffix) - len("('', ")
    )
    return {
        "word": F.when(line.contains(_BACKSLASH), _unescape(escaped)).otherwise(
            escaped
        ),
        "n": F.substring_index(count_suffix, ")", 1).try_cast("bigint"),
    }


def _unescape(text: Column) -> Column:
    """Unescape backslashes, quotes and control characters, leaving other escapes unchanged."""
    # Lines never contain a line feed, so it is safe to use in a placeholder that protects decoded
    # backslashes from the later replacements.
    placeholder = _BACKSLASH + "\n"
    control_chars = {escape: character for character, escape in CONTROL_ESCAPES.items()}
    return _apply_replacements(
        text,
        {
            _BACKSLASH * 2: placeholder,
            r"\'": "'",
            r"\"": '"',
            **control_chars,
            placeholder: _BACKSLASH,
        },
    )


def _apply_replacements(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text

"""Split text into lines and words, preserving case, punctuation and Unicode forms."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separators other than the space: tab, line feed, carriage return and form feed.
# Vertical tabs and Unicode spaces are not separators, so the regex class \s would be wrong.
OTHER_SEPARATORS = "\t\n\r\f"

_LINE_END = r"\r\n|\r|\n"
_LETTER_MARK_OR_NUMBER = r"[\p{L}\p{M}\p{N}]"


def normalize_separators(text: Column) -> Column:
    """Replace every separator in ``text`` with a space."""
    # Plain replacements and a one-character split are faster than any regular expression.
    for separator in OTHER_SEPARATORS:
        text = F.replace(text, F.lit(separator), F.lit(" "))
    return text


def whitespace_words(text: Column) -> Column:
    """Split ``text`` on separators and return the non-empty tokens in order."""
    return F.array_remove(single_space_words(normalize_separators(text)), "")


def single_space_words(line: Column) -> Column:
    """Split ``line`` on single spaces, keeping empty tokens. Tabs are not separators."""
    return F.split(line, " ")


def lines_of(text: Column) -> Column:
    """Split ``text`` into lines as a file reader would. Returns null for null or empty text."""
    without_trailing_newline = F.regexp_replace(text, rf"(?:{_LINE_END})\z", "")
    return F.when(text != "", F.split(without_trailing_newline, _LINE_END))


def folded(word: Column) -> Column:
    """Lowercase ``word`` and trim it to its first and last Unicode letter, mark or number.

    The result may be empty.
    """
    trimmed = F.regexp_extract(
        word, f"(?s){_LETTER_MARK_OR_NUMBER}(?:.*{_LETTER_MARK_OR_NUMBER})?", 0
    )
    # Under the default collation, lower() would depend on each executor's locale.
    return F.collate(F.lower(F.collate(trimmed, "UNICODE")), "UTF8_BINARY")

"""Cleaning and tokenization of post text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"\p{IsWhite_Space}"
NOT_SPACE = r"\P{IsWhite_Space}"
LETTER_OR_DIGIT = r"[\p{L}\p{N}]"

# Patterns for any HTML tag and for the tags that mark line breaks in a post.
_HTML_TAG_PATTERN = r"<[^>]+>"
_LINE_BREAK_PATTERN = r"<(?i:/p|br|br/|br /)>"

# The basic HTML entities. The ampersand comes last to avoid double decoding.
_HTML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&apos;": "'",
    "&amp;": "&",
}


def strip_html(content: Column) -> Column:
    """Remove HTML tags, leaving other text unchanged; null becomes an empty string."""
    return F.regexp_replace(F.coalesce(content, F.lit("")), _HTML_TAG_PATTERN, "")


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of Unicode whitespace to a single space and trim the result."""
    # The pattern skips single plain spaces, which avoids nearly all replacements.
    return F.trim(F.regexp_replace(text, f"{SPACE}(?:{SPACE}+|(?<! ))", " "))


def normalize_text(content: Column) -> Column:
    """Convert post HTML to a single line of plain text.

    Unlike `strip_html`, this separates adjacent paragraphs with a space and decodes entities:
    `<p>a</p><p>b &amp; c</p>` becomes `a b & c`.
    """
    text = strip_html(
        F.regexp_replace(F.make_valid_utf8(content), _LINE_BREAK_PATTERN, " ")
    )
    for entity, character in _HTML_ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return normalize_whitespace(text)


def is_blank(text: Column) -> Column:
    """Return true for null, empty or whitespace-only text."""
    return text.isNull() | ~text.rlike(NOT_SPACE)


def words(text: Column) -> Column:
    """Lowercase the text and extract its runs of Unicode letters and digits, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"{LETTER_OR_DIGIT}+"), 0)


def split_sentences(text: Column) -> Column:
    """Split after `.`, `!`, `?` or an ellipsis when followed by whitespace or an uppercase letter.

    The uppercase rule is needed because stripping HTML joins paragraphs without a space.
    """
    return F.split(text, rf"(?<=[.!?…])(?={SPACE}|\p{{Lu}})")


def count_char(text: Column, char: str) -> Column:
    """Count the occurrences of an ASCII character in the text."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(char)))

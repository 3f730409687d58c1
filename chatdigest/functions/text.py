"""Text expressions: white space classes, timestamps, transcripts and words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space, as a Java/RE2 character-class body: tab to carriage
# return, space, next line, no-break space, ogham space mark, en quad to hair
# space, line separator, paragraph separator, narrow no-break space, medium
# mathematical space and ideographic space.
WHITE_SPACE_CLASS = (
    r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# The 29 characters for which Python's str.isspace() is true: Unicode
# White_Space plus the four information separators U+001C to U+001F.
PYTHON_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A word for the extractive method: four or more Unicode letters in a row.
WORD_PATTERN = r"(\p{L}{4,})"

# The cue appended to a transcript to ask for a summary.
SUMMARY_CUE = "\nTl;Dr:"

NULL_TEXT = "None"


def strip_python_space(text: Column) -> Column:
    """Remove leading and trailing characters that Python's strip() removes."""
    return F.btrim(text, F.lit(PYTHON_SPACE_CHARS))


def is_blank(text: Column) -> Column:
    """True when the text is empty or holds only Unicode white space."""
    return text.rlike(rf"^[{WHITE_SPACE_CLASS}]*\z")


def render_timestamp(ts: Column) -> Column:
    """Timestamp as ``yyyy-MM-dd HH:mm:ss.ffffff``, without the fraction on a whole second.

    This is how Python prints a datetime, which is the form request logs use.
    """
    full = F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.regexp_replace(full, r"\.000000$", "")


def parse_log_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with an optional 1-6 digit fraction, as UTC.

    Anything else, including impossible calendar dates, gives null.
    """
    shape = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
    return F.when(text.rlike(shape),
                  F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]")))


def message_line(message: Column) -> Column:
    """One transcript line: ``[date]author: content``; null fields print as None."""
    return F.concat(
        F.lit("["), F.coalesce(render_timestamp(message["date"]), F.lit(NULL_TEXT)),
        F.lit("]"), F.coalesce(message["author"], F.lit(NULL_TEXT)),
        F.lit(": "), F.coalesce(message["content"], F.lit(NULL_TEXT)),
    )


def format_message_lines(chat: Column) -> Column:
    """Transcript lines of a chat array, in array order."""
    return F.transform(chat, lambda m: F.coalesce(
        message_line(m), F.lit(f"[{NULL_TEXT}]{NULL_TEXT}: {NULL_TEXT}")))


def build_prompt(chat: Column) -> Column:
    """The model prompt: transcript lines joined by newlines, then the summary cue."""
    return F.concat(F.array_join(format_message_lines(chat), "\n"), F.lit(SUMMARY_CUE))


def words(content: Column) -> Column:
    """Distinct lower-cased runs of four or more letters; empty for null content."""
    runs = F.regexp_extract_all(F.coalesce(content, F.lit("")), F.lit(WORD_PATTERN), F.lit(1))
    return F.array_distinct(F.transform(runs, lambda w: F.lower(w)))

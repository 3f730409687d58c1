"""Summary command recognition and argument validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import WHITE_SPACE_CLASS

DEFAULT_COMMAND = "!summarize"

# Largest message count a command may ask for: the largest 32-bit signed int.
MAX_COUNT = 2147483647


def _quoted(command: str) -> str:
    return r"\Q" + command + r"\E"


def command_pattern(command: str = DEFAULT_COMMAND) -> str:
    """Content that starts with the command name, then white space or the end."""
    return rf"^{_quoted(command)}(?:[{WHITE_SPACE_CLASS}]|\z)"


def argument_pattern(command: str = DEFAULT_COMMAND) -> str:
    """Captures the first run of non-white-space characters after the command."""
    ws = WHITE_SPACE_CLASS
    return rf"^{_quoted(command)}[{ws}]+([^{ws}]+)"


def command_filter(content: Column, command: str = DEFAULT_COMMAND) -> Column:
    """Filter condition for command messages (null for null content).

    The prefix test is a plain ``startsWith`` so Spark pushes it into the
    Parquet scan, where row groups without any command can be skipped.
    """
    return content.startswith(command) & content.rlike(command_pattern(command))


def is_command(content: Column, command: str = DEFAULT_COMMAND) -> Column:
    """True for messages that invoke the command; false for null content."""
    return F.coalesce(command_filter(content, command), F.lit(False))


def command_argument(content: Column, command: str = DEFAULT_COMMAND) -> Column:
    """The raw argument of a command message, or null when none follows."""
    arg = F.regexp_extract(content, argument_pattern(command), 1)
    return F.when(arg != "", arg)


def is_valid_count(argument: Column, max_n: int | None = None) -> Column:
    """1 to 10 ASCII digits with a value that fits a 32-bit signed int (and,
    when ``max_n`` is given, is at most ``max_n``)."""
    digits = argument.rlike(r"^[0-9]{1,10}\z")
    bound = MAX_COUNT if max_n is None else min(max_n, MAX_COUNT)
    value = F.when(digits, argument.try_cast("bigint"))
    return F.coalesce(digits & (value <= F.lit(bound)), F.lit(False))


def message_count(argument: Column, max_n: int | None = None) -> Column:
    """The requested count for a valid argument, else null."""
    return F.when(is_valid_count(argument, max_n), argument.try_cast("bigint").cast("int"))


def rejection_reason(argument: Column, max_n: int | None = None) -> Column:
    """Why a command is invalid: missing, too_large or not_digits; null if valid."""
    return (F.when(argument.isNull(), F.lit("missing"))
            .when(is_valid_count(argument, max_n), F.lit(None).cast("string"))
            .when(argument.rlike(r"^[0-9]+\z"), F.lit("too_large"))
            .otherwise(F.lit("not_digits")))

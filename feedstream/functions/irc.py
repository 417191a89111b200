"""Column expressions over raw IRC protocol lines (RFC 1459 framing).

Everything here is a JVM-side regular expression, so decoding stays inside
whole-stage code generation and runs the same in batch and streaming plans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ':' PREFIX ' ' PRIVMSG ' ' TARGET ' :' MESSAGE; the command ignores case and the
# message keeps every remaining character, line terminators included.
PRIVMSG_PATTERN = r"^(?::([^ ]*) )?(?i:PRIVMSG) ([^ ]+) :((?s:.*))"

# General line: optional ':' PREFIX, a command word of letters or three digits,
# middle parameters, and an optional trailing parameter after ' :'. The possessive
# repeat keeps lines with very many parameters from overflowing the stack.
CONTROL_PATTERN = (
    r"^(?::([^ ]*) +)?([A-Za-z]+|[0-9]{3})(?= |$)((?: +[^ :][^ ]*+)*+)(?: +(:(?s:.*)))? *$"
)

# mIRC colour (U+0003 with up to two digits, optionally ',' and up to two more)
# and the single-character style codes bold, reset, reverse, italic, underline.
FORMATTING_PATTERN = "\u0003(?:[0-9]{1,2}(?:,[0-9]{1,2})?)?|[\u0002\u000f\u0016\u001d\u001f]"

# Commands named after the event they signal; the key is the upper-case command.
NAMED_COMMANDS = ["JOIN", "PART", "QUIT", "KICK", "MODE", "NICK", "NOTICE", "PING", "TOPIC", "INVITE"]


def is_privmsg(line: Column) -> Column:
    return F.coalesce(line.rlike(PRIVMSG_PATTERN), F.lit(False))


def privmsg_target(line: Column) -> Column:
    return F.regexp_extract(line, PRIVMSG_PATTERN, 2)


def privmsg_message(line: Column) -> Column:
    return F.regexp_extract(line, PRIVMSG_PATTERN, 3)


def strip_formatting(text: Column) -> Column:
    """Delete colour and style codes in one left-to-right pass; nothing else changes."""
    return F.regexp_replace(text, FORMATTING_PATTERN, "")


def control_fields(line: Column) -> dict[str, Column]:
    """Prefix, command, first middle parameter and trailing parameter of an IRC line."""
    matched = F.coalesce(line.rlike(CONTROL_PATTERN), F.lit(False))
    prefix = F.regexp_extract(line, CONTROL_PATTERN, 1)
    command = F.regexp_extract(line, CONTROL_PATTERN, 2)
    middle = F.regexp_extract(line, CONTROL_PATTERN, 3)
    trailing = F.regexp_extract(line, CONTROL_PATTERN, 4)
    has_prefix = line.startswith(":")
    first_middle = F.regexp_extract(middle, r"^ +([^ ]+)", 1)
    return {
        "matched": matched,
        "command": command,
        "nick": F.when(has_prefix, F.split(prefix, "!", 2).getItem(0)),
        "target": F.when(first_middle != "", first_middle),
        "detail": F.when(trailing != "", F.substring(trailing, 2, 1 << 30)),
    }


def control_kind(command: Column) -> Column:
    upper = F.upper(command)
    numeric = command.rlike("^[0-9]{3}$")
    code = F.when(numeric, command.cast("int"))
    kind = F.when(upper == "ERROR", "error").when(numeric & code.between(400, 599), "error")
    kind = kind.when(numeric, "reply")
    for name in NAMED_COMMANDS:
        kind = kind.when(upper == name, name.lower())
    return kind.otherwise("unknown")

"""Column expressions that decode one wiki edit notice.

A stripped notice reads ``[[TITLE]] FLAGS URL * USER * (SIZE) SUMMARY``. The
grammar is a regular-expression search with greedy groups, so text before
``[[`` is ignored and separators inside a summary shift the fields exactly as
the feed's own decoder does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The edit-notice grammar; groups are title, flags, url, user, size token, summary.
EDIT_PATTERN = r"\[\[(.*)\]\]\s(.*)\s(.*)\s\*\s(.*)\s\*\s\(\+?(.\d*)\)\s(.*)"

EDIT_GROUPS = ["title", "flags", "diffUrl", "user", "size_token", "summary"]

# The same search as one anchored match: a lazy prefix finds the leftmost start,
# the rest of the text is consumed after the match. No group can hold a line
# feed (Java's '.' excludes it), so the six groups are emitted joined by '\n'
# and split apart again: one regular-expression pass instead of six.
EDIT_ANCHORED = "^(?s:.*?)" + EDIT_PATTERN + "(?s:.*)$"
EDIT_JOINED = "\n".join(f"${i}" for i in range(1, len(EDIT_GROUPS) + 1))

# Flag values of the six edit booleans, from lowest to highest bit.
FLAG_BITS = [("isMinor", 1), ("isNew", 2), ("isUnpatrolled", 4), ("isBotEdit", 8),
             ("isSpecial", 16), ("isTalk", 32)]

# Characters in the flags token that set each boolean (case-sensitive).
FLAG_LETTERS = {"isMinor": "M", "isNew": "N", "isUnpatrolled": "!", "isBotEdit": "B"}

# Title prefixes that mark special pages and article talk pages.
SPECIAL_PREFIX = "Special:"
TALK_PREFIX = "Talk:"

SIGNED_INT_PATTERN = r"^[+-]?[0-9]+$"

IPV4_PATTERN = (r"^(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
                r"(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}$")
IPV6_PATTERN = r"^(?=(?:[^:]*:){2})[0-9A-Fa-f:]+$"


def is_edit_notice(text: Column) -> Column:
    return F.coalesce(text.rlike(EDIT_PATTERN), F.lit(False))


def edit_group(text: Column, name: str) -> Column:
    return F.regexp_extract(text, EDIT_PATTERN, EDIT_GROUPS.index(name) + 1)


def edit_groups_joined(text: Column) -> Column:
    """The six groups of a matching notice joined by line feeds; a non-matching text comes back unchanged."""
    return F.regexp_replace(text, EDIT_ANCHORED, EDIT_JOINED)


def edit_groups(text: Column) -> Column:
    """All six groups of a matching notice as an array, from a single regex evaluation."""
    return F.split(edit_groups_joined(text), "\n", len(EDIT_GROUPS))


def byte_diff(token: Column) -> Column:
    """Signed 32-bit value of a size token, null unless it is sign-and-digits in range."""
    return F.when(token.rlike(SIGNED_INT_PATTERN), token.try_cast("int"))


def flag_booleans(flags: Column, title: Column) -> dict[str, Column]:
    out = {name: flags.contains(letter) for name, letter in FLAG_LETTERS.items()}
    out["isSpecial"] = title.startswith(SPECIAL_PREFIX)
    out["isTalk"] = title.startswith(TALK_PREFIX)
    return out


def flag_code(booleans: dict[str, Column]) -> Column:
    """The single flag value: each true boolean overwrites the earlier one, so the highest wins."""
    code = F.lit(0)
    for name, bit in FLAG_BITS:
        code = F.when(booleans[name], F.lit(bit)).otherwise(code)
    return code


def flag_mask(booleans: dict[str, Column]) -> Column:
    mask = F.lit(0)
    for name, bit in FLAG_BITS:
        mask = mask + F.when(booleans[name], F.lit(bit)).otherwise(F.lit(0))
    return mask


def arrival_time(received_ms: Column) -> Column:
    """Receive time as a timestamp, kept to the millisecond; never the wall clock."""
    return F.timestamp_millis(received_ms)


def is_address(user: Column) -> Column:
    """True when an editor name is an IPv4 or IPv6 address rather than an account."""
    return user.rlike(IPV4_PATTERN) | user.rlike(IPV6_PATTERN)


def namespace_of(title: Column) -> Column:
    """Text before the first ':' when it follows at least one character, else ''."""
    return F.regexp_extract(title, r"^([^:]+):", 1)

"""Plain one-machine versions of the text operators, to compare results with."""

from __future__ import annotations

import hashlib
import re


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def copies(rows: list[tuple]) -> dict:
    groups: dict[str, list] = {}
    for doc_id, text in rows:
        groups.setdefault(lowered(text), []).append(doc_id)
    return {(doc_id, max(ids), len(ids), digest(text)) for text, ids in groups.items() for doc_id in ids}


def contamination(docs: list[tuple], items: list[tuple], length: int = 10) -> dict:
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows: dict[tuple, set] = {}
    for item_id, text in items:
        words = word.findall(lowered(text))
        for i in range(max(len(words) - length, 0) + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + length]), set()).add(str(item_id))
    result = {}
    for doc_id, text in docs:
        words = word.findall(lowered(text))
        hit, found = set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if ids := windows.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    found |= ids
        result[doc_id] = (len(words), len(hit), len(found), digest(",".join(sorted(found))), bool(hit))
    return result


def personal_data(text: str | None) -> list[tuple]:
    text, spans = text or "", []

    def luhn(digits: str) -> bool:
        doubled = [int(d) * 2 if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    formats = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(d := re.sub(r"[ -]", "", m)) <= 19 and luhn(d)),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
    ]
    for kind, pattern, holds in formats:
        spans += [(kind, m.start(), m.end()) for m in re.finditer(pattern, text) if holds(m[0])]
    return spans

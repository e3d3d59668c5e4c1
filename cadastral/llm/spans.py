"""Marked passages of a text: their digest, their listing, their removal."""

from __future__ import annotations

import hashlib

Span = tuple[str, int, int]  # kind, start, end in code points, end exclusive


def listing(spans: list[Span], kinds: tuple[str, ...]) -> str:
    """``kind:start:end``, comma-joined, by start and then by the order of ``kinds``."""
    order = {kind: i for i, kind in enumerate(kinds)}
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in
                    sorted(spans, key=lambda span: (span[1], order[span[0]], span[2])))


def digest(spans: list[Span], kinds: tuple[str, ...]) -> str:
    """SHA-256 of the listing, in lower-case hex."""
    return hashlib.sha256(listing(spans, kinds).encode()).hexdigest()


def masked(text: str, spans: list[Span]) -> str:
    """The text with each marked passage replaced by ``[KIND]``; overlapping passages count as one."""
    parts, end = [], 0
    for kind, start, stop in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= end:
            parts += [text[end:start], f"[{kind.upper()}]"]
        end = max(end, stop)
    return "".join(parts) + text[end:]

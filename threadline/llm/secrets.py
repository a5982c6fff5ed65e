"""Find secrets by known forms and by sliding-window entropy.

Known forms are assignments to names such as ``password``, cloud access keys
and long hexadecimal strings.  Beyond them, every long run of key characters is
a candidate: a window slides over it, and the Shannon entropy of the window is
kept up to date from the counts of the character that enters and the one that
leaves.  A run whose windows reach the limit of its character class is a span,
unless the allow-list covers it.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("assign", "access", "hex", "entropy")

_EITHER = "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in "password|passwd|secret|token|api_?key")
_ASSIGN = re.compile(rf"(?:{_EITHER})[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}")

WINDOW = 20
#: Bits per character from which a window of the class counts as random.
LIMITS = {"hex": 3.0, "mixed": 3.5, "letters": 3.7}
#: A segment of a path, link or hyphenated name: a number, or one word with digits before or after it.
_SEGMENT = r"(?:[0-9]{1,8}|[0-9]{0,3}(?:[A-Z]?[a-z]{1,19}|[A-Z]{1,19})[0-9]{0,4})"
#: Whole candidates that are never secrets: numbers, paths of plain segments, and random-looking but public identifiers.
ALLOWED = (
    r"[0-9_+/-]+",
    rf"[/_+-]*(?:{_SEGMENT}[/_+-]+)+{_SEGMENT}?",
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"ABCDEFGHIJKLMNOPQRSTUVWXYZ.*",
)

_TERM = np.arange(WINDOW + 1) * np.log2(np.maximum(np.arange(WINDOW + 1), 1))
_STEP = np.diff(_TERM).tolist()


def character_class(run: str) -> str:
    if run.isalpha():
        return "letters"
    return "hex" if re.fullmatch(r"[0-9a-fA-F]+", run) else "mixed"


def highest_entropy(run: str, enough: float = np.inf) -> float:
    """Largest entropy in bits per character over the windows of ``run``; stops once it reaches ``enough``."""
    counts: dict[str, int] = {}
    total, lowest = 0.0, np.inf  # total: sum of n * log2(n) over the counts of the window
    for i, new in enumerate(run):
        if i >= WINDOW:
            old = run[i - WINDOW]
            counts[old] -= 1
            total -= _STEP[counts[old]]
        n = counts.get(new, 0)
        total += _STEP[n]
        counts[new] = n + 1
        if i >= WINDOW - 1 and total < lowest:
            lowest = total
            if np.log2(WINDOW) - lowest / WINDOW >= enough:
                break
    return float(np.log2(WINDOW) - lowest / WINDOW)


def find_spans(text: str, allowed: re.Pattern) -> list[tuple[int, int, int]]:
    """Spans of all kinds as (start, number of the kind, end), in order; code points, end exclusive."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    for m in _CANDIDATE.finditer(text):
        run = m[0]
        limit = LIMITS[character_class(run)]
        if highest_entropy(run, limit) >= limit and not allowed.fullmatch(run):
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _any_of(patterns: tuple[str, ...]) -> re.Pattern:
    return re.compile("|".join(f"(?:{x})" for x in patterns) or r"(?!)")


def secret_spans(text: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """All spans of ``text``: an array of ``kind``, ``start`` and ``end`` by start, then in the order of ``KINDS``.

    Positions are code points, ``end`` exclusive.  Null and empty texts have none.  Spans of different
    kinds may overlap.  ``allowed`` are patterns of whole candidates that the entropy rule leaves alone;
    known forms are always reported.
    """
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    pattern = _any_of(allowed)

    @F.arrow_udf(T.ArrayType(span))
    def spans(column: pa.Array) -> pa.Array:
        found = [find_spans(x.as_py() or "", pattern) for x in column]
        flat = [x for own in found for x in own]
        values = pa.StructArray.from_arrays(
            [pa.array([KINDS[x[1]] for x in flat], pa.string()), pa.array([x[0] for x in flat], pa.int64()), pa.array([x[2] for x in flat], pa.int64())],
            ["kind", "start", "end"],
        )
        return pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)]).astype(np.int32), values)

    return spans(text)


def without_secrets(text: Column, allowed: tuple[str, ...] = ALLOWED, mark: str = "[secret]") -> Column:
    """``text`` with every stretch that :func:`secret_spans` covers replaced by ``mark``; null stays null."""
    pattern = _any_of(allowed)

    @F.arrow_udf(T.StringType())
    def redact(column: pa.Array) -> pa.Array:
        return pa.array([blot(x.as_py(), pattern, mark) for x in column], pa.string())

    return redact(text)


def blot(text: str | None, allowed: re.Pattern, mark: str) -> str | None:
    spans = find_spans(text or "", allowed)
    if not spans:
        return text
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:]

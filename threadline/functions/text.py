"""Text expressions evaluated inside the JVM (no Python UDFs).

Word characters are Unicode letters, digits and underscore everywhere in the
library, and white space is the full Unicode white-space set, so results do
not depend on the regex engine's ASCII defaults.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: ASCII controls \t\n\v\f\r, file/group/record/unit
# separators, NEL, no-break space, ogham space, the U+2000 block spaces, line
# and paragraph separators, narrow no-break, medium mathematical and ideographic
# space.
WS_CLASS = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
#: The same characters one by one.
WS_CHARS = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
WORD_CLASS = r"[\p{L}\p{N}_]"
WORD_RUN = WORD_CLASS + "+"
LONG_WORD_RUN = WORD_CLASS + "{2,}"
LEADING_MENTION = r"^@" + WORD_RUN + WS_CLASS + "*"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(col_of(c), F.lit(WS_CHARS))


def normalize_ws(c: Column | str) -> Column:
    """Collapse every white-space run to one space, then trim."""
    collapsed = F.regexp_replace(col_of(c), WS_CLASS + "+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def is_blank(c: Column | str) -> Column:
    """True for NULL or white-space-only text."""
    return F.coalesce(F.length(strip(c)) == 0, F.lit(True))


def word_tokens(c: Column | str) -> Column:
    """Maximal runs of word characters of the lower-cased text, repeats kept; [] for NULL."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(col_of(c)), F.lit(WORD_RUN), 0),
        F.array().cast("array<string>"),
    )


def long_word_tokens(c: Column | str) -> Column:
    """Runs of two or more word characters of the lower-cased text; [] for NULL."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(col_of(c)), F.lit(LONG_WORD_RUN), 0),
        F.array().cast("array<string>"),
    )


def drop_words(tokens: Column, words: list[str]) -> Column:
    """Remove every token that is in ``words`` (order and repeats of the rest kept)."""
    if not words:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(sorted(set(words))))


def with_bigrams(tokens: Column) -> Column:
    """Unigrams followed by every adjacent pair joined by one space."""

    def extended(words: Column) -> Column:
        n = F.size(words)
        left = F.slice(words, 1, F.greatest(n - 1, F.lit(0)))
        right = F.slice(words, 2, F.greatest(n - 1, F.lit(0)))
        pairs = F.zip_with(left, right, lambda a, b: F.concat(a, F.lit(" "), b))
        return F.concat(words, F.coalesce(pairs, F.array().cast("array<string>")))

    # As the argument of a function, the tokens are worked out once and not for each use.
    return F.transform(F.array(tokens), extended)[0]


def ascii_ratio(c: Column | str) -> Column:
    """Share of code points below 128; 0.0 for empty text."""
    text = col_of(c)
    total = F.length(text)
    ascii_len = F.length(F.regexp_replace(text, r"[^\x00-\x7F]", ""))
    return F.when(total > 0, ascii_len / total).otherwise(F.lit(0.0)).cast("double")


def strip_leading_mention(c: Column | str) -> Column:
    """Remove one leading ``@handle`` and the white space after it, then strip."""
    return strip(F.regexp_replace(col_of(c), LEADING_MENTION, ""))


def whitespace_words(c: Column | str) -> Column:
    """Split on white-space runs, dropping empty pieces."""
    return F.filter(F.split(col_of(c), WS_CLASS + "+"), lambda w: w != "")


_ESCAPE = re.compile(r"(\\\\)|\\([bdws])")


def java_pattern(pattern: str) -> str:
    """Make a rule pattern match case-insensitively with Unicode word characters.

    Rule tables are written with ``\\b`` / ``\\w`` / ``\\d`` / ``\\s`` in the
    usual Unicode-aware sense.  Java's defaults are ASCII, so the escapes are
    expanded into explicit Unicode classes (``\\b`` becomes a boundary between a
    word and a non-word character), and the whole pattern gets the
    case-insensitive, Unicode-case flags.
    """
    boundary = f"(?:(?<={WORD_CLASS})(?!{WORD_CLASS})|(?<!{WORD_CLASS})(?={WORD_CLASS}))"
    table = {"b": boundary, "d": r"\p{Nd}", "w": WORD_CLASS, "s": WS_CLASS}

    def repl(m: re.Match) -> str:
        if m.group(1):
            return m.group(1)
        return table[m.group(2)]

    return "(?iu)" + _ESCAPE.sub(repl, pattern)


def matches(c: Column | str, pattern: str) -> Column:
    """Rule match anywhere in the text, case-insensitive; NULL text gives false."""
    return F.coalesce(col_of(c).rlike(java_pattern(pattern)), F.lit(False))


def literal_pattern(text: str) -> str:
    """A Java regex matching ``text`` literally."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"

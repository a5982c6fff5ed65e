"""Token counts per section of a document, from one encoding of the whole text.

Encoding sections apart would split tokens that the model sees as one.  So the
whole document is encoded once, the byte length of every token gives its span,
and spans are matched with the sections they fall into.  A token that crosses a
border counts for the section that holds most of its bytes, the earlier one if
two hold as many.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadline.llm.words import slices, text_buffer

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space too long for the look-ahead of ``SPLIT``, whose stack grows with it.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


@lru_cache(maxsize=1)
def encoder(path: str):
    """The encoding of a rank file, and the byte length of each token."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    lengths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
    lengths[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), lengths


def tokens(encoding, text: str) -> list[int]:
    """Token ids of a text, also where it holds very long white space."""
    out, at = [], 0
    for space in LONG_SPACE.finditer(text):
        # The last character before a word belongs to what follows, as in SPLIT.
        end = space.end() - (space.end() < len(text))
        out += encoding.encode_ordinary(text[at : space.start()]) + encoding._encode_single_piece(text[space.start() : end])
        at = end
    return out + encoding.encode_ordinary(text[at:])


def attribute(lengths: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Tokens per section, for the byte lengths of all tokens and the ``sections + 1`` borders of the sections."""
    ends = np.cumsum(lengths)
    starts = ends - lengths
    first = np.searchsorted(borders, starts, side="right") - 1
    last = np.searchsorted(borders, ends, side="left") - 1
    for token in np.flatnonzero(last > first):
        own = np.arange(first[token], last[token] + 1)
        held = np.minimum(borders[own + 1], ends[token]) - np.maximum(borders[own], starts[token])
        first[token] = own[held.argmax()]
    return np.bincount(first, minlength=len(borders) - 1)


def _count(name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, lengths = encoder(SparkFiles.get(name))
        for batch in slices(batches, "text"):
            data, offsets = text_buffer(batch.column("text"))
            docs, rows = [], []
            for i, (at, end) in enumerate(zip(offsets[:-1], offsets[1:])):
                own = data[at:end]
                borders = np.append(np.flatnonzero(own == 10) + 1, len(own))
                borders = np.unique(np.insert(borders, 0, 0)) if len(own) else np.array([0, 0])
                found = tokens(encoding, own.tobytes().decode())
                counts = attribute(lengths[found], borders) if found else np.zeros(1, np.int64)
                letters = np.concatenate([[0], np.cumsum((own & 0xC0) != 0x80)])[borders]
                docs.append(np.full(len(counts), i))
                rows.append(np.stack([np.arange(len(counts)), letters[:-1], letters[1:], counts, np.full(len(counts), len(found))]))
            columns = [batch.column("doc_id").take(pa.array(np.concatenate(docs))), *map(pa.array, np.concatenate(rows, axis=1))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "section", "start", "end", "tokens", "doc_tokens"])

    return run


def section_token_counts(docs: DataFrame, ranks: str) -> DataFrame:
    """Count the tokens of every line of every document.

    Args:
        docs: ``doc_id`` and ``text``; other columns are ignored.
        ranks: file of token ranks of a byte-level encoding.  Spark ships it to the executors.

    Returns:
        One row per section, a line with the line feed that ends it: ``doc_id``, ``section`` (from 0),
        ``start`` and ``end`` in code points, ``tokens`` and ``doc_tokens``.  The tokens of a document's
        sections add up to ``doc_tokens``.  Null and empty texts are one empty section with 0 tokens.
    """
    docs.sparkSession.sparkContext.addFile(ranks)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(_count(os.path.basename(ranks)), "doc_id long, section long, start long, end long, tokens long, doc_tokens long")

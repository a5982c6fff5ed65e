"""Pattern packing against whole encodings, the lower bound of sequences, and hand-made histograms."""

import os

import numpy as np
import pyarrow as pa
import pytest

from threadline.llm.pattern_packing import best_fit, filling_patterns, joined_sequences, pack_by_patterns, plan
from threadline.llm.spaced import SpacedEncoder

# Made-up texts: white space of all kinds, nulls, repeated rows, one far longer than a sequence.
TEXTS = [
    (1, "It's a  test\n\nof  　 odd\x85 spaces "), (2, None), (3, ""), (4, " \t\n"), (5, "été 12 34, it's over!\r\n"), (6, "x" * 3000),
    (7, " ".join(f"word{i * i % 977}" for i in range(4000))), (8, "short one"), (8, "short one"), (None, "no id"), (9, "\n" * 5000 + "end"),
]


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR names no tokenizers")
    return os.path.join(folder, "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def docs(spark):
    # "length", "part" and "place" clash with names that the operator uses inside.
    return spark.createDataFrame([(*row, 1, 2, 3) for row in TEXTS], "doc_id long, text string, length int, part int, place int").repartition(3)


def encoded(path, text):
    from tokenizers import Tokenizer

    return [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 0]


def test_pieces_join_to_whole_encodings(docs, tokenizer):
    rows = pack_by_patterns(docs, tokenizer, longest=256).collect()
    for i, text in TEXTS:
        own = sorted((r.piece, r.start, r.length, bytes(r.ids)) for r in rows if r.doc_id == i)
        want = np.array(encoded(tokenizer, text), "<u4").tobytes()
        repeats = 2 if i == 8 else 1
        assert b"".join(x[3] for x in own) == want * repeats
        assert all(x[2] == 256 for x in own if x[0] > 0)
        assert repeats > 1 or [x[1] for x in own] == [sum(y[2] for y in own[:k]) for k in range(len(own))]


def test_sequences_are_gapless_and_few(docs, tokenizer):
    pieces = pack_by_patterns(docs, tokenizer, longest=256)
    rows = pieces.collect()
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    total = sum(r.length for r in rows)
    assert max(ends.values()) <= 256 and len(ends) <= -(-total // 256) + 1
    joined = joined_sequences(pieces).collect()
    assert {r.sequence_id: len(r.ids) // 4 for r in joined} == ends
    assert all(sum(r.lengths) == ends[r.sequence_id] for r in joined)


def test_empty_table(docs, tokenizer):
    assert pack_by_patterns(docs.where("doc_id < 0"), tokenizer).count() == 0


def test_patterns_fill_a_sequence():
    got = {tuple(x) for x in filling_patterns(12, np.array([2, 3, 5, 6, 7, 12])).tolist()}
    assert got == {(12, 0, 0), (7, 5, 0), (7, 3, 2), (6, 6, 0), (6, 3, 3), (5, 5, 2)}


@pytest.mark.parametrize("seed", range(6))
def test_plans_use_every_document_once(seed):
    random = np.random.default_rng(seed)
    longest = [16, 64, 512, 512, 512, 2048][seed]
    lengths = np.minimum(random.lognormal(np.log(longest / 4), 0.8, [5, 300, 40, 3000, 30000, 20000][seed]).astype(int) + 1, longest)
    histogram = np.bincount(lengths, minlength=longest + 1)
    for sequences in (plan(histogram, longest), best_fit(histogram, longest)):
        used = np.zeros_like(histogram)
        for own, repeats in sequences:
            assert sum(own) <= longest and repeats > 0
            np.add.at(used, list(own), repeats)
        assert (used == histogram).all()
        assert sum(n for _, n in sequences) <= -(-lengths.sum() // longest) * 1.01 + 2


def test_pieces_encode_like_whole_texts(tokenizer):
    random = np.random.default_rng(3)
    parts = [" ", "  ", "\n", "\t", " ", "　", " ", "a", "word", "it's", "'s", "12", "é", "â€", "!?", "\x85", "\x1c", "日本", "́", "\r\n", "<|endoftext|>"]
    texts = ["".join(random.choice(parts, random.integers(0, 12))) for _ in range(3000)]
    ids, totals = SpacedEncoder(tokenizer).encode(pa.array(texts), 0)
    assert np.split(ids, np.cumsum(totals)[:-1])[-1][-1] == 0
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer).encode_batch(texts, add_special_tokens=False)
    assert [x.tolist() for x in np.split(ids, np.cumsum(totals)[:-1])] == [[*x.ids, 0] for x in whole]

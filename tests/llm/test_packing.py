"""Packing: every token is placed once, and nearly all room is used."""

import random
import tracemalloc
import zlib

import numpy as np
from tokenizers import Tokenizer

from tablesmith.llm.packing import GROUP_TOKENS, _pieces, balanced_windows, pack_documents, read_tokenizer, token_ids, windows_within

ODD = ["", "İstanbul ΑΣ Σ ſ ŉ ǅ", "á éx ́b", "<|endoftext|>hi a<b", "日本語 テスト ½ ²",
       "x\xa0y\x1cz\x85q", "don't I'll 'S it'S", "À Ĳ ĳ ß ẞ × ÷ ·", "😀😀 ok", "\x00 \x7f", "ĿŀŁ ª º µ Å"]


def test_ids_are_those_of_the_tokenizer():
    tokenizer, encode = Tokenizer.from_str(read_tokenizer()), token_ids(read_tokenizer())
    for text in ODD:
        assert np.frombuffer(encode(text.encode()), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_windows_are_balanced_and_within_capacity():
    draw = random.Random(1)
    sizes = [draw.randint(1, 50) for _ in range(200)]
    window, sums = balanced_windows(sizes, 7)
    assert sums.tolist() == [sum(s for s, w in zip(sizes, window) if w == k) for k in range(7)]
    assert sums.max() - sums.min() <= 2
    window = windows_within([7, 7, 7], 10)  # two windows would do by their sum, but not whole
    assert sorted(window.tolist()) == [0, 1, 2]
    assert windows_within([], 10).tolist() == []


def test_a_full_group_of_empty_texts_takes_little_memory():
    end = np.array([1], "<u4").tobytes()
    tracemalloc.start()
    rows, sequences = _pieces([(i, end) for i in range(GROUP_TOKENS)], 0, 2048)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(rows) == GROUP_TOKENS and sequences == 256 and peak < 300e6


def test_many_sizes_take_little_memory():
    tracemalloc.start()
    _, sums = balanced_windows([3] * 20_000, 500)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sums.tolist() == [120] * 500 and peak < 30e6


def test_every_token_is_placed_once(spark):
    draw = random.Random(3)
    rows = [(i, " ".join(draw.choices("alpha beta, gamma. Delta".split(), k=draw.choice([0, 5, 90, 700])))) for i in range(80)]
    rows += [(200 + i, t) for i, t in enumerate(ODD)] + [(300, None), (300, "again"), (None, "none")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, part string, offset int")
    pieces = pack_documents(docs.repartition(3), read_tokenizer(), capacity=256).collect()
    tokenizer = Tokenizer.from_str(read_tokenizer())
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t in rows if i != 300}
    placed, sequences = {}, {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        if p.doc_id != 300:
            assert zlib.crc32(ids[p.doc_id][p.start:p.start + p.length].tobytes()) == p.ids_crc32
            assert p.doc_tokens == len(ids[p.doc_id])
            placed.setdefault(p.doc_id, []).append((p.start, p.length))
    assert placed.keys() == ids.keys()
    for spans, whole in [(placed[i], len(ids[i])) for i in ids] + [(s, None) for s in sequences.values()]:
        end = 0
        for start, length in sorted(spans):
            assert start == end and length > 0
            end += length
        assert end == whole if whole else end <= 256
    assert sum(p.length for p in pieces) > 0.9 * 256 * (len(sequences) - 3)


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), read_tokenizer()).count() == 0

"""Near copies against a comparison of all fingerprints."""

import random

import numpy as np
import xxhash

from tablesmith.llm.components import connected_components
from tablesmith.llm.simhash import _linked, _copies, near_copies, pa


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    of = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if of[a] < of[b] and linked(a, b):
                    of[b], changed = of[a], True
    return of


def test_same_as_comparing_all(spark):
    draw = random.Random(2)
    base = [[draw.choice("abcdefghij") * draw.randint(1, 4) for _ in range(120)] for _ in range(6)]
    rows = [(900, None), (901, ""), (902, " \n"), (903, "É a B"), (904, "É A b"), (905, "one Two three four")]
    for i in range(90):
        words = list(draw.choice(base))
        for _ in range(draw.randrange(4)):
            words[draw.randrange(120)] = "Changed"
        rows.append((i, " ".join(words)))
    bits = {i: plain_fingerprint(t) for i, t in rows}
    expected = plain_components(sorted(bits), lambda a, b: (bits[a] ^ bits[b]).bit_count() <= 4)
    assert 20 < len(set(expected.values())) + 15 < 100
    docs = spark.createDataFrame([(*r, "x", 5) for r in rows], "doc_id long, text string, bits string, node int")
    found = {r.doc_id: (r.bits % (1 << 64), r.component_id) for r in near_copies(docs.repartition(3)).collect()}
    assert found == {i: (bits[i], expected[i]) for i in bits}


def test_anchors_miss_no_link():
    rng = np.random.default_rng(4)
    bits = rng.integers(-(1 << 63), 1 << 63, 3000)
    pairs = []
    for i in range(0, 3000, 2):
        flips = rng.choice(64, rng.integers(1, 7), replace=False)
        bits[i + 1] = bits[i] ^ int(np.bitwise_xor.reduce(np.array([1], np.int64) << flips))
        if len(flips) <= 4:
            pairs.append((i, i + 1))
    batch = pa.RecordBatch.from_arrays([pa.array(bits), pa.array(np.arange(3000))], ["bits", "node"])
    copies = pa.Table.from_batches(_copies([batch])).sort_by("anchor").combine_chunks()
    for size in (97, 10**6):  # anchors also go on from one batch to the next
        links = pa.Table.from_batches(_linked(4)(iter(copies.to_batches(size))))
        assert sorted({tuple(sorted(x.values())) for x in links.to_pylist()}) == pairs


def test_large_groups_are_connected(spark):
    near = [sum(1 << b for b in range(64) if b in (i % 8, 8 + i // 8 % 8, 16 + i // 64)) for i in range(500)]
    batch = pa.RecordBatch.from_arrays([pa.array(near), pa.array(range(500))], ["bits", "node"])
    copies = pa.Table.from_batches(_copies([batch])).sort_by("anchor")
    links = pa.Table.from_batches(_linked(4)(iter(copies.to_batches()))).to_pylist()
    found = connected_components(spark.createDataFrame([(x["a"], x["b"]) for x in links], "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == dict.fromkeys(range(500), 0)


def test_repeated_rows_missing_ids_and_long_chains(spark):
    text = "some words that are all equal here"
    docs = spark.createDataFrame([(4, text), (4, text), (3, text), (None, text), (None, "other")], "doc_id long, text string")
    assert sorted(str((r.doc_id, r.component_id)) for r in near_copies(docs).collect()) == [
        "(3, 3)", "(4, 3)", "(4, 3)", "(None, 3)", "(None, None)"]
    chain = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    assert {r.node: r.component for r in connected_components(chain).collect()} == {
        **dict.fromkeys(range(61), 0), 100: 100, 101: 100}
    assert near_copies(docs.limit(0)).count() == 0

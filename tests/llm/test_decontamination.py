"""Benchmark items hidden in documents, with and without replaced words."""

import random
from itertools import combinations

from tablesmith.llm import decontamination
from tablesmith.llm.decontamination import benchmark_overlaps


def test_finds_items_with_replaced_words_and_nothing_else(spark):
    draw = random.Random(1)
    word = lambda: draw.choice("the of and".split()) if draw.random() < 0.4 else f"w{draw.randrange(4000)}"
    passage = lambda n: [word() for _ in range(n)]
    items = {i: passage(draw.randint(12, 50)) for i in range(30)}
    docs, expected = [], set()
    for d in range(300):
        words = passage(draw.randrange(120))
        if d % 3 == 0:
            item = draw.randrange(30)
            copy = [w.upper() + "," for w in items[item]]
            if d % 2:
                copy[draw.randrange(len(copy))] = "replaced"
            words += copy + passage(draw.randrange(40))
            expected.add((d, item))
        elif d % 3 == 1:
            words += items[draw.randrange(30)][:7] + passage(20)  # a short common phrase is no leak
        docs.append((d, " ".join(words), "x", 1))
    docs += [(900, None, "", 0), (901, "", "", 0), (902, " ".join(items[3]), "", 0), (902, " ".join(items[3]), "", 0), (None, " ".join(items[4]), "", 0)]
    expected |= {(902, 3), (None, 4)}
    docs = spark.createDataFrame(docs, "doc_id long, text string, item_id string, seed int")
    items = spark.createDataFrame([(i, " ".join(w), 0) for i, w in items.items()] + [(77, None, 0), (78, "too short", 0), (79, "", 0)],
                                  "item_id long, text string, doc_id int")
    found = benchmark_overlaps(docs, items).collect()
    assert len(found) == len(expected)
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert all(r.item_words - r.equal_words <= 1 for r in found)
    assert benchmark_overlaps(docs.limit(0), items).count() == 0
    assert benchmark_overlaps(docs, items.limit(0)).count() == 0


def test_finds_every_accepted_replacement_at_every_position(spark):
    replaced = {m: m // 5 for m in (1, 3, 4, 5, 6, 7, 8, 9, 10, 12, 14, 15)} | {16: 3}
    items = {m: [f"w{m}x{i}" for i in range(m)] for m in replaced}
    docs, expected = [], set()
    for m, most in replaced.items():
        for places in combinations(range(m), most):
            copy = ["other" if i in places else w for i, w in enumerate(items[m])]
            expected.add((len(docs), m))
            docs.append((len(docs), " ".join(["before"] * (len(docs) % 5) + copy + ["after"] * (len(docs) % 3))))
        if m < 15:  # one replaced word more than accepted
            docs.append((len(docs), " ".join(["other"] * (most + 1) + items[m][most + 1:])))
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([(m, " ".join(w)) for m, w in items.items()], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_overlaps(docs, items).collect()} == expected


def test_no_text_is_shuffled_for_each_seed(spark, monkeypatch):
    """With more seeds than may be broadcast, results are the same."""
    monkeypatch.setattr(decontamination, "BROADCAST_SEEDS", 1)
    items = spark.createDataFrame([(i, " ".join(f"i{i}w{k}" for k in range(20))) for i in range(50)], "item_id long, text string")
    docs = spark.createDataFrame([(i, "a b " + " ".join(f"i{i}w{k}" for k in range(20)) + " c") for i in range(60)], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_overlaps(docs, items).collect()} == {(i, i) for i in range(50)}

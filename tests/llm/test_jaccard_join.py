import random
import re

import numpy as np
import pytest

from tablesmith.llm.jaccard_join import may_be_similar, similar_groups, sketch

SCHEMA = "doc_id long, text string, node string, size int"


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def by_hand(rows, size, percent):
    sets = [shingles(r[1], size) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and group[i] != group[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return sorted(((r[0], len(s), smallest[g]) for r, s, g in zip(rows, sets, group)), key=str)


def family(draw, base, copies, most):
    """Copies of a text with up to ``most`` words replaced by words of their own."""
    for i in range(copies):
        words = base[:]
        for at in draw.sample(range(len(words)), draw.randint(0, most)):
            words[at] = f"w{draw.random()}"
        yield " ".join(words[:draw.choice([len(words), len(words) - 2])])


@pytest.mark.parametrize("size, percent", [(4, 85), (2, 60), (3, 100)])
def test_equals_comparing_all_pairs(spark, size, percent):
    draw = random.Random(size)
    vocabulary = [f"v{i}" for i in range(60)]
    passage = [draw.choice(vocabulary) for _ in range(50)]
    texts = [t for n in (12, 40, 90, 200) for t in family(draw, [draw.choice(vocabulary) for _ in range(n)], 40, n // 12 + 1)]
    texts += [" ".join(passage + [draw.choice(vocabulary) for _ in range(draw.randint(0, 30))]) for _ in range(60)]  # one passage in many
    texts += ["a b", "A  b", "b a", "a b c d", "a\x0bb\nC d", "", None, " \t", "İ x", "i̇ x", "a b " * 3000, "a b " * 2000, "c"]
    rows = [(i, t, None, None) for i, t in enumerate(texts)]
    draw.shuffle(rows)
    rows += [rows[0], rows[0], (None, texts[3], "x", 1), (None, "nobody else says this", "x", 1), (None, None, "x", 1), (1, "another text with this id", "x", 1)]
    found = similar_groups(spark.createDataFrame(rows, SCHEMA).repartition(5), size, percent)
    assert sorted((tuple(r) for r in found.collect()), key=str) == by_hand(rows, size, percent)


def test_links_between_components_are_found(spark):
    """A chain: each text is similar to its neighbours only, so most links don't lead to a typical text."""
    words = [f"c{i}" for i in range(300)]
    rows = [(i, " ".join(words[4 * i:4 * i + 80]), None, None) for i in range(50)]
    found = similar_groups(spark.createDataFrame(rows, SCHEMA))
    assert sorted((tuple(r) for r in found.collect()), key=str) == by_hand(rows, 4, 85)


def test_no_documents(spark):
    assert similar_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_sketches_rule_out_no_similar_pair():
    draw = np.random.default_rng(5)
    ruled_out = 0
    for n in [1, 2, 7, 63, 64, 65, 127, 128, 129, 130, 131, 500, 2047, 2050, 9000] * 8:
        a = np.unique(draw.integers(0, 2**63, n).astype(np.uint64))
        for shared in {n, n - n // 13, n - n // 12, n - n // 6, n // 2, 0}:
            b = np.unique(np.concatenate([a[:shared], draw.integers(0, 2**63, draw.integers(0, n // 12 + 2)).astype(np.uint64)]))
            both = len(np.intersect1d(a, b))
            possible = may_be_similar(sketch(a), sketch(b), len(a) + len(b), 85)
            assert possible or 100 * both < 85 * (len(a) + len(b) - both)
            ruled_out += not possible
    assert ruled_out > 100


def test_sketches_rule_out_texts_that_share_half():
    draw = np.random.default_rng(6)
    for n in (60, 400, 5000, 70000):
        a, b = (draw.integers(0, 2**63, n).astype(np.uint64) for _ in "ab")
        b[:n // 2] = a[:n // 2]
        assert not may_be_similar(sketch(a), sketch(b), 2 * n, 85)

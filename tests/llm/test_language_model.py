"""Word counts against plain counting; the byte model against a plain context-tree calculation."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from tablesmith.llm.language_model import score_texts


def held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def plain_tree_score(train, text, depth):
    """log10 probability of a text, by recursion over the contexts of each binary decision."""
    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)

    def decisions(t):
        data = b"\xff" * 7 + b" ".join(tokens(t)[:-1]) + b"\xff"
        for i in range(7, len(data)):
            for bit in range(8):
                yield data[i - depth:i], (bit, data[i] >> 8 - bit), data[i] >> 7 - bit & 1

    for t in train:
        for context, node, one in decisions(t):
            for d in range(depth + 1):
                counts[context[depth - d:], node][one] += 1
                if d:
                    children[context[depth - d + 1:], node].add(context[depth - d:])
    known = {}

    def weighted(context, node):
        if (context, node) not in known:
            zeros, ones = counts[context, node]
            own = math.lgamma(zeros + .5) + math.lgamma(ones + .5) - math.log(math.pi) - math.lgamma(zeros + ones + 1)
            both = own
            if len(context) < depth:
                longer = sum(weighted(c, node)[1] for c in children[context, node])
                top = max(own, longer)
                both = top + math.log((math.exp(own - top) + math.exp(longer - top)) / 2)
            known[context, node] = own, both
        return known[context, node]

    def chance(context, node, d):
        here = context[depth - d:]
        zeros, ones = counts[here, node]
        estimate = (ones + .5) / (zeros + ones + 1)
        if d == depth or not sum(counts.get((context[depth - d - 1:], node), (0, 0))):
            return estimate
        own, both = weighted(here, node)
        share = math.exp(own - both) / 2
        return share * estimate + (1 - share) * chance(context, node, d + 1)

    return sum(math.log10(p if one else 1 - p) for context, node, one in decisions(text) for p in [chance(context, node, 0)])


@pytest.mark.parametrize("depth", [2, 5, 7])
def test_scores(spark, depth):
    draw = random.Random(4)
    parts = "ba ke lo min tu ra so".split()
    text = lambda: " ".join("".join(draw.choices(parts, k=draw.randint(2, 4))) for _ in range(draw.randrange(20)))
    rows = [(i, text().title() if i % 3 else text()) for i in range(60)]
    rows += [(300, None), (301, ""), (302, "É\x00 é\xa0x"), (5, "ba ba"), (5, "ba ba"), (None, "ke")]
    docs = spark.createDataFrame([(*r, 1, "w") for r in rows], "doc_id long, text string, block int, word string")
    train = [t for i, t in rows if not held_out(i)]
    known = Counter(w for t in train for w in tokens(t))
    total = sum(known.values())
    found = score_texts(docs.repartition(3), depth).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[2])
    assert len(found) == len(rows)
    for r, (i, t) in zip(sorted(found, key=key), sorted(rows, key=lambda r: key((r[0], 0, len(tokens(r[1])))))):
        words = tokens(t)
        base = sum(math.log10((known[w] + 0.5) / (total + 0.5 * (len(known) + 1))) for w in words)
        assert (r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            i, held_out(i), len(words), sum(known[w] > 0 for w in words), total)
        assert abs(r.base_score - base) < 1e-6
        if (i or 0) % 7 < 2:
            assert r.score == pytest.approx(plain_tree_score(train, t, depth), rel=1e-4)


def test_order_of_words_matters(spark):
    draw = random.Random(1)
    after = {"red": "cat", "blue": "dog", "old": "fox", "wet": "hen"}
    phrases = [f"{a} {b}" for a, b in after.items()]
    ordered = [" ".join(draw.choices(phrases, k=20)) for _ in range(100)]
    test = next(i for i in range(1000, 2000) if held_out(i))
    mixed = ordered[0].split()
    draw.shuffle(mixed)
    rows = [(i, t) for i, t in enumerate(ordered) if not held_out(i)] + [(test, ordered[0]), (test, " ".join(mixed))]
    scores = [r.score for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string")).where("held_out").collect()]
    assert max(scores) > min(scores) / 2  # scores are negative


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0

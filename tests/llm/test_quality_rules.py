"""Text statistics against plain counting, and rules that find a known boundary."""

import random
import re
from collections import Counter

from tablesmith.llm.quality_rules import FEATURES, judge_documents, learn_rules, text_statistics


def plain(text):
    text = text or ""
    words = [w.decode() for w in text.encode().split()]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    lines = [x for x in text.split("\n") if x.encode().split()]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len({i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}))


def test_statistics_same_as_plain_counting(spark):
    draw = random.Random(1)
    texts = [None, "", " \n\t", "a", "a a", "a a a", "a a a a", "a b c a b c", "x\xa0y é 😀\n\n \nx\xa0y é 😀\r\n", "# | <b> $%&*"]
    texts += ["".join(draw.choice(["a", "b", "c ", " ", "\n", "é", "#", "\x0b"]) for _ in range(draw.randrange(200))) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, w int")
    found = {r.doc_id: tuple(r)[1:6] for r in text_statistics(docs).collect()}
    assert found == {i: plain(t) for i, t in enumerate(texts)}


def test_rules_find_the_boundary_and_no_more():
    draw = random.Random(2)
    rows = []
    for _ in range(900):
        row = {k: draw.random() for k in FEATURES}
        rows.append((row, row["symbols"] > 0.7 and row["marks"] <= 0.5))
    rules = learn_rules(rows)
    caught = [any(all(t.holds(r) for t in rule) for rule in rules) for r, _ in rows]
    assert sum(c != bad for c, (_, bad) in zip(caught, rows)) < 30
    assert learn_rules([(r, draw.random() < 0.2) for r, _ in rows]) == []  # labels without a pattern
    assert learn_rules([]) == [] and learn_rules([(r, False) for r, _ in rows]) == []


def test_judged(spark):
    clean = lambda i: " ".join(f"word{i}x{k}" for k in range(60))
    rows = [(i, clean(i) if i % 2 else clean(i).replace(" ", " ### "), "n") for i in range(120)]
    rows += [(500, None, "n"), (501, "short", "n"), (502, "a b c d " * 30, "n"), (None, clean(7), "n"), (1, clean(1), "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(100)] + [(500, None, 0), (None, 1, 0)],
                                   "doc_id long, quality int, n_words int")
    kept = Counter(r.doc_id for r in judge_documents(docs, labels).where("kept").collect())
    assert kept == Counter([*range(1, 120, 2), None, 1])
    assert judge_documents(docs.limit(0), labels).count() == 0
    assert judge_documents(docs, labels.limit(0)).where("kept").count() == 122

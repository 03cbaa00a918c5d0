"""Passage removal against a plain search of all windows."""

import random

from tablesmith.llm.substring_dedup import WINDOW, remove_repeated_passages

SCHEMA = "doc_id long, text string, at string, anchors string"


def plain(rows):
    """Every window of every document, looked up among those that start earlier."""
    first, out = {}, []
    docs = sorted(((i, (t or "").encode().split()) for i, t, *_ in rows), key=lambda r: r[0])
    for i, words in docs:
        for at in range(len(words) - WINDOW + 1):
            first.setdefault(tuple(words[at:at + WINDOW]), (i, at))
    for i, words in docs:
        gone = set()
        for at in range(len(words) - WINDOW + 1):
            if first[tuple(words[at:at + WINDOW])] != (i, at):
                gone.update(range(at, at + WINDOW))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        out.append((i, len(words), len(gone), kept))
    return sorted(out)


def result(spark, rows):
    df = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(3))
    return sorted(tuple(r) for r in df.collect())


def test_same_as_plain_search(spark):
    draw = random.Random(5)
    word = lambda: draw.choice("añ b c dd e,".split()) + draw.choice(["", "x", " y"])
    passages = [[word() for _ in range(n)] for n in (19, 20, 21, 33, 70)]
    rows = []
    for i in range(60):
        words = []
        for _ in range(draw.randrange(4)):
            words += [word() for _ in range(draw.randrange(30))] + draw.choice(passages)
        rows.append((i, draw.choice([" ", "\n", " \t"]).join(words), "x", None))
    rows += [(100, "same " * 50, "x", "y"), (101, "", None, None), (102, None, None, None), (103, " \n", None, None)]
    expected = plain(rows)
    assert sum(r[2] for r in expected) > 500
    assert result(spark, rows) == expected


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(map(str, range(30)))
    rows = [(1, text, "", ""), (1, text, "", ""), (2, "a " + text, "", "")]
    assert [r[2] for r in result(spark, rows)] == [0, 0, 30]
    df = remove_repeated_passages(spark.createDataFrame([(None, text, "", ""), (7, text, "", "")], SCHEMA))
    assert {r.doc_id: r.n_removed for r in df.collect()} == {7: 0, None: 30}


def test_empty_table(spark):
    assert result(spark, []) == []

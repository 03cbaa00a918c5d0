"""Copied lines against a comparison of all pairs of lines."""

import random
import time

from tablesmith.llm.line_dedup import remove_repeated_lines


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(rows):
    lines = [(i, k, x.split()) for i, t in rows for k, x in enumerate((t or "").split("\n")) if x.split()]
    gone = {(i, k) for n, (i, k, x) in enumerate(lines) for _, _, y in lines[:n]
            if x == y or min(len(x), len(y)) >= 4 and max(len(x), len(y)) >= 5 and len(x) >= 5 and len(y) >= 5 and edits(x, y) <= 1}
    return {i: None if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if (i, k) not in gone) for i, t in rows}


def test_same_as_comparing_all(spark):
    draw = random.Random(3)
    base = [[draw.choice("abcdefgh") + str(draw.randrange(9)) for _ in range(draw.randint(1, 14))] for _ in range(40)]
    rows = []
    for i in range(60):
        lines = []
        for _ in range(draw.randrange(6)):
            x = list(draw.choice(base))
            for _ in range(draw.choice([0, 0, 1, 1, 2])):
                k = draw.randrange(len(x))
                x[k:k + draw.randrange(2)] = [draw.choice("xyz")] * draw.randrange(2)
                x = x or ["z"]
            lines.append(draw.choice([" ", "\t "]).join(x))
        rows.append((i, "\n".join(lines + [""] * draw.randrange(2))))
    rows += [(70, None), (71, ""), (72, " \n\n"), (73, rows[5][1])]
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], "doc_id long, text string, line string, at int")
    found = remove_repeated_lines(docs.repartition(3))
    assert found.columns == ["doc_id", "text", "line", "at", "n_lines", "n_lines_removed"]
    assert {r.doc_id: r.text for r in found.collect()} == plain(rows)


def test_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a\nb"), (1, "a\nb"), (None, "b\nc"), (2, "c")], "doc_id long, text string")
    assert sorted(str(r.text) for r in remove_repeated_lines(docs).collect()) == ["", "a\nb", "a\nb", "c"]
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_templates_and_columns_of_the_same_name(spark):
    rows = [(i, f"your order number n{i} is on its way\nonly here {i}", i, "x") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines int, rest string").repartition(7)
    found = remove_repeated_lines(docs, counts=False)
    assert found.columns == docs.columns
    assert {tuple(r) for r in found.collect()} == {(i, t if i == 0 else t.split("\n")[1], n, x) for i, t, n, x in rows}
    assert {(r.n_lines, r.n_lines_removed) for r in remove_repeated_lines(docs).collect()} == {(2, 0), (2, 1)}


def test_time_grows_with_the_number_of_lines(spark):
    def seconds(lines):
        text = "\n".join(f"a{i} b{i} c{i} d{i} e{i}" for i in range(lines))
        docs = spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string")
        start = time.perf_counter()
        assert sum(r.n_lines_removed for r in remove_repeated_lines(docs).collect()) == lines
        return time.perf_counter() - start

    seconds(100)
    assert seconds(80_000) < 3 * seconds(40_000) + 2

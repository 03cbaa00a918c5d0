"""Held-out accuracy on texts of two kinds."""

import random

from tablesmith.llm.quality_classifier import score_quality, size_differences, trained_dictionary


def test_held_out_accuracy(spark):
    draw = random.Random(1)
    text = lambda good: " ".join("".join(draw.choices("aeioutn", k=5)) + ("" if good else draw.choice(["###", "$$", "!!"])) for _ in range(80))
    rows = [(i, text(i % 2), "x") for i in range(400)] + [(900, None, ""), (901, "", ""), (None, text(1), ""), (3, text(1), "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(i, i % 2, 1) for i in range(400)] + [(900, None, 1)], "doc_id long, quality int, text int")
    found = score_quality(docs, labels).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    new = [r for r in found if r.held_out and r.doc_id < 400]
    assert len(new) > 90 and sum(r.predicted == r.doc_id % 2 for r in new) > 0.97 * len(new)
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert score_quality(docs.limit(0), labels).count() == 0


def test_dictionary_covers_all_texts():
    draw = random.Random(2)
    word = lambda letters: "".join(draw.choices(letters, k=6))
    usual, rare = [word("abcdefgh") for _ in range(300)], [word("stuvwxyz") for _ in range(40)]
    text = lambda words: " ".join(draw.choices(words, k=400)).encode()
    common = [text(usual) for _ in range(300)]
    with_rare = trained_dictionary([text(rare) for _ in range(15)] + common)
    assert size_differences([text(rare)], with_rare, trained_dictionary(common))[0, 0] > 0.05
    assert trained_dictionary([b"one", b"two"]) == b"one\ntwo"

import random
import re
from collections import Counter

import pytest

from tablesmith.llm.collocations import SCORE, collocations

SCHEMA = "doc_id long, text string, lang string, rank int, phrase string"


def by_hand(rows, max_words, min_count, covered, top):
    f, n = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = tuple(re.findall(r"[^ \t]+", piece))
            n[lang] += len(words)
            f.update((lang, words[i:i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    phrases = {k: a for k, a in f.items() if len(k[1]) > 1 and a >= min_count}
    out = {}
    for (lang, p), a in phrases.items():
        if any(lg == lang and len(q) > len(p) and b * 100 >= a * covered and any(q[i:i + len(p)] == p for i in range(len(q)))
               for (lg, q), b in phrases.items()):
            continue
        score, _, left, right = min((10**6 * a * a // (f[lang, p[:k]] * f[lang, p[k:]]), k, f[lang, p[:k]], f[lang, p[k:]])
                                    for k in range(1, len(p)))
        out.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), left, right))
    return {(lang, i, p.decode(), -a, left, right, n[lang], -s)
            for lang, found in out.items() for i, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)}


@pytest.mark.parametrize("max_words, top", [(3, 2000), (4, 5), (2, 2000)])
def test_equals_counting_every_phrase(spark, max_words, top):
    draw = random.Random(max_words)
    words = ["a", "B", "b", "cé", "d-e", "\x0bf", "İ", "g h", "日本", "the", "The"]
    rows = [(i, "".join(draw.choice(words) + draw.choice([" ", "  ", "\t", " ", ", ", ".", "\r\n"]) for _ in range(draw.choice([0, 1, 3, 60]))),
             draw.choice(["en", "fr", None, "und"]), 1, "x") for i in range(120)]
    copied = "one two three four one two three " * 700  # longer than any chunk, and many times the same
    rows += [(None, copied, "en", None, None)] * 12 + [(1, None, "en", 1, ""), (2, "", None, 1, ""), (3, " \t\n. ", "en", 1, "")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = collocations(docs, max_words, min_count=10, covered_percent=50, top=top)
    assert {tuple(r) for r in found.collect()} == by_hand(rows, max_words, 10, 50, top)


def test_counts_past_64_bits_stay_exact(spark):
    a, left, right = 3_000_000_019, 3_000_000_037, 3_000_000_077
    counts = spark.createDataFrame([(a, left, right)], "a long, l long, r long")
    score = counts.selectExpr(SCORE).first()[0]
    assert score == 10**6 * a * a // (left * right)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []

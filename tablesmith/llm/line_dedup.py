"""Remove lines that occur earlier in the corpus, exactly or with one word changed.

Lines are compared word by word. A line is a copy when an earlier line is equal or, from five words
on, one word replaced, inserted or deleted away. Near copies are found through deletion neighbourhoods: every
line emits the hash of itself without each of its words, and lines that share a variant are joined. To
keep this small, only lines that share a half with another different line emit variants: one edit leaves
one half of a line as it was. Each line is paired with the earliest that shares a variant, so a group of any
size gives one pair for each line, and the edit distance of every pair is then verified on the words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesmith.llm.documents import (broadcast_if_small, packed_texts, raw_texts, read_documents, stored, text_chunks,
                                      unpacked_chunks)
from tablesmith.llm.substring_dedup import _by_document, _firsts, _hashed_words, _mixed, _spans

MIN_WORDS = 5
_LAST = (1 << 63) - 1  # stands for a NULL doc_id, after all others
_KEYS = ["a", "b", "c", "d"]


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, at, h, known) and hashes of the halves of every line that has a word.

    at is the number of the line, with the document's body in its upper half. Lines equal to an
    earlier one of the chunk are known copies; they have no halves and share a number of their document as h.
    """
    for batch in text_chunks(batches):
        batch = _by_document(batch)
        split = [t.split(b"\n") for t in raw_texts(batch)]
        (words,), begins = _hashed_words([x for lines in split for x in lines], 1)
        doc = np.repeat(np.arange(len(split)), [len(x) for x in split])
        line = np.concatenate([np.arange(len(x)) for x in split])
        used = np.flatnonzero(np.diff(begins))
        start, end, doc, line = begins[:-1][used], begins[1:][used], doc[used], line[used]
        h, n = _spans(words, start, end, 0), end - start
        first, _ = _firsts(h)
        body = np.asarray(batch.column("body"))[doc]
        halves = []
        for shorter in (n, n - 1):  # the length of the shorter line of a pair
            left = shorter // 2
            for side, (a, b) in enumerate(((start, start + left), (end - (shorter - left), end))):
                halves.append(_mixed(_spans(words, a, b, 0) + (2 * shorter + side).astype(np.uint64)).view(np.int64))
        short = ~first | (n < MIN_WORDS)
        own = _mixed(body.view(np.uint64) + doc.astype(np.uint64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(doc)), pa.array(line + (body << 32)),
             pa.array(np.where(first, h, own).view(np.int64)), pa.array(~first), *[pa.array(x, mask=short) for x in halves]],
            ["doc_id", "at", "h", "known", *_KEYS])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, at, line): the words of the lines listed in wanted."""
    for batch in text_chunks(batches):
        rows = []
        for i, body, text, wanted in zip(batch.column("doc_id").to_pylist(), batch.column("body").to_pylist(),
                                         raw_texts(batch), batch.column("wanted").to_pylist()):
            lines = text.split(b"\n")
            rows += [(i, at, b" ".join(lines[at & 0xFFFFFFFF].split()).decode()) for at in wanted if at >> 32 == body]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["doc_id", "at", "line"])


_VARIANT = "doc_id long, at long, key long, kind int, doc_id2 long, at2 long"


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, at, key, kind, doc_id2, at2): hashes of each line without one word.

    kind 0 also holds the word's place, for replaced words; kind 1 is the variant alone and kind 2
    the whole line, for words that only one of two lines has. Of the lines of a chunk that share a variant of kind 0
    only the earliest is compared further. The others name it as doc_id2 and at2 and have no key, so a
    template that very many lines follow is one row for each chunk.
    """
    for batch in text_chunks(batches, "line"):
        (words,), begins = _hashed_words(raw_texts(batch, "line"), 1)
        powers = np.multiply.accumulate(np.full(np.diff(begins).max() + 1, 0x9E3779B97F4A7C15, np.uint64))
        keys = []
        for start, end in zip(begins, begins[1:]):
            x, n = words[start:end], end - start
            before = np.concatenate([[np.uint64(0)], np.cumsum(x * powers[1:n + 1])])
            after = np.concatenate([np.cumsum((x[1:] * powers[1:n])[::-1])[::-1], [np.uint64(0)]])
            without = before[:-1] + after
            keys += [without + np.arange(1, n + 1, dtype=np.uint64), without, before[-1:]]
        kind = np.repeat(np.tile([0, 1, 2], len(keys) // 3), [len(k) for k in keys])
        row = np.repeat(np.arange(len(keys)) // 3, [len(k) for k in keys])
        keys = _mixed(np.concatenate(keys)).view(np.int64)
        doc, at = (np.asarray(batch.column(c)) for c in ("doc_id", "at"))
        order = np.lexsort((at[row], doc[row], keys, kind))
        row, keys, kind = row[order], keys[order], kind[order]
        first = np.ones(len(keys), bool)
        first[1:] = (kind[1:] > 0) | (keys[1:] != keys[:-1])
        partner = row[np.maximum.accumulate(np.where(first, np.arange(len(keys)), 0))]
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[row]), pa.array(at[row]), pa.array(keys, mask=~first), pa.array(kind.astype(np.int32)),
             pa.array(doc[partner], mask=first), pa.array(at[partner], mask=first)], ["doc_id", "at", "key", "kind", "doc_id2", "at2"])


def within_one_edit(a: list[str], b: list[str]) -> bool:
    """Whether one word replaced, inserted or deleted makes a into b.

    >>> within_one_edit("a b c".split(), "a c".split()), within_one_edit(["a", "b"], ["b", "a"])
    (True, False)
    """
    short, long = sorted((a, b), key=len)
    same = 0
    while same < len(short) and short[same] == long[same]:
        same += 1
    return len(long) - len(short) <= 1 and (short[same:] == long[same + 1:] or short[same + 1:] == long[same + 1:])


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = zip(batch.column("line").to_pylist(), batch.column("earlier").to_pylist())
        yield batch.select(["doc_id", "at"]).filter(pa.array([within_one_edit(a.split(), b.split()) for a, b in lines], pa.bool_()))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, at) of every copied line, for docs with doc_id, text and body (see remove_repeated_lines)."""
    halves = ", ".join(f"{k} long" for k in _KEYS)
    lines = docs.mapInArrow(_lines, f"doc_id long, at long, h long, known boolean, {halves}")
    same = Window.partitionBy("h", "known").orderBy("doc_id", "at")
    lines = lines.select("*", F.first("doc_id").over(same).alias("first_doc"), F.first("at").over(same).alias("first_at"))
    later = F.col("known") | (F.col("doc_id") != F.col("first_doc")) | (F.col("at") != F.col("first_at"))
    lines = stored(lines.select("doc_id", "at", later.alias("later"), *_KEYS), "lines")

    halves = (lines.where("not later and a is not null").distinct()
              .select("doc_id", "at", F.explode(F.array(*_KEYS)).alias("half")))
    shared = halves.groupBy("half").count().where("count > 1").select("half")
    wanted = (halves.join(shared, "half", "left_semi").groupBy(F.col("doc_id").alias("of_doc"))
              .agg(F.collect_set("at").alias("wanted")))
    wanted = broadcast_if_small(stored(wanted, "near-lines"))
    texts = stored(docs.join(wanted, docs["doc_id"] == wanted["of_doc"]).select("doc_id", "body", "text", "wanted")
                   .mapInArrow(_texts, "doc_id long, at long, line string").distinct(), "line-texts")

    line = F.struct("doc_id", "at")
    variants = texts.mapInArrow(_variants, _VARIANT)
    # rows with a partner already are spread by it
    group = Window.partitionBy("key", F.col("kind") == 0, F.when(F.col("key").isNull(), F.col("at")))
    earliest = [F.min(F.when(F.col("kind") == k, line)).over(group) for k in range(3)]
    partner = F.when(F.col("key").isNull(), F.struct(F.col("doc_id2").alias("doc_id"), F.col("at2").alias("at")))
    partner = partner.when(F.col("kind") == 0, earliest[0]).when(F.col("kind") == 1, earliest[2]).otherwise(earliest[1])
    pairs = (variants.select(line.alias("x"), partner.alias("y")).where("y is not null and x != y")
             .select(F.greatest("x", "y").alias("x"), F.least("x", "y").alias("y")).distinct()
             .select("x.doc_id", "x.at", F.col("y.doc_id").alias("doc_id2"), F.col("y.at").alias("at2")))
    earlier = texts.select(F.col("doc_id").alias("doc_id2"), F.col("at").alias("at2"), F.col("line").alias("earlier"))
    near = (pairs.join(texts, ["doc_id", "at"]).join(earlier, ["doc_id2", "at2"]).select("doc_id", "at", "line", "earlier")
            .mapInArrow(_verified, "doc_id long, at long"))
    return lines.where("later").select("doc_id", "at").unionByName(near).distinct()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every document without its copied lines."""
    for batch in unpacked_chunks(batches):
        rows = []
        for text, missing, body, copied in zip(raw_texts(batch), *(batch.column(c).to_pylist() for c in ("missing", "body", "copied"))):
            gone = {at & 0xFFFFFFFF for at in copied or () if at >> 32 == body}
            lines = text.split(b"\n")
            left = b"\n".join([x for i, x in enumerate(lines) if i not in gone]) if gone else text
            rows.append((None if missing else left, sum(not x.isspace() for x in lines if x), len(gone)))
        texts, n_lines, removed = zip(*rows)
        yield pa.RecordBatch.from_arrays([batch.column("rest"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()),
                                          pa.array(removed, pa.int64())], ["rest", "text", "n_lines", "n_lines_removed"])


def remove_repeated_lines(docs: DataFrame, counts: bool = True) -> DataFrame:
    """The documents without the lines that copy an earlier line of the corpus.

    docs needs ``doc_id`` (whole number) and ``text``; all columns are returned, text without the copied
    lines. With counts, n_lines and n_lines_removed (lines with a word) follow, in place of columns of
    these names. Earlier means a smaller doc_id (NULL last) or an earlier line; lines are judged on the input. Blank lines
    stay and a NULL text stays NULL. A document all of whose lines are copies is kept, without them. Rows equal in
    doc_id and text keep the same lines.
    """
    extra = ["n_lines", "n_lines_removed"] if counts else []
    names = [c for c in docs.columns if c not in extra]
    keyed = docs.select(F.struct(*[c for c in names if c != "text"]).alias("rest"), "text",
                        F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc_id"),
                        F.shiftrightunsigned(F.xxhash64("text"), 33).alias("body"), F.col("text").isNull().alias("missing"))
    copied = (repeated_lines(keyed.select("doc_id", "text", "body"))
              .groupBy(F.col("doc_id").alias("of_doc")).agg(F.collect_list("at").alias("copied")))
    rest = T.StructField("rest", keyed.schema["rest"].dataType)
    packed = T.StructType([rest, T.StructField("text", T.BinaryType()), *[keyed.schema[c] for c in ("doc_id", "body", "missing")]])
    cut = T.StructType([rest, T.StructField("text", T.StringType()), *[T.StructField(c, T.LongType()) for c in ("n_lines", "n_lines_removed")]])
    left = (keyed.mapInArrow(packed_texts, packed).join(copied, F.col("doc_id") == F.col("of_doc"), "left")
            .select("rest", "text", "body", "missing", "copied").mapInArrow(_cut, cut))
    return left.select(*["text" if c == "text" else F.col("rest").getField(c).alias(c) for c in names], *extra)


def unrepeated_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that occur earlier in the corpus."""
    return remove_repeated_lines(read_documents(spark, tables_dir))

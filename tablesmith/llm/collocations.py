"""Mine phrases whose words occur together far more often than their parts would suggest.

Counting every word sequence of every document would count copied text again and again. The corpus
is therefore parsed into overlapping chunks first, as in prefix-free parsing: a chunk begins and ends where a
window of words has a certain hash, so equal text is cut in the same places wherever it stands. The distinct
chunks and how often each was parsed are a dictionary of the corpus, and phrases are counted inside distinct
chunks only, weighted by those frequencies. Neighbouring chunks share a window of one word less than the longest
phrase; a phrase counts in the chunk in which it starts before that shared window, hence once.

A phrase can only be frequent if the two phrases without its first and without its last word are. These
are kept in a bit filter of fixed size, which spares most rare phrases of the next length; where it
errs, it lets a phrase be counted that turns out to be rare.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith.llm.documents import raw_texts, read_documents, stored, text_chunks
from tablesmith.llm.substring_dedup import _letters, _mixed, _spans

MAX_WORDS = 3
MIN_COUNT = 10
#: A phrase is dropped if a longer one that holds it has at least this percentage of its occurrences.
COVERED_PERCENT = 50
TOP = 2000
#: Chunks begin at about one word in this many.
PERIOD = 16
#: Size of the filter of frequent phrases: 8 MB.
FILTER_BITS = 1 << 26

#: floor(1000000 * a * a / (l * r)) in decimals, as the products may pass 64 bits.
SCORE = ("1000000BD * cast(a as decimal(16)) * cast(a as decimal(16)) "
         "div (cast(l as decimal(18)) * cast(r as decimal(18)))")

_ENDS = b",;:!?\n\x0b\x0c\r"
#: Lower-cases A-Z, writes every mark that ends a piece as a full stop and a tab as a blank.
_NORMAL = bytes.maketrans(bytes(range(65, 91)) + _ENDS + b"\t", bytes(range(97, 123)) + b"." * len(_ENDS) + b" ")


def _tokens(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of tokens that a blank follows each, where they start and end, and their hashes."""
    data = np.frombuffer(text, np.uint8)
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    return data, starts, ends, _spans(_letters(0)[data], starts, ends, 0)


def _parsed(shared: int):
    """(lang, chunk, times): the chunks of each batch of documents; neighbours share that many tokens."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            langs, texts = [], []
            for lang, text in zip(batch.column("lang").to_pylist(), raw_texts(batch)):
                tokens = text.translate(_NORMAL).replace(b".", b" . ").split()
                if tokens:
                    langs.append(lang)
                    texts.append(b" ".join(tokens + [b"."] * shared) + b" ")
            if not texts:
                continue
            joined = b"".join(texts)
            _, starts, ends, words = _tokens(joined)
            begins = np.searchsorted(starts, np.cumsum([0] + [len(t) for t in texts]))
            at = np.arange(len(words) - shared + 1)
            cut = _spans(words, at, at + shared, 0) % np.uint64(PERIOD) == 0
            cut = np.concatenate([cut, np.zeros(shared - 1, bool)])
            for k in range(1, shared + 1):  # no phrase starts in what ends a document
                cut[begins[1:] - k] = False
            cut[begins[:-1]] = True
            cuts = np.flatnonzero(cut)
            doc = np.searchsorted(begins, cuts, side="right") - 1
            last = np.append(cuts[1:] + shared, begins[-1])
            stop = ends[np.minimum(last, begins[doc + 1]) - 1]
            counts = Counter((langs[d], joined[a:b]) for d, a, b in zip(doc.tolist(), starts[cuts].tolist(), stop.tolist()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in counts], pa.string()), pa.array([k[1] for k in counts], pa.binary()),
                 pa.array(list(counts.values()), pa.int64())], ["lang", "chunk", "times"])
    return parse


def _slots(spans: np.ndarray, langs: np.ndarray) -> np.ndarray:
    return _mixed(spans ^ langs) % np.uint64(FILTER_BITS)


def _lang_hashes(langs: pa.Array) -> np.ndarray:
    codes = langs.dictionary_encode()
    known = np.array([xxhash.xxh64_intdigest(x or "") for x in codes.dictionary.to_pylist()], np.uint64)
    return known[np.asarray(codes.indices)]


def _filter_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(slot, bits): the 64-bit words of the filter that hold phrases of the batch."""
    for batch in text_chunks(batches, "phrase"):
        phrases = raw_texts(batch, "phrase")
        _, starts, _, words = _tokens(b" ".join(phrases) + b" ")
        begins = np.searchsorted(starts, np.cumsum([0] + [len(p) + 1 for p in phrases]))
        bit = np.unique(_slots(_spans(words, begins[:-1], begins[1:], 0), _lang_hashes(batch.column("lang"))))
        slot, first = np.unique(bit >> np.uint64(6), return_index=True)
        bits = np.bitwise_or.reduceat(np.uint64(1) << (bit & np.uint64(63)), first)
        yield pa.RecordBatch.from_arrays([pa.array(slot.astype(np.int32)), pa.array(bits.view(np.int64))], ["slot", "bits"])


def _frequent_filter(frequent: DataFrame) -> np.ndarray:
    """The filter over (lang, phrase), gathered as at most FILTER_BITS / 64 words."""
    words = frequent.select("lang", "phrase").mapInArrow(_filter_words, "slot int, bits long")
    found = words.groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS // 64, np.uint64)
    out[np.asarray(found.column("slot"))] = np.asarray(found.column("bits")).view(np.uint64)
    return out


def _phrases(size: int, shared: int, frequent):
    """(lang, phrase, f): the phrases of that many words in chunks; both their parts must pass the filter."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "chunk"):
            chunks = raw_texts(batch, "chunk")
            data, starts, ends, words = _tokens(b" ".join(chunks) + b" ")
            begins = np.searchsorted(starts, np.cumsum([0] + [len(c) + 1 for c in chunks]))
            row = np.repeat(np.arange(len(chunks)), np.diff(begins))
            stops = np.concatenate([[0], np.cumsum(data[starts] == ord("."))])
            at = np.flatnonzero(np.arange(len(words)) < begins[row + 1] - shared)
            at = at[stops[at + size] == stops[at]]
            if frequent is not None:
                langs = _lang_hashes(batch.column("lang"))
                for a, b in ((0, size - 1), (1, size)):
                    bit = _slots(_spans(words, at + a, at + b, 0), langs[row[at]])
                    at = at[frequent.value[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1) == 1]
            sizes = ends[at + size - 1] - starts[at]
            offsets = np.concatenate([[0], np.cumsum(sizes)])
            text = data[np.arange(offsets[-1]) + np.repeat(starts[at] - offsets[:-1], sizes)]
            phrase = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(text)])
            of = pa.array(row[at])
            found = pa.table([batch.column("lang").take(of), phrase, batch.column("times").take(of)], ["lang", "phrase", "f"])
            found = found.group_by(["lang", "phrase"]).aggregate([("f", "sum")])
            yield from found.select(["lang", "phrase", "f_sum"]).rename_columns(["lang", "phrase", "f"]).to_batches()
    return count


def phrase_counts(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """Every phrase of up to max_words words that occurs min_count times in a language, and the words of each language.

    The first table has lang, phrase, n_words and f; the second lang and n, all words of that language.
    docs needs ``text`` and ``lang``. A NULL text is empty, a NULL lang is ``und``.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("max_words must be 2 or more and min_count 1 or more")
    shared = max_words - 1
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    chunks = docs.mapInArrow(_parsed(shared), "lang string, chunk binary, times long")
    chunks = stored(chunks.groupBy("lang", "chunk").agg(F.sum("times").alias("times")), "chunks")
    counts, frequent, totals = None, None, None
    for size in range(1, max_words + 1):
        found = (chunks.mapInArrow(_phrases(size, shared, frequent), "lang string, phrase binary, f long")
                 .groupBy("lang", "phrase").agg(F.sum("f").alias("f")))
        if size == 1:
            found = stored(found, "words")
            totals = found.groupBy("lang").agg(F.sum("f").alias("n"))
        found = stored(found.where(F.col("f") >= min_count)
                       .select("lang", F.col("phrase").cast("string").alias("phrase"), F.lit(size).alias("n_words"), "f"), "phrases")
        counts = found if counts is None else counts.unionByName(found)
        if size < max_words:
            frequent = docs.sparkSession.sparkContext.broadcast(_frequent_filter(found))
    return counts, totals


def _joined(start, size):
    return F.array_join(F.slice("words", start, size), " ")


def collocations(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT,
                 covered_percent: int = COVERED_PERCENT, top: int = TOP) -> DataFrame:
    """The highest-scoring phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Documents are lower-cased (A-Z) and cut into pieces at punctuation and line ends; phrases of two
    words or more lie within a piece and must occur min_count times. A phrase of ``a`` occurrences is cut in two
    where floor(1000000 * a * a / (l * r)) is least, l and r being the occurrences of the parts;
    that is its score. A phrase goes if a longer one that holds it has covered_percent of its occurrences. Ranks
    go by score, occurrences, then phrase. Repeated rows count as often as they come; without phrases there are no rows.
    """
    counts, totals = phrase_counts(docs, max_words, min_count)
    phrases = counts.where("n_words > 1").withColumn("words", F.split("phrase", " "))
    inside = F.flatten(F.transform(F.expr("sequence(2, n_words - 1)"), lambda k: F.transform(
        F.sequence(F.lit(1), F.col("n_words") - k + 1), lambda i: _joined(i, k))))
    longer = (phrases.where("n_words > 2").select("lang", F.explode(inside).alias("phrase"), "f")
              .groupBy("lang", "phrase").agg(F.max("f").alias("longer")))
    kept = (phrases.join(longer, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("f") * covered_percent)))
    cuts = kept.select("lang", "phrase", "n_words", "words", F.col("f").alias("a"), F.explode(F.expr("sequence(1, n_words - 1)")).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _joined(F.lit(1), F.col("k")).alias("first"),
                       _joined(F.col("k") + 1, F.col("n_words") - F.col("k")).alias("rest"))
    left = counts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    scored = (cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr(SCORE).alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(read_documents(spark, tables_dir))

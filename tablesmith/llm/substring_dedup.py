"""Remove passages of 20 or more words that already occur earlier in the corpus.

A window of 20 words is a repeat when the same words also start earlier. Hashing every window of
every document would shuffle one row per word, so candidates are found through a difference
cover: of every 13 positions only those congruent to 0, 1, 3 or 9 carry an anchor, the hash of
8 words. Any two residues differ by some pair of the cover, so two equal windows of 20 words share
an anchor at the same distance from their starts. Only windows around anchors seen twice
are then hashed in full and compared.

Both comparisons group equal hashes. Each task first settles what repeats within its own chunk of
documents and sends one row for each different hash, so a passage that a third of all documents
share is a few rows for each chunk, not one for each document.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith.llm.documents import packed_texts, raw_texts, read_documents, text_chunks, unpacked_chunks

WINDOW = 20
PERIOD = 13
COVER = (0, 1, 3, 9)  # a difference cover of 13: every difference modulo 13 occurs
ANCHOR = WINDOW - PERIOD + 1
STRETCH = 16  # the usual number of windows that are compared at once
_BASES = (0x9E3779B97F4A7C15 | 5, 0xC2B2AE3D27D4EB4F & ~7 | 5)


@functools.cache
def _letters(lane: int) -> np.ndarray:
    return np.random.default_rng(lane + 1).integers(1, 1 << 63, 256, dtype=np.uint64)


@functools.lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, lane: int) -> np.ndarray:
    """A 64-bit hash of values[start:end] for each span, from prefix sums of a polynomial."""
    size = 1 << max(12, len(values).bit_length())
    base = _BASES[lane]
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, size)[:len(values)], out=sums[1:])
    inverse = pow(base, -1, 1 << 64)
    return _mixed((sums[ends] - sums[starts]) * _powers(inverse, size)[starts])


def _mixed(x: np.ndarray) -> np.ndarray:
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


def _hashed_words(texts: list[bytes], lanes: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of all words of the texts in order, one array a lane, and where each text begins."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    word = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(np.diff(word, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    return ([_spans(_letters(lane)[data], starts, ends, lane) for lane in range(lanes)],
            np.searchsorted(starts, begins))


def _by_document(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The rows by doc_id, NULL last; of rows equal in doc_id and text only one."""
    batch = batch.sort_by([("doc_id", "ascending"), ("body", "ascending")])
    keys = list(zip(batch.column("doc_id").to_pylist(), batch.column("body").to_pylist()))
    return batch.filter(pa.array([i == 0 or k != keys[i - 1] for i, k in enumerate(keys)]))


def _firsts(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, whether it is the first with its hash, and whether the hash occurs again."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    first, repeated = np.ones(len(hashes), bool), np.zeros(len(hashes), bool)
    first[order[1:][same]] = False
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    return first, repeated


def _anchor_hashes(words: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where anchors stand among all words, and 48 bits of their hashes: enough to find candidates."""
    doc = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    at = np.arange(len(words)) - begins[doc]
    picked = np.flatnonzero(np.isin(at % PERIOD, COVER) & (at + ANCHOR <= np.diff(begins)[doc]))
    return picked, (_spans(words, picked, picked + ANCHOR, 0) >> np.uint64(16)).view(np.int64)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, h, known): each different anchor of a chunk once, and those that repeat within the
    chunk, as known, for every document that holds them."""
    for batch in text_chunks(batches):
        (words,), begins = _hashed_words(raw_texts(batch), 1)
        picked, h = _anchor_hashes(words, begins)
        doc = np.searchsorted(begins, picked, side="right") - 1
        first, repeated = _firsts(h)
        for rows, known in ((first, False), (repeated, True)):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc[rows])), pa.array(h[rows]),
                 pa.array(np.full(rows.sum(), known))], ["doc_id", "h", "known"])


def _units(batch: pa.RecordBatch, begins: np.ndarray, lanes: list[np.ndarray], starts: np.ndarray,
           sizes: np.ndarray) -> pa.RecordBatch:
    """(doc_id, at, n, h, g): units of n consecutive windows, by 96 bits of hash.

    at also holds the document's body, in its upper half. Of equal units in a chunk only the
    earliest is compared further. The others repeat it; they have no g and, as h, a number of their document.
    """
    h, g = (_spans(lane, starts, starts + sizes + WINDOW - 1, i) for i, lane in enumerate(lanes))
    doc = np.searchsorted(begins, starts, side="right") - 1
    body = np.asarray(batch.column("body"))
    first, _ = _firsts(h ^ (g & np.uint64(0xFFFFFFFF)))
    own = _mixed(body.view(np.uint64) + begins[:-1].astype(np.uint64))
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id").take(pa.array(doc)), pa.array(starts - begins[doc] + (body[doc] << 32)),
         pa.array(sizes.astype(np.int32)), pa.array(np.where(first, h, own[doc]).view(np.int64)),
         pa.array((g & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32), mask=~first)],
        ["doc_id", "at", "n", "h", "g"])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows that hold a repeated anchor, as stretches cut where two words have certain hashes."""
    for batch in unpacked_chunks(batches):
        batch = _by_document(batch)
        lanes, begins = _hashed_words(raw_texts(batch), 2)
        near = np.zeros(begins[-1] + 1, np.int32)
        picked, hashes = _anchor_hashes(lanes[0], begins)
        for begin, end, anchors in zip(begins, begins[1:], batch.column("anchors")):
            if anchors.is_valid and end - begin >= WINDOW:
                own = slice(*np.searchsorted(picked, (begin, end)))
                found = picked[own][np.isin(hashes[own], np.asarray(anchors.values))]
                # a window that holds the whole anchor starts up to PERIOD - 1 words before it
                np.add.at(near, np.maximum(found - PERIOD + 1, begin), 1)
                np.add.at(near, np.minimum(found, end - WINDOW) + 1, -1)
        windows = np.flatnonzero(np.cumsum(near[:-1]) > 0)
        cut = (lanes[0][windows] ^ lanes[0][windows + 1] >> np.uint64(1)) % np.uint64(STRETCH) == 0
        cuts = np.flatnonzero(cut | (np.diff(windows, prepend=-2) != 1))
        yield _units(batch, begins, lanes, windows[cuts], np.diff(cuts, append=len(windows)))


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated stretches as they are, and the single windows of all other stretches."""
    for batch in unpacked_chunks(batches):
        batch = _by_document(batch)
        lanes, begins = _hashed_words(raw_texts(batch), 2)
        starts = []
        for i, (body, found) in enumerate(zip(batch.column("body").to_pylist(), batch.column("stretches"))):
            if not found.is_valid:
                continue
            at, n, later = (np.asarray(found.values.field(c).cast(pa.int64())) for c in ("at", "n", "later"))
            own = at >> 32 == body
            repeated, new = own & (later == 1), own & (later == 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(np.full(repeated.sum(), i))),
                 pa.array(at[repeated]), pa.array(n[repeated].astype(np.int32)), pa.array(at[repeated]),
                 pa.nulls(repeated.sum(), pa.int32())], ["doc_id", "at", "n", "h", "g"])
            ends = np.cumsum(n[new])
            starts.append(np.arange(n[new].sum()) + np.repeat((at[new] & 0xFFFFFFFF) - ends + n[new], n[new]) + begins[i])
        if starts:
            starts = np.sort(np.concatenate(starts))
            yield _units(batch, begins, lanes, starts, np.ones(len(starts), np.int64))


def _with_later(units: DataFrame) -> DataFrame:
    """(doc_id, at, n, later): whether an equal unit starts earlier."""
    same = Window.partitionBy("h", "g").orderBy(F.col("doc_id").asc_nulls_last(), "at")
    return (units.select("*", F.first("doc_id").over(same).alias("first_doc"), F.first("at").over(same).alias("first_at"))
            .select("doc_id", "at", "n", (F.col("g").isNull() | ~F.col("doc_id").eqNullSafe(F.col("first_doc"))
                                          | (F.col("at") != F.col("first_at"))).alias("later")))


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in unpacked_chunks(batches):
        rows = []
        for text, body, repeats in zip(raw_texts(batch), batch.column("body").to_pylist(), batch.column("repeats")):
            words = text.split()
            if not repeats.is_valid:
                rows.append((len(words), 0, b" ".join(words)))
                continue
            cover = np.zeros(len(words) + 1, np.int32)
            at, n = (np.asarray(repeats.values.field(c)) for c in ("at", "n"))
            own = at >> 32 == body
            found = at[own] & 0xFFFFFFFF
            np.add.at(cover, found, 1)
            np.add.at(cover, found + n[own] + WINDOW - 1, -1)
            kept = np.flatnonzero(np.cumsum(cover[:-1]) == 0).tolist()
            rows.append((len(words), len(words) - len(kept), b" ".join([words[i] for i in kept])))
        n_words, n_removed, kept = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
             pa.array([x.decode() for x in kept], pa.string())], ["doc_id", "n_words", "n_removed", "kept"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove every word covered by a 20-word window that also starts earlier.

    Earlier means a smaller doc_id, or an earlier word of the same document; a NULL doc_id comes
    after all others. docs needs ``doc_id`` (whole number) and ``text``; other columns are ignored. Returns
    doc_id, n_words, n_removed and ``kept``, the words left, joined by one blank. A NULL text has no words. Rows
    that are equal in doc_id and text are not repeats of each other; rows that share only the
    doc_id are documents of their own.
    """
    body = F.shiftrightunsigned(F.xxhash64("text"), 33)  # tells texts with the same doc_id apart
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", body.alias("body"))
    anchors = docs.select("doc_id", "text").mapInArrow(_anchors, "doc_id long, h long, known boolean")
    same = Window.partitionBy("h", F.when(F.col("known"), F.col("doc_id")))
    shared = (anchors.withColumn("times", F.count("*").over(same)).where("known or times > 1")
              .groupBy(F.col("doc_id").alias("of_doc")).agg(F.collect_set("h").alias("anchors")))
    # All joins keep all documents and use the same key, so the texts are shuffled once.
    packed = docs.mapInArrow(packed_texts, "doc_id long, text binary, body long")

    def joined(per_document: DataFrame, column: str) -> DataFrame:
        return (packed.join(per_document, packed["doc_id"].eqNullSafe(per_document["of_doc"]), "left")
                .select("doc_id", "body", "text", column))

    of_doc, units = F.col("doc_id").alias("of_doc"), "doc_id long, at long, n int, h long, g int"
    stretches = (_with_later(joined(shared, "anchors").mapInArrow(_stretches, units))
                 .groupBy(of_doc).agg(F.collect_set(F.struct("at", "n", "later")).alias("stretches")))
    repeats = (_with_later(joined(stretches, "stretches").mapInArrow(_windows, units)).where("later")
               .groupBy(of_doc).agg(F.collect_list(F.struct("at", "n")).alias("repeats")))
    return joined(repeats, "repeats").mapInArrow(_cleaned, "doc_id long, n_words long, n_removed long, kept string")


def unrepeated_text_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that occur earlier, as counts and a checksum."""
    cleaned = remove_repeated_passages(read_documents(spark, tables_dir))
    return cleaned.select("doc_id", "n_words", "n_removed",
                          F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))

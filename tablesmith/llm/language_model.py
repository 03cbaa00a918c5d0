"""Score texts by a byte model with context-tree weighting.

A text is coded as its words with one blank between them and an end. Each byte is eight binary decisions, and each
decision has its own tree of contexts: the bytes before it, from none to ``depth``, across the ends of words. A
context predicts by the Krichevsky-Trofimov estimate of its counts, and context-tree weighting mixes all
depths by how well each has coded the training text. Where a context never occurred in training, the
longest one that did stands in for it.

The counts grow with the corpus and stay distributed. Documents are dealt into blocks of bounded size. A block sends
each different byte string (a context and the byte after it) once, with its training count, to the bucket of the last two bytes of the
context; all deeper contexts are in the same bucket, so it weighs their trees alone and answers
each block with the probabilities it needs. Only the tree's first two depths, at most 65,536 pairs of bytes, pass
through the driver. Counts of whole words, for comparison, are asked and answered the same way.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm.documents import packed_texts, raw_texts, read_documents, stored, unpacked_chunks

#: Bytes of context, seven at most, as a context and its next byte are kept in one 64-bit number.
DEPTH = 5
#: Bytes of text that are asked for and answered together.
BLOCK_BYTES = 8_000_000
#: Stands before and after each text; no UTF-8 text holds it.
END = b"\xff"
_EXACT = 4096
_LOG_HALF = np.concatenate([[0.0], np.cumsum(np.log(np.arange(_EXACT) + 0.5))])
_LOG_WHOLE = np.concatenate([[0.0], np.cumsum(np.log(np.arange(_EXACT) + 1.0))])


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept from training: one fold of the checksum of its id (NULL: never)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 1, F.lit(False))


def strings_of(texts: list[bytes], depth: int) -> np.ndarray:
    """For each byte of the texts and each end: the bytes before it, nearest first, and itself as the lowest byte."""
    joined = END * 7 + b"".join(t + END * 7 for t in texts)
    eight = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    at = np.arange(sizes.sum()) + np.repeat(6 * np.arange(len(texts)), sizes)
    eight = eight[at]
    return eight << np.uint64(8) >> np.uint64(8 * (8 - depth)) << np.uint64(8) | eight >> np.uint64(56)


def _distinct(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values start."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Logarithm of the Krichevsky-Trofimov probability of a sequence with these counts."""
    def log_product(n, table, first):  # log of first * (first + 1) * ... with n factors
        out = table[np.minimum(n, _EXACT)]
        big = n > _EXACT
        stirling = lambda x: (x - 0.5) * np.log(x) - x + 1 / (12 * x)
        out[big] += stirling(n[big] + first) - stirling(_EXACT + first)
        return out
    return log_product(zeros, _LOG_HALF, 0.5) + log_product(ones, _LOG_HALF, 0.5) - log_product(zeros + ones, _LOG_WHOLE, 1.0)


class _Level:
    """All contexts of one length: rows are different (context, byte) pairs in order, with their training counts.

    below[bit] holds the log probabilities of the next longer contexts, summed by row; None at the full depth.
    """

    def __init__(self, rows: np.ndarray, n: np.ndarray, below: np.ndarray | None):
        self.rows, self.n, self.nodes = rows, n, []
        for bit in range(8):
            first = _distinct(rows >> np.uint64(8 - bit))
            total = np.add.reduceat(n, first)
            ones = np.add.reduceat(n * (rows >> np.uint64(7 - bit) & np.uint64(1)).astype(np.int64), first)
            own = weighted = _log_estimate(total - ones, ones)
            share = np.ones(len(own))
            if below is not None:
                weighted = np.logaddexp(own, np.add.reduceat(below[bit], first)) - math.log(2)
                share = np.exp(own - math.log(2) - weighted)
            self.nodes.append((first, total > 0, (ones + 0.5) / (total + 1), share, weighted))

    def shorter(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """rows, n and below of the contexts that are one byte shorter."""
        rows, self.up = np.unique(self.rows >> np.uint64(16) << np.uint64(8) | self.rows & np.uint64(255), return_inverse=True)
        below = np.stack([np.bincount(self.up[first], weighted, len(rows)) for first, *_, weighted in self.nodes])
        return rows, np.bincount(self.up, self.n, len(rows)).astype(np.int64), below

    def predictions(self, parent: np.ndarray, up: np.ndarray) -> np.ndarray:
        """[3, 8, rows]: the probability of a one if no longer context is known, and a and b, where longer ones
        that predict p make it a + b * p. parent holds the same for the shorter contexts, up their rows."""
        out = np.empty((3, 8, len(self.rows)))
        for bit, (first, seen, estimate, share, _) in enumerate(self.nodes):
            here, a, b = parent[:, bit, up[first]]
            known = np.where(seen, a + b * estimate, here), np.where(seen, a + b * share * estimate, here), b * (1 - share) * seen
            out[:, bit] = np.repeat(known, np.diff(first, append=len(self.rows)), axis=1)
        return out


def _levels(level: _Level, length: int) -> list[_Level]:
    """The level and all with shorter contexts down to a length (the last one's rows are not shortened)."""
    levels = [level]
    for _ in range(length):
        levels.append(_Level(*levels[-1].shorter()))
    return levels


def top_of_tree(rows: np.ndarray, n: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows with one byte of context, and their predictions, from the sums of all longer contexts."""
    one, none = _levels(_Level(rows, n, below), 1)
    root = np.stack([np.full((8, 1), x) for x in (0.5, 0.0, 1.0)])
    return rows, one.predictions(none.predictions(root, np.zeros(len(none.rows), np.int64)), one.up)


def log_probabilities(levels: list[_Level], top: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """log10 of the probability of each row's byte after its context; levels from the longest contexts to two bytes."""
    rows, parent = top
    last = levels[-1].rows
    up = np.searchsorted(rows, last >> np.uint64(16) << np.uint64(8) | last & np.uint64(255))
    for level, longer in zip(levels[::-1], [*levels[-2::-1], None]):
        parent, up = level.predictions(parent, up), longer.up if longer else None
    rows = levels[0].rows
    return sum(np.log10(np.where(rows >> np.uint64(7 - bit) & np.uint64(1), parent[0, bit], 1 - parent[0, bit])) for bit in range(8))


def _pack(values: np.ndarray) -> bytes:
    """Numbers as a zstd frame, all first bytes before all second ones."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), 1)


def _unpack(frame: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(np.frombuffer(zstandard.decompress(frame), np.uint8).reshape(size, -1).T.tobytes(), kind)


def _merged(parts: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order with the sums of their counts; parts are merged as they come, not all at once."""
    waiting, size, merged = [], 0, 0

    def merge():
        keys, n = (np.concatenate(x) for x in zip(*waiting))
        order = np.argsort(keys, kind="stable")
        first = _distinct(keys[order])
        return keys[order][first], np.add.reduceat(n[order], first)

    for part in parts:
        waiting.append(part)
        size += len(part[0])
        if size > 2 * merged + 1_000_000:
            waiting = [merge()]
            size = merged = len(waiting[0][0])
    return merge()


def _by_bucket(strings: np.ndarray, depth: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the strings by bucket, and the bucket of each; one bucket holds all strings with the same two last bytes of context."""
    bucket = (strings >> np.uint64(8 * (depth - 1))) * np.uint64(40503) % np.uint64(65521) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    return order, bucket[order].astype(np.int64)


def _coded(table: pa.Table) -> list[bytes]:
    return [b" ".join(t.lower().split()) for batch in unpacked_chunks(iter(table.to_batches())) for t in raw_texts(batch)]


def _block_words(texts: list[bytes], buckets: int) -> dict[int, list[bytes]]:
    """The different words of a block by bucket, in order; the end is the empty word."""
    found: dict[int, list[bytes]] = {}
    for word in sorted({b""}.union(*(t.split() for t in texts))):
        found.setdefault(zlib.crc32(word) % buckets, []).append(word)
    return found


def score_texts(docs: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Train on all documents but one fold in five and score every document.

    docs needs ``doc_id`` and ``text``; other columns are ignored. depth is the longest context in bytes, from 2
    to 7. A-Z count as lower case, a NULL text as empty, and every text ends with a token of its own. Returns
    doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens, base_score (log10 probability by word
    counts with add-half smoothing), score (log10 probability by the byte model) and bits_per_byte (its code length, the end
    counted as a byte). Repeated rows are trained on and scored like others. An empty table gives no rows.
    """
    if not 2 <= depth <= 7:
        raise ValueError("depth must be from 2 to 7")
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    buckets = 64 + blocks // 4
    docs = stored(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
                  .mapInArrow(packed_texts, f"doc_id {kind}, held_out boolean, text binary")
                  .withColumn("block", F.monotonically_increasing_id() % blocks), "packed-texts")

    def asked(table: pa.Table) -> pa.Table:
        texts = _coded(table)
        train = [t for t, out in zip(texts, table.column("held_out").to_pylist()) if not out]
        rows = []
        counts = Counter(w for t in train for w in t.split())
        counts[b""] = len(train)
        for bucket, words in _block_words(texts, buckets).items():
            rows.append((bucket, True, zstandard.compress(b" ".join(words), 1), _pack(np.array([counts[w] for w in words], np.int64))))
        parts = []
        for part, weight in ((train, 1), ([t for t, out in zip(texts, table.column("held_out").to_pylist()) if out], 0)):
            strings = np.sort(strings_of(part, depth))
            first = _distinct(strings)
            parts.append((strings[first], weight * np.diff(first, append=len(strings))))
        strings, n = _merged(parts)
        order, bucket = _by_bucket(strings, depth, buckets)
        starts = _distinct(bucket)
        for i, j in zip(starts, [*starts[1:], len(bucket)]):
            own = strings[order[i:j]]
            rows.append((int(bucket[i]), False, _pack(np.diff(own, prepend=np.uint64(0))), _pack(n[order[i:j]])))
        names = ["bucket", "is_word", "keys", "n"]
        return pa.table({"block": [table.column("block")[0].as_py()] * len(rows), **dict(zip(names, map(list, zip(*rows))))})

    asks = stored(docs.groupBy("block").applyInArrow(asked, "block long, bucket long, is_word boolean, keys binary, n binary"), "asked-strings")

    def strings_in(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for keys, n in zip(table.column("keys"), table.column("n")):
            yield np.cumsum(_unpack(keys.as_py(), np.uint64), dtype=np.uint64), _unpack(n.as_py(), np.int64)

    def roots(table: pa.Table) -> pa.Table:
        rows, n, below = _levels(_Level(*_merged(strings_in(table)), None), depth - 2)[-1].shorter()
        return pa.table({"row": rows.astype(np.int64), "n": n, **{f"b{i}": below[i] for i in range(8)}})

    sums = [f"b{i}" for i in range(8)]
    asks = asks.repartition(buckets, "bucket")  # a number given here keeps small frames with much work apart
    strings = asks.where(~F.col("is_word"))
    top = (strings.groupBy("bucket").applyInArrow(roots, "row long, n long, " + ", ".join(f"{b} double" for b in sums))
           .groupBy("row").agg(*(F.sum(c).alias(c) for c in ("n", *sums))).orderBy("row").toArrow())
    if not top.num_rows:
        return spark.createDataFrame([], f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                         "base_score double, score double, bits_per_byte double")
    top = spark.sparkContext.broadcast(top_of_tree(top.column("row").to_numpy().astype(np.uint64), top.column("n").to_numpy(),
                                                   np.stack([top.column(b).to_numpy() for b in sums])))

    def answer(table: pa.Table, replies: list[bytes], total: int = 0, different: int = 0) -> pa.Table:
        count = table.num_rows
        return pa.table({"block": table.column("block"), "bucket": table.column("bucket"), "is_word": table.column("is_word"),
                         "reply": pa.array(replies, pa.binary()), "total": [total] + [0] * (count - 1), "different": [different] + [0] * (count - 1)})

    def string_answers(table: pa.Table) -> pa.Table:
        levels = _levels(_Level(*_merged(strings_in(table)), None), depth - 2)
        p = log_probabilities(levels, top.value).astype(np.float32)
        return answer(table, [_pack(p[np.searchsorted(levels[0].rows, own)]) for own, _ in strings_in(table)])

    def word_answers(table: pa.Table) -> pa.Table:
        counts: Counter[bytes] = Counter()
        listed = lambda keys: zstandard.decompress(keys.as_py()).split(b" ")
        for keys, n in zip(table.column("keys"), table.column("n")):
            for word, times in zip(listed(keys), _unpack(n.as_py(), np.int64).tolist()):
                counts[word] += times
        replies = [_pack(np.array([counts[w] for w in listed(keys)], np.int64)) for keys in table.column("keys")]
        return answer(table, replies, sum(counts.values()), sum(n > 0 for n in counts.values()))

    schema = "block long, bucket long, is_word boolean, reply binary, total long, different long"
    word_replies = stored(asks.where("is_word").groupBy("bucket").applyInArrow(word_answers, schema), "word-counts")
    total, different = word_replies.agg(F.sum("total"), F.sum("different")).first()
    replies = word_replies.unionByName(strings.groupBy("bucket").applyInArrow(string_answers, schema)).select("block", "bucket", "is_word", "reply")

    def scored(table: pa.Table, replies: pa.Table) -> pa.Table:
        texts = _coded(table)
        reply = {(w, b): r for w, b, r in zip(*(replies.column(c).to_pylist() for c in ("is_word", "bucket", "reply")))}
        counts = {}
        for bucket, words in _block_words(texts, buckets).items():
            counts.update(zip(words, _unpack(reply[True, bucket], np.int64).tolist()))
        strings = strings_of(texts, depth)
        order = np.argsort(strings)
        first = _distinct(strings[order])
        place, bucket = _by_bucket(strings[order[first]], depth, buckets)
        p = np.empty(len(first), np.float32)
        p[place] = np.concatenate([_unpack(reply[False, b], np.float32) for b in bucket[_distinct(bucket)].tolist()])
        cost = np.empty(len(strings))
        cost[order] = np.repeat(p, np.diff(first, append=len(strings)))
        sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        score = np.add.reduceat(cost, np.cumsum(sizes) - sizes)
        rows = []
        for text in texts:
            c = np.array([counts[w] for w in (*text.split(), b"")])
            rows.append((len(c), int((c > 0).sum()), total, float(np.log10((c + 0.5) / (total + 0.5 * (different + 1))).sum())))
        n_tokens, n_known, totals, base_score = zip(*rows)
        return pa.table({"doc_id": table.column("doc_id"), "held_out": table.column("held_out"), "n_tokens": n_tokens,
                         "n_known": n_known, "train_tokens": totals, "base_score": base_score, "score": score,
                         "bits_per_byte": -score / math.log10(2) / sizes})

    return docs.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(
        scored, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                "base_score double, score double, bits_per_byte double")


def text_scores_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document by word counts and by the byte model."""
    return score_texts(read_documents(spark, tables_dir))

"""Link documents whose sets of word shingles overlap, without comparing all pairs.

Two sets that are similar enough share some of their rarest shingles. Every document therefore gives
a prefix: its shingles in one order for the whole corpus, rare ones first, up to the length at which a similar set
must show at least one of them. A longer prefix must show correspondingly more, which rules out more
candidates but costs more to search. Each document takes the length with the least estimated cost, and a pair is
only verified if it shares as many prefix shingles as the shorter demand of the two.

How many documents hold a shingle is estimated by counters of fixed number, shared by all shingles
with the same hash bits. Any such order gives right results; a better one gives fewer candidates.

Only groups are asked for, so links inside a group that is already known are not searched. First each document is
compared with the most typical one of those that share its prefix shingles. What this links is one component, and then
candidates are only looked for between components. A family of a million near copies thus costs about
a million comparisons.

Most candidates share a passage and little else. A small sketch of each set rules these out, and never a similar
pair, so that only the texts of the others are sent. Every link is confirmed on the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith.llm.components import connected_components
from tablesmith.llm.documents import broadcast_if_small, raw_texts, read_documents, stored, text_chunks
from tablesmith.llm.substring_dedup import _hashed_words, _mixed, _spans

SHINGLE_WORDS = 4
PERCENT = 85
#: Counters of shingles, as a power of two: 2 MB.
COUNTER_BITS = 18
#: The most shared prefix shingles a document may ask for, and what verifying a pair costs in prefix entries read.
#: Asking for more seldom pays: shingles of one passage occur together.
MOST_NEEDED = 2
VERIFY_COST = 10


def _sets(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the distinct shingles of all texts, in order, and where each text begins."""
    (words,), begins = _hashed_words([t.lower() for t in texts], 1)  # lower() of bytes changes A-Z only
    counts = np.diff(begins)
    shingles = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    doc = np.repeat(np.arange(len(texts)), shingles)
    first = np.concatenate([[0], np.cumsum(shingles)])
    starts = np.arange(first[-1]) - first[doc] + begins[doc]
    hashes = _spans(words, starts, np.minimum(starts + size, begins[doc + 1]), 0)
    order = np.lexsort((hashes, doc))
    hashes, doc = hashes[order], doc[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    return hashes[new], np.searchsorted(doc[new], np.arange(len(texts) + 1))


def _nodes(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(hashes ^ np.uint64(0x5851F42D4C957F2D)))])
    return _mixed(sums[begins[1:]] - sums[begins[:-1]] + np.diff(begins).astype(np.uint64)).view(np.int64)


def sketch(hashes: np.ndarray) -> bytes:
    """For each value of a hash's last bits, whether an odd number of the set's shingles has it.

    Two sketches differ in no more bits than the sets differ in shingles. There are at least half as
    many bits as shingles, and always a power of two.
    """
    bits = max(64, 1 << max(len(hashes) // 2 - 1, 0).bit_length())
    return np.packbits(np.bincount((hashes & np.uint64(bits - 1)).view(np.int64), minlength=bits) & 1).tobytes()


def may_be_similar(a: bytes, b: bytes, sizes: int, percent: int) -> bool:
    """Whether two sets with these sketches, and so many shingles together, can reach the similarity.

    A longer sketch is folded to the length of the shorter one.
    """
    short = min(len(a), len(b))
    a, b = (np.bitwise_xor.reduce(np.frombuffer(x, np.uint8).reshape(-1, short), axis=0) for x in (a, b))
    least_shared = -(-percent * sizes // (100 + percent))
    return int(np.bitwise_count(a ^ b).sum()) <= sizes - 2 * least_shared


def _digests(size: int):
    """(doc_id, text_key, n_shingles, node, sketch) for every document; node is NULL for an empty set."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            hashes, begins = _sets(raw_texts(batch), size)
            n = np.diff(begins)
            sketches = [sketch(hashes[i:j]) for i, j in zip(begins, begins[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(n), pa.array(_nodes(hashes, begins), mask=n == 0),
                                              pa.array(sketches, pa.binary())], ["doc_id", "text_key", "n_shingles", "node", "sketch"])
    return digest


def _counted(size: int):
    """(slot, docs): how many documents of the task hold a shingle of each counter."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in text_chunks(batches):
            hashes, _ = _sets(raw_texts(batch), size)
            docs += np.bincount((hashes >> np.uint64(64 - COUNTER_BITS)).view(np.int64), minlength=len(docs))
        used = np.flatnonzero(docs)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(docs[used])], ["slot", "docs"])
    return count


def prefix(frequencies: np.ndarray, percent: int, usual: float) -> tuple[int, int]:
    """(length, needed) of the cheapest prefix of a set, given its shingles' counters in ascending order.

    usual is what a counter holds anyway, from shingles that nobody shares. The pairs that share k prefix shingles are
    at most the prefix entries of other documents divided by k.

    >>> prefix(np.array([0] * 16 + [9] * 84), 85, 0), prefix(np.array([9] * 100), 85, 0)
    ((16, 1), (17, 2))
    """
    n = len(frequencies)
    least = -(-percent * n // 100)
    needed = np.arange(1, min(MOST_NEEDED, least) + 1)
    shared = np.concatenate([[0], np.cumsum(np.maximum(frequencies[:n - least + len(needed)] - usual, 0))])
    cost = shared[n - least + needed] * (1 + VERIFY_COST / needed)
    best = int(np.argmin(cost))
    return n - least + best + 1, best + 1


_ENTRY = "token long, node long, at int, size int, needed int, typical double"
_KEPT = ["node", "at", "size", "needed", "before"]


def _prefixes(size: int, percent: int, counters):
    """One row for each prefix shingle of each different set; typical is how widespread the prefix is."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        usual = float(np.median(counters.value))
        for batch in text_chunks(batches):
            hashes, begins = _sets(raw_texts(batch), size)
            docs = counters.value[hashes >> np.uint64(64 - COUNTER_BITS)]
            order = np.lexsort((hashes, docs, np.repeat(np.arange(batch.num_rows), np.diff(begins))))
            hashes, docs = hashes[order].view(np.int64), docs[order]
            nodes = _nodes(hashes.view(np.uint64), begins)
            rows = []
            for i in np.unique(nodes, return_index=True)[1]:
                begin, n = begins[i], begins[i + 1] - begins[i]
                if n:
                    length, needed = prefix(docs[begin:begin + n], percent, usual)
                    rows.append((begin, length, nodes[i], n, needed, docs[begin:begin + length].mean()))
            if rows:
                begin, length, node, n, needed, typical = (np.array(c) for c in zip(*rows))
                row = np.repeat(np.arange(len(rows)), length)
                at = np.arange(len(row)) - (np.cumsum(length) - length)[row]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[begin[row] + at]), pa.array(node[row]), pa.array(at.astype(np.int32)), pa.array(n[row].astype(np.int32)),
                     pa.array(needed[row].astype(np.int32)), pa.array(typical[row])], ["token", "node", "at", "size", "needed", "typical"])
    return cut


def _within_reach(a: str, b: str, percent: int) -> Column:
    """Whether two sets that share a shingle may be similar.

    It must stand early enough in both prefixes, and what they may share before and after it must suffice.
    """
    overlap = f"(({percent} * ({a}.size + {b}.size) + {99 + percent}) div {100 + percent})"
    needed = f"least({a}.needed, {b}.needed)"
    return F.expr(f"100 * least({a}.size, {b}.size) >= {percent} * greatest({a}.size, {b}.size) and "
                  f"least({a}.before, {b}.before) + least({a}.size - {a}.at, {b}.size - {b}.at) >= {overlap} and "
                  f"{a}.at < {a}.size - {overlap} + {needed} and {b}.at < {b}.size - {overlap} + {needed}")


def _shared_entries(entries: DataFrame) -> DataFrame:
    """The prefix shingles that several prefixes have, with before: how many such stand before them.

    What two sets share before a shingle of both prefixes also lies in both prefixes, so no more than that.
    """
    shared = entries.groupBy("token").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most").select("token")
    before = F.row_number().over(Window.partitionBy("node").orderBy("at")) - 1
    return stored(entries.join(shared, "token", "left_semi").distinct().withColumn("before", before), "shared-prefixes")


def _not_ruled_out(percent: int):
    """The pairs (a, b) whose sketches allow them to be similar."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("sketch_a", "sketch_b", "sizes"))
            yield batch.select(["a", "b"]).filter(pa.array([may_be_similar(*x, percent) for x in zip(*columns)], pa.bool_()))
    return keep


def _similar(size: int, percent: int):
    """The pairs (a, b) whose texts text_a and text_b have similar sets of shingles."""
    def shingles(text: bytes) -> set:
        words = text.lower().split()
        return set(zip(*[words[i:] for i in range(size)])) or {tuple(words)}

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, of_last = None, set()
        for batch in text_chunks(batches, "text_a"):
            good = []
            for a, b in zip(raw_texts(batch, "text_a"), raw_texts(batch, "text_b")):
                if b != last:
                    last, of_last = b, shingles(b)
                of_a = shingles(a)
                both = len(of_a & of_last)
                good.append(100 * both >= percent * (len(of_a) + len(of_last) - both))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))
    return verify


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()


def _verified(docs: DataFrame, digests: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The links among candidate pairs (a, b) of sets, stored; b is the one that many pairs may share."""
    pairs = stored(pairs, "candidates")
    sets = stored(digests.join(_ends(pairs), "node", "left_semi").dropDuplicates(["node"]), "sketches")
    a, b = (sets.select(F.col("node").alias(x), F.col("sketch").alias(f"sketch_{x}"), F.col("n_shingles").alias(f"size_{x}")) for x in "ab")
    sketched = pairs.join(a, "a").join(b, "b").select("a", "b", "sketch_a", "sketch_b", F.expr("size_a + size_b").alias("sizes"))
    pairs = stored(sketched.mapInArrow(_not_ruled_out(percent), "a long, b long"), "candidates")

    wanted = sets.join(_ends(pairs), "node", "left_semi").select("node", F.col("text_key").alias("wanted"))
    wanted = broadcast_if_small(stored(wanted, "wanted"))
    texts = stored(docs.join(wanted, F.col("text_key") == F.col("wanted")).select("node", "text").dropDuplicates(["node"]), "compared")
    both = (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b"))
    return stored(both.select("a", "b", "text_a", "text_b").mapInArrow(_similar(size, percent), "a long, b long"), "links")


def _candidates(entries: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of sets in different components that share enough prefix shingles.

    For each shingle, the sets outside its largest component are paired with all others.
    """
    known = entries.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    known = stored(known.select("token", *_KEPT, "component"), "entries")
    several = (known.groupBy("token", "component").count().groupBy("token")
               .agg(F.count("*").alias("components"), F.max(F.struct("count", "component"))["component"].alias("largest"))
               .where("components > 1").select("token", "largest"))
    live = stored(known.join(several, "token"), "entries")
    a, b = live.where("component != largest").alias("a"), live.alias("b")
    once = F.expr("a.component != b.component and (b.component = b.largest or a.node < b.node)")
    return (a.join(b, (F.col("a.token") == F.col("b.token")) & once & _within_reach("a", "b", percent))
            .groupBy(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
            .agg(F.count("*").alias("shared"), F.first(F.expr("least(a.needed, b.needed)")).alias("needed"))
            .where("shared >= needed").select("a", "b"))


def similar_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Two documents are linked when the shingles they share are at least that percentage of all
    shingles of the two; component_id is the smallest doc_id reachable by links. docs needs ``doc_id`` and ``text``; other
    columns are ignored. Words are lower-cased (A-Z). A text with fewer words than a shingle is one shingle; one without
    words, or NULL, has none and is linked with nothing. Repeated rows are returned as often as they come. A NULL
    doc_id gets the component of its text, which is NULL if no row of it has a doc_id. Equal sets are
    recognised by 64-bit digests.
    """
    if not 1 <= percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    digests = stored(docs.mapInArrow(_digests(shingle_words), "doc_id long, text_key long, n_shingles long, node long, sketch binary"), "digests")

    counted = docs.select("text").mapInArrow(_counted(shingle_words), "slot int, docs long").groupBy("slot").agg(F.sum("docs").alias("docs")).toArrow()
    counters = np.zeros(1 << COUNTER_BITS, np.int64)
    counters[np.asarray(counted.column("slot"))] = np.asarray(counted.column("docs"))
    counters = spark.sparkContext.broadcast(counters)
    entries = stored(docs.select("text").mapInArrow(_prefixes(shingle_words, percent, counters), _ENTRY), "prefixes")

    entries = _shared_entries(entries)
    hubs = entries.groupBy("token").agg(F.max(F.struct("typical", *_KEPT)).alias("hub"))
    typical = (entries.select("token", F.struct(*_KEPT).alias("x")).join(hubs, "token")
               .where(F.expr("x.node != hub.node") & _within_reach("x", "hub", percent))
               .groupBy(F.col("x.node").alias("a"), F.col("hub.node").alias("b")).count()
               .groupBy("a").agg(F.max(F.struct("count", "b"))["b"].alias("b")))
    near_hubs = _verified(docs, digests, typical, shingle_words, percent)
    rest = _verified(docs, digests, _candidates(entries, connected_components(near_hubs), percent), shingle_words, percent)

    groups = connected_components(near_hubs.union(rest)).withColumnRenamed("component", "group")
    known = digests.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    first = known.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return (known.join(first, "group", "left")
            .select("doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))


def similar_groups_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of every document whose members share most of their word sequences."""
    return similar_groups(read_documents(spark, tables_dir))

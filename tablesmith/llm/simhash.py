"""Find near copies of documents: SimHash fingerprints linked at a few differing bits.

Candidates come from anchor points. Of two 64-bit fingerprints that differ in at most four bits,
one half differs in at most two. The code words of the Hamming code of length 31 cover each half:
every value is within one bit of a code word. Values two bits apart have a value between them, one
bit from both, so both are within two bits of the code word that covers it. Each fingerprint is
therefore copied to the code words (anchors) within the covering radius plus half the distance:
16 for each half at most. Fingerprints that share an anchor are compared bit by bit.

Equal fingerprints are one row in all of this, and an anchor's fingerprints give a spanning forest of
their links rather than all pairs, which is all that the components need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm.components import connected_components
from tablesmith.llm.documents import raw_texts, read_documents, stored, text_chunks

SHINGLE_WORDS = 4
MAX_BITS = 4
_SEED = 42


def _fingerprint(text: bytes, size: int) -> int:
    words = text.lower().split()  # lower() of bytes changes A-Z only
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths) - 1
    starts = (ends - lengths + 1)[:max(1, len(words) - size + 1)].tolist()
    ends = ends[min(size, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], _SEED) for a, b in zip(starts, ends)], dtype=">u8")
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits): the 64-bit SimHash of every text over its word shingles, repeats included.

    A text with fewer words than a shingle is one shingle; one without words, or NULL, has zero.
    """
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            bits = [_fingerprint(t, shingle_words) for t in raw_texts(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits, pa.int64())], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(compute, "doc_id long, bits long")


def _shifts() -> np.ndarray:
    """Row s: what to flip in a 31-bit value with syndrome s to reach each code word within two bits."""
    flips = np.zeros((32, 16), np.int64)
    for s in range(1, 32):
        pairs = [(1 << i - 1) | (1 << (i ^ s) - 1) for i in range(1, 32) if i < i ^ s]
        flips[s] = [1 << s - 1, *pairs]
    return flips


def _syndrome(values: np.ndarray) -> np.ndarray:
    """The exclusive or of the positions (from 1) of all bits set: zero for code words."""
    out = np.zeros(len(values), np.int64)
    for bit in range(5):
        mask = sum(1 << i - 1 for i in range(1, 32) if i >> bit & 1)
        out |= (np.bitwise_count(values & mask).astype(np.int64) & 1) << bit
    return out


def _differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))  # of a negative number it would count the absolute value


def _copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(anchor, bits, node): each fingerprint once for every anchor near one of its halves."""
    flips = _shifts()
    for batch in batches:
        bits, node = (np.asarray(batch.column(c)) for c in ("bits", "node"))
        for half in (0, 1):
            value = (bits >> 32 * half) & 0x7FFFFFFF
            syndrome = _syndrome(value)
            anchors = value[:, None] ^ flips[syndrome] | half << 31
            used = np.ones(anchors.shape, bool)
            used[syndrome == 0, 1:] = False  # another code word is three bits away at least
            row = np.nonzero(used)[0]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchors[used], bits[row], node[row])],
                                             ["anchor", "bits", "node"])


def _spanning_links(bits: np.ndarray, node: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected within one anchor, each node reached once."""
    left = np.arange(len(bits))
    reached: list[int] = []
    while len(left):
        if not reached:
            reached, left = [left[0]], left[1:]
        at = reached.pop()
        near = _differing(bits[left], bits[at]) <= most
        if near.any():
            yield np.full(near.sum(), node[at]), node[left[near]]
            reached += left[near].tolist()
            left = left[~near]


def _linked(most: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links among the fingerprints of each anchor; rows come in order of the anchor."""
        rest = [np.empty(0, np.int64)] * 3
        for batch in _with_end(batches):
            if batch is not None:
                rest = [np.concatenate([r, np.asarray(batch.column(i))]) for i, r in enumerate(rest)]
            anchor, bits, node = rest
            if not len(anchor):
                continue
            # the last anchor may go on in the next batch
            stop = len(anchor) if batch is None else int(np.searchsorted(anchor, anchor[-1]))
            rest = [x[stop:] for x in rest]
            anchor, bits, node = anchor[:stop], bits[:stop], node[:stop]
            starts = np.flatnonzero(np.diff(anchor, prepend=-1))
            sizes = np.diff(starts, append=stop)
            found = []
            small = np.repeat(sizes, sizes) <= 8
            for step in range(1, 8):  # all pairs of up to eight, for all such anchors at once
                same = small[step:] & (anchor[step:] == anchor[:-step])
                near = np.flatnonzero(same)
                near = near[_differing(bits[near], bits[near + step]) <= most]
                found.append((node[near], node[near + step]))
            for start, size in zip(starts[sizes > 8].tolist(), sizes[sizes > 8].tolist()):
                found += _spanning_links(bits[start:start + size], node[start:start + size], most)
            a, b = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return link


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, bits, component_id) for every document, also those without near copies.

    Documents are linked when their fingerprints differ in at most max_bits (0 to 4) bits;
    component_id is the smallest doc_id reachable through links. docs needs ``doc_id`` and ``text``;
    other columns are ignored. Texts without words are linked to each other. Repeated rows are
    returned as often as they come; a row with a NULL doc_id gets the component of its
    fingerprint, which is NULL if no row with a doc_id has or is linked to that fingerprint.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be from 0 to 4")
    docs = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = docs.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("node"))
    copies = distinct.mapInArrow(_copies, "anchor long, bits long, node long")
    links = (copies.repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(_linked(max_bits), "a long, b long"))
    components = connected_components(links)
    of_bits = (distinct.join(components, "node", "left")
               .select("bits", F.coalesce("component", "node").alias("component_id")))
    return docs.join(of_bits, "bits", "left").select("doc_id", "bits", "component_id")


def near_copy_groups_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near copies it belongs to."""
    found = near_copies(read_documents(spark, tables_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")

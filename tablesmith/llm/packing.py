"""Pack tokenised documents into training sequences of bounded length.

Whole windows of a document become sequences of their own. What is left of the documents is
spread over windows by Karmarkar-Karp multiway differencing: every piece starts as a partition
of its own into k windows, one of them filled, and the two partitions with the largest imbalance
are merged again and again, the fullest window of one with the emptiest of the other. The sums
end up nearly equal; when one exceeds the capacity, the window count rises and the pieces are
dealt anew.

Groups of documents are packed where they are read, so no tokens are shuffled, and a lost task
is simply run again with the same result.
"""

from __future__ import annotations

import functools
import heapq
import os
import re
import unicodedata
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm.documents import raw_texts, read_documents, text_chunks

SEQUENCE_TOKENS = 2048
END_ID = 1
#: Pieces longer than this are cut before they are dealt to windows; more pieces balance better.
PIECE_TOKENS = 512
#: Neighbouring pieces are dealt as one as long as they have no more tokens than this together.
BUNDLE_TOKENS = 64
#: Tokens that are packed together: about 256 windows of the default length.
GROUP_TOKENS = 1 << 19
#: Words whose ids a task remembers; beyond this it starts afresh, which bounds its memory.
REMEMBERED_WORDS = 300_000

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long")


def balanced_windows(sizes: list[int], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Deal sizes to k windows by multiway differencing: (window of each size, window sums).

    A partition only holds its filled windows, so that many sizes take little memory.

    >>> balanced_windows([8, 7, 6, 5, 4], 2)[1].tolist()
    [16, 14]
    """
    n = len(sizes)
    after = np.full(n, -1)  # the next piece in the same window
    heap: list[tuple] = []
    for i, size in enumerate(sizes):
        piece = np.array([i])
        heap.append((-size if k > 1 else 0, i, np.array([size]), piece, piece))
    heapq.heapify(heap)
    serial = n
    while len(heap) > 1:
        _, _, sums, first, last = heapq.heappop(heap)  # sums run from the fullest window down
        _, _, sums2, first2, last2 = heapq.heappop(heap)
        # the fullest window of one meets the emptiest of the other; only what k windows can't hold apart overlaps
        filled = min(k, len(sums) + len(sums2))
        total, begin, end = np.zeros(filled, np.int64), np.full(filled, -1), np.full(filled, -1)
        total[:len(sums)], begin[:len(sums)], end[:len(sums)] = sums, first, last
        total[filled - len(sums2):] += sums2[::-1]
        begin2, end2 = begin[filled - len(sums2):], end[filled - len(sums2):]
        first2, last2, both = first2[::-1], last2[::-1], begin2 >= 0
        after[end2[both]] = first2[both]
        begin2[~both] = first2[~both]
        end2[:] = last2
        order = np.argsort(-total, kind="stable")
        sums, first, last = total[order], begin[order], end[order]
        least = int(sums[-1]) if filled == k else 0
        heapq.heappush(heap, (least - int(sums[0]), serial, sums, first, last))
        serial += 1
    window = np.zeros(n, np.int64)
    if not heap:
        return window, np.zeros(k, np.int64)
    _, _, sums, first, _ = heap[0]
    for w, i in enumerate(first):
        while i >= 0:
            window[i] = w
            i = after[i]
    return window, np.concatenate([sums, np.zeros(k - len(sums), np.int64)])


def bundled(sizes: list[int], most: int) -> list[int]:
    """The bundle of each size: neighbours are put together while their sum is no more than that.

    >>> bundled([1, 1, 1, 5, 1], 3)
    [0, 0, 0, 1, 2]
    """
    out, room, bundle = [], 0, -1
    for size in sizes:
        if size > room:
            bundle, room = bundle + 1, most
        room -= size
        out.append(bundle)
    return out


def windows_within(sizes: list[int], capacity: int) -> np.ndarray:
    """The window of each size, with no more windows than needed to keep all within capacity."""
    k = max(1, -(-sum(sizes) // capacity))
    while True:
        window, sums = balanced_windows(sizes, k)
        if sums.max(initial=0) <= capacity:
            return window
        k += 1


@functools.lru_cache(maxsize=2)
def _word_ids(tokenizer_json: str):
    """A function from a word to its token ids as little-endian 32-bit numbers.

    Words of Latin letters, digits and ASCII punctuation are lower-cased and cut here and only
    merged by the tokenizer, which is much faster; all others go through it entirely.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    ends = r"'s|'t|'re|'ve|'m|'ll|'d|"
    ascii_pieces = re.compile(ends + r"[a-z]+|[0-9]|[^\sa-z0-9]+").findall
    latin_pieces = regex.compile(ends + r"\p{L}+|\p{N}|[^\s\p{L}\p{N}]+").findall
    latin = regex.compile(r"[!-;=?-~À-ÖØ-öø-įĲ-ňŊ-ſ]+").fullmatch
    # Byte-level tokenizers write bytes that have no printable character of their own from U+0100 on.
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    other = [b for b in range(256) if b not in own]
    letters = {b: chr(256 + i) for i, b in enumerate(other)}
    merge, known = tokenizer.model.tokenize, {}

    def ids(word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if text.isascii() and text.isprintable() and "<" not in text:
            pieces = ascii_pieces(text.lower())
        elif latin(text):
            pieces = [x.encode().decode("latin-1").translate(letters)
                      for x in latin_pieces(unicodedata.normalize("NFC", text).lower())]
        else:
            return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        for piece in pieces:
            if piece not in known:
                known[piece] = array("I", [t.id for t in merge(piece)]).tobytes()
        return b"".join([known[x] for x in pieces])

    return ids


def token_ids(tokenizer_json: str):
    """A function from UTF-8 text to its token ids, as little-endian 32-bit numbers."""
    of_word, known = _word_ids(tokenizer_json), {}

    def encode(text: bytes) -> bytes:
        found = text.split()
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        for word in set(found).difference(known):
            known[word] = of_word(word)
        return b"".join(map(known.__getitem__, found))

    return encode


def _pieces(group: list[tuple], first_sequence: int, capacity: int) -> tuple[list[tuple], int]:
    """Rows for the pieces of (doc_id, ids) pairs and the number of the next free sequence."""
    rows, rest, sequence = [], [], first_sequence
    for doc_id, ids in group:
        total = len(ids) // 4
        whole = total - total % capacity
        for start in range(0, whole, capacity):
            rows.append((doc_id, start, capacity, zlib.crc32(ids[4 * start:4 * (start + capacity)]), total, sequence, 0))
            sequence += 1
        rest += [(doc_id, start, min(PIECE_TOKENS, total - start), ids, total)
                 for start in range(whole, total, PIECE_TOKENS)]
    if rest:
        bundle = bundled([r[2] for r in rest], min(BUNDLE_TOKENS, capacity))
        window = windows_within(np.bincount(bundle, [r[2] for r in rest]).astype(int).tolist(), capacity)[bundle]
        offsets = np.zeros(window.max() + 1, np.int64)
        for (doc_id, start, length, ids, total), w in zip(rest, window.tolist()):
            rows.append((doc_id, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]), total,
                         sequence + w, int(offsets[w])))
            offsets[w] += length
        sequence += len(offsets)
    return rows, sequence


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID) -> DataFrame:
    """Cut the tokens of all documents into pieces and place them in sequences.

    docs needs ``doc_id`` and ``text``; other columns are ignored. tokenizer_json is the text of
    a lower-casing byte-level tokenizer file. Every document ends with ``end_id``, so a NULL or
    empty text is that one token; rows with a repeated or NULL doc_id are packed like any other.
    Returns one row per piece: where it starts in its document (``start``, ``length``), a
    checksum of its ids, and its place (``sequence_id``, ``offset``). An empty table gives no rows.
    """
    end = np.array([end_id], dtype="<u4").tobytes()
    schema = pa.schema([(c.split()[0], pa.int64()) for c in PIECES.split(", ")])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_ids(tokenizer_json)
        group, tokens, sequence = [], 0, 0

        def packed():
            nonlocal sequence
            rows, sequence = _pieces(group, sequence, capacity)
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
            return pa.RecordBatch.from_arrays([*columns, pa.array([part] * len(rows), pa.int64())],
                                              schema=schema.append(pa.field("part", pa.int64())))

        part = None
        for batch in text_chunks(batches):
            part = batch.column("part")[0].as_py() if part is None else part
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), raw_texts(batch)):
                ids = encode(text) + end
                group.append((doc_id, ids))
                tokens += len(ids) // 4
                if tokens >= GROUP_TOKENS:
                    yield packed()
                    group, tokens = [], 0
        if group:
            yield packed()

    numbered = docs.select(F.col("doc_id").cast("long"), "text", F.spark_partition_id().cast("long").alias("part"))
    pieces = numbered.mapInArrow(pack, PIECES + ", part long")
    return pieces.withColumn("sequence_id", F.shiftleft("part", 36) + F.col("sequence_id")).drop("part")


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The text of a tokenizer file; folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def packed_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every token of every document in a training sequence of at most 2,048 tokens."""
    return pack_documents(read_documents(spark, tables_dir), read_tokenizer())

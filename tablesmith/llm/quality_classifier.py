"""Score the quality of texts by how well they compress with good and with bad examples.

Two zstandard dictionaries are trained, one on good and one on bad labelled texts; each holds the passages
that help most over all its texts. A text like the good ones becomes smaller with the first. The
difference of the two compressed sizes, as a share of their sum and of the text's length, is turned into the
probability of a good label by logistic regression on labelled texts that are in neither dictionary. As text that
repeats itself is small with either, the regression also gets the compressed share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm.documents import raw_texts, read_documents, text_chunks
from tablesmith.sources.tables import read_table

#: Labelled texts of each class that a dictionary is built from, and as many for calibration.
SAMPLE_ROWS = 500
#: Longer texts are not taken into the samples (they are scored like all others).
SAMPLE_BYTES = 20_000
DICTIONARY_BYTES = 112_640


def trained_dictionary(texts: list[bytes]) -> bytes:
    """A dictionary of the passages that most texts share; too few texts to train on are the dictionary themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts, k=200, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)


def size_differences(texts: list[bytes], good: bytes, bad: bytes) -> np.ndarray:
    """For each text: how much smaller it becomes with the good examples than with the bad, as a share of both
    compressed sizes and of its length; and its compressed share."""
    sizes = []
    for examples in (good, bad):
        d = zstandard.ZstdCompressionDict(examples, dict_type=zstandard.DICT_TYPE_AUTO)
        d.precompute_compress(level=3)
        compress = zstandard.ZstdCompressor(dict_data=d, write_content_size=False, write_dict_id=False).compress
        sizes.append(np.array([len(compress(t)) for t in texts], float))
    length = np.array([len(t) + 1 for t in texts], float)
    return np.column_stack([(sizes[1] - sizes[0]) / (sizes[0] + sizes[1]), (sizes[1] - sizes[0]) / length, sizes[0] / length])


def calibrated(x: np.ndarray, y: np.ndarray):
    """A function from rows like x to the probability of y = 1, by regularised logistic regression."""
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    design = lambda rows: np.column_stack([(rows - mean) / spread, np.ones(len(rows))])
    probability = lambda rows, w: 1 / (1 + np.exp(-np.clip(design(rows) @ w, -30, 30)))
    d, w = design(x), np.zeros(x.shape[1] + 1)
    for _ in range(60):
        p = probability(x, w)
        w = w + np.linalg.solve((d.T * (p * (1 - p))) @ d + 1e-2 * np.eye(len(w)), d.T @ (y - p) - 1e-2 * w)
    return lambda rows: probability(rows, w)


def score_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(doc_id, held_out, score, predicted): the probability that each document is labelled good.

    docs needs ``doc_id`` and ``text``, labels ``doc_id`` and ``quality`` (1 good, 0 bad); other columns are
    ignored. One fold in three, by the checksum of the doc_id, is held out from learning. A NULL text is
    scored like an empty one, and repeated rows alike. Without labels of both kinds every score is 0.5.
    """
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    docs = docs.select("doc_id", "text", fold.alias("held_out"))
    # Ids are chosen before texts are read, so no more than the samples is joined and sent.
    chosen = [labels.where((F.col("quality") == q) & F.col("doc_id").isNotNull() & ~fold).select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(2 * sample_rows) for q in (0, 1)]
    known = docs.where(F.octet_length("text").between(1, SAMPLE_BYTES)).join(
        F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select("doc_id", "quality", "text").collect()
    samples = {q: [r.text.encode() for r in sorted(known) if r.quality == q] for q in (0, 1)}
    if min(map(len, samples.values())) < 2:
        return docs.select("doc_id", "held_out", F.lit(0.5).alias("score"), F.lit(1).alias("predicted"))
    bad, good = (trained_dictionary(samples[q][::2]) for q in (0, 1))
    rest = [size_differences(samples[q][1::2], good, bad) for q in (0, 1)]
    probability = calibrated(np.concatenate(rest), np.repeat([0.0, 1.0], [len(x) for x in rest]))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            p = probability(size_differences(raw_texts(batch), good, bad))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(p),
                                              pa.array((p >= 0.5).astype(np.int32))], ["doc_id", "held_out", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(scored, f"doc_id {kind}, held_out boolean, score double, predicted int")


def quality_scores_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of a good label for every document."""
    return score_quality(read_documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))

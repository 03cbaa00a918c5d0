"""From raw documents to training sequences: the stages of the corpus, each stored before the next.

Quality rules reject documents, copied lines go, one document of each group of near copies stays,
documents that contain benchmark items go, and what is left is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm.decontamination import benchmark_overlaps
from tablesmith.llm.documents import read_documents, stored
from tablesmith.llm.line_dedup import remove_repeated_lines
from tablesmith.llm.packing import pack_documents, read_tokenizer
from tablesmith.llm.quality_rules import judge_documents
from tablesmith.llm.simhash import near_copies
from tablesmith.sources.tables import read_table


#: Benchmark items of fewer words also occur in text that has nothing to do with the benchmark.
EVIDENCE_WORDS = 8


def _keyed(docs: DataFrame) -> DataFrame:
    """Add _row_key, which tells rows apart also when their doc_id is NULL or repeated with another text."""
    return docs.withColumn("_row_key", F.xxhash64("doc_id", "text"))


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the fixed limits or the learned rules reject."""
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    judged = judge_documents(rows, read_table(spark, tables_dir, "labels"), keys=("doc_id", "row"))
    return judged.where("kept").select("row.*")


def drop_copied_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that occur earlier; n_chars follows the text."""
    left = remove_repeated_lines(docs, counts=False)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return left


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: of the smallest doc_id, or of any if all are NULL."""
    keyed = _keyed(docs)
    groups = near_copies(keyed.select(F.col("_row_key").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row_key"), "component_id")
    rows = stored(groups.distinct().join(keyed.groupBy("_row_key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n")), "_row_key"),
                  "near-copy-rows")
    first = rows.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row_key"))["_row_key"].alias("_row_key")).select("_row_key")
    copies = rows.join(first, "_row_key", "left_anti").select("_row_key")
    repeated = rows.where("n > 1").select("_row_key")
    single = keyed.join(stored(copies.union(repeated).distinct(), "near-copies"), "_row_key", "left_anti")
    repeated = stored(repeated.join(first, "_row_key", "left_semi"), "repeated-rows")
    if repeated.isEmpty():  # spares a second reading of all texts
        return single.select(docs.columns)
    one_of_each = keyed.join(repeated, "_row_key", "left_semi").dropDuplicates(["_row_key"])
    return single.unionByName(one_of_each).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item, if it has enough words to tell it from ordinary text."""
    keyed = _keyed(docs)
    found = benchmark_overlaps(keyed.select(F.col("_row_key").alias("doc_id"), "text"), read_table(spark, tables_dir, "benchmark"))
    found = found.where(F.col("item_words") >= EVIDENCE_WORDS)
    return keyed.join(found.select(F.col("doc_id").alias("_row_key")).distinct(), "_row_key", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the tokens of all remaining documents in training sequences."""
    return pack_documents(docs, read_tokenizer())


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_copied_lines),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; every result but the last is stored and read again."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)

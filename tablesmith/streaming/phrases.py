"""A lexeme index of phrases that grows while they arrive as a stream.

Every micro-batch adds its own entries, (lexeme, id, occurrences), in a folder named by its id and sorted by
lexeme. A batch that runs again after a stop replaces its folder, so no phrase is lost or counted
twice, and earlier entries are never rewritten. Searches and counts read all folders as one table and
skip the parts of each file that cannot hold the lexeme.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.operators.lexemes import lexeme_tokens, search_postings
from tablesmith.session import work_dir
from tablesmith.sources.tables import table_path

PHRASE_SCHEMA = "id bigint, description string"
INDEX_SCHEMA = "lexeme string, id bigint, occurrences bigint, batch bigint"


def index_phrases(spark: SparkSession, source: str, index_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 1) -> None:
    """Add the phrases (id, description) that arrived in ``source`` as Parquet files to the index.

    Processes what is there and stops; the next call goes on from the checkpoint.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        entries = lexeme_tokens(batch, "id", "description").groupBy("lexeme", "id").agg(F.count("*").alias("occurrences"))
        (entries.hint("rebalance", "lexeme").sortWithinPartitions("lexeme", "id")
         .write.mode("overwrite").parquet(f"{index_dir}/batch={batch_id}"))

    stream = spark.readStream.schema(PHRASE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    stream.writeStream.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).foreachBatch(add).start().awaitTermination()


def lexeme_index(spark: SparkSession, index_dir: str) -> DataFrame:
    """(lexeme, id, occurrences) of all batches so far."""
    return spark.read.schema(INDEX_SCHEMA).parquet(index_dir).drop("batch")


def search_phrases(spark: SparkSession, index_dir: str, terms: Iterable[str]) -> DataFrame:
    """Ids of the indexed phrases that hold every term after English normalisation."""
    return search_postings(lexeme_index(spark, index_dir).select("lexeme", "id"), list(terms))


def lexeme_frequencies(spark: SparkSession, index_dir: str) -> DataFrame:
    """(lexeme, phrases, occurrences): in how many phrases each lexeme occurs, and how often."""
    per_phrase = lexeme_index(spark, index_dir).groupBy("lexeme", "id").agg(F.sum("occurrences").alias("occurrences"))
    return per_phrase.groupBy("lexeme").agg(F.count("*").alias("phrases"), F.sum("occurrences").alias("occurrences"))


def index_phrases_stream(spark: SparkSession, tables_dir: str, index_dir: str | None = None, checkpoint_dir: str | None = None) -> DataFrame:
    """Index the stored phrases as a stream; how often each lexeme occurs."""
    index, checkpoint = index_dir or work_dir(spark, "phrase_index"), checkpoint_dir or work_dir(spark, "phrase_stream")
    # as a pattern, since a stream takes a plain path for a folder and a table may be a single file
    index_phrases(spark, table_path(tables_dir, "randomtable") + "*", index, checkpoint)
    return lexeme_frequencies(spark, index)

"""Many searches at once, similarity joins and the streamed lexeme index, against one-by-one answers."""

import random
import re

import pytest
from pyspark.sql import functions as F
from tablesmith.plans import corpus, offences, reference_sql
from tablesmith.session import work_dir
from tablesmith.sources.tables import read_table
from tablesmith.streaming import phrases
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job, sql", [(corpus.search_dictionary_words, "arrays_per_dictionary_word"), (offences.match_misread_plates, "misread_plates")],
                         ids=["words", "plates"])
def test_job_matches_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert assert_same(job(spark, tables_dir), tables_dir, reference_sql(sql)) > 0


def test_index_has_no_row_for_each_trigram_of_an_array(spark):
    words = F.array(F.lit("harvest"), F.lit("moon"), F.lit("lantern"))
    index = corpus.write_array_index(spark.range(1000).select("id", words.alias("array_column")), work_dir(spark, "small-index"))
    stored = spark.read.option("recursiveFileLookup", "true").format("binaryFile").option("pathGlobFilter", "*.parquet").load(index)
    folders = {r.path.rsplit("/", 1)[0] for r in stored.select("path").collect()}
    assert sum(spark.read.parquet(folder).count() for folder in folders) < 2000


def test_index_does_not_depend_on_how_phrases_arrive(spark, sf001):
    base = work_dir(spark, "phrases")
    stored = read_table(spark, sf001, "randomtable")
    for part in range(3):
        stored.where(F.pmod("id", F.lit(3)) == part).coalesce(2).write.mode("append").parquet(f"{base}/landing")
        phrases.index_phrases(spark, f"{base}/landing", f"{base}/index", f"{base}/checkpoint")  # a restart each time
    frequencies = phrases.lexeme_frequencies(spark, f"{base}/index")
    at_once = phrases.index_phrases_stream(spark, sf001)
    assert frequencies.exceptAll(at_once).isEmpty() and at_once.exceptAll(frequencies).isEmpty()
    vectors = corpus.lexeme_vectors_job(spark, sf001).groupBy("lexeme").agg(F.count("*"), F.sum(F.size("positions")))
    assert frequencies.exceptAll(vectors).isEmpty() and vectors.exceptAll(frequencies).isEmpty()
    words = stored.where("description like '% %'").first().description.split()[:1]
    assert ({r.id for r in phrases.search_phrases(spark, f"{base}/index", words).collect()}
            == {r.id for r in corpus.lexeme_search_job(spark, sf001, words).collect()})


def test_batches_are_indexed_without_sampling_their_keys(spark, monkeypatch):
    monkeypatch.setattr(type(spark.range(1)), "repartitionByRange", None)  # it sends a sample of every batch to the driver
    base = work_dir(spark, "phrases")
    spark.createDataFrame([(1, "The cats are running cats")], phrases.PHRASE_SCHEMA).write.parquet(f"{base}/landing")
    phrases.index_phrases(spark, f"{base}/landing", f"{base}/index", f"{base}/checkpoint")
    assert phrases.lexeme_index(spark, f"{base}/index").count() == 2


def test_counts_phrases_and_occurrences(spark):
    base = work_dir(spark, "phrases")
    spark.createDataFrame([(1, "The cats are running cats"), (2, None), (3, "the")], phrases.PHRASE_SCHEMA).write.parquet(f"{base}/landing")
    phrases.index_phrases(spark, f"{base}/landing", f"{base}/index", f"{base}/checkpoint")
    assert {tuple(r) for r in phrases.lexeme_frequencies(spark, f"{base}/index").collect()} == {("cat", 1, 2), ("run", 1, 1)}


def test_whole_words_match_a_scan_in_python(spark, sf01):
    found = sorted(r.id for r in corpus.whole_word_regex_search_job(spark, sf01).collect())
    texts = read_table(spark, sf01, "testgin").select("id", corpus.render_literal("array_column").alias("t")).where("t is not null").collect()
    starts = lambda text: any(len(w) > 2 and w.startswith("ll") and w.isalpha() for w in re.findall(r"\w+", text))
    assert found == sorted(r.id for r in texts if starts(r.t)) and found

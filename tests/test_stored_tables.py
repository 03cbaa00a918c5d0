"""Stored tables: replacing, appending, adding to buckets, reading back empty ones, searching postings."""

from datetime import datetime

from pyspark.sql import functions as F

from tablesmith.operators import lexemes
from tablesmith.plans import checks, corpus, offences
from tablesmith.session import work_dir
from tablesmith.sources.sinks import add_to_buckets, partition_lookup, write_batch, write_table
from tablesmith.sources.tables import read_table


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_second_load_keeps_stored_people_and_can_run_again(spark):
    schema = "dni bigint, nombre string"
    out = work_dir(spark, "loads")
    # People made up for the test; one is delivered twice by the second load.
    add_to_buckets(spark.createDataFrame([(5, "old"), (150_000, "old")], schema), "dni", 100_000, out, 1)
    second = spark.createDataFrame([(5, "new"), (7, "new"), (7, "new"), (990_000, "new")], schema)
    for _ in range(2):
        add_to_buckets(second, "dni", 100_000, out, 2)
        got = _rows(spark.read.parquet(out).select("dni", "nombre", "bucket", "load"))
        assert got == [(5, "old", 0, 1), (7, "new", 0, 2), (150_000, "old", 1, 1), (990_000, "new", 9, 2)]
    assert [r.nombre for r in partition_lookup(spark, out, "dni", 100_000, 990_000).collect()] == ["new"]
    found = partition_lookup(spark, out, "dni", 100_000, 7)
    assert found.count() == 1 and all("bucket=0" in f for f in found.inputFiles())
    assert partition_lookup(spark, out, "dni", 100_000, 555_000).count() == 0


def test_empty_tables_are_stored_and_read_back(spark, sf001):
    folder = work_dir(spark, "empty")
    for name in ("persona", "empresas", "coche", "patentes", "infraccion", "veraz"):
        table = read_table(spark, sf001, name)
        write_table(table.limit(0) if name in ("persona", "veraz") else table, f"{folder}/{name}.parquet")
    counts = {r.table_name: tuple(r)[1:] for r in checks.load_registry_job(spark, folder).collect()}
    assert len(counts) == 6 and counts["veraz"] == counts["persona"] == (0, 0, 0) and counts["coche"][0] > 0
    assert offences.write_persona_partitioned(spark, folder).count() == 0
    assert offences.add_people_to_buckets(spark, folder).count() == 0


def test_a_term_of_every_row_is_written_by_several_tasks(spark):
    postings = spark.range(0, 20_000).select(F.lit("abc").alias("trigram"), "id")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # small partitions stay apart
    try:
        stored = spark.read.parquet(corpus.write_postings(postings, "trigram", work_dir(spark, "postings")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert len(stored.inputFiles()) > 1 and stored.count() == 20_000


def test_default_search_terms_are_stemmed_once_and_postings_agree(spark):
    folder = work_dir(spark, "phrases")
    df = spark.createDataFrame([(1, "cheese increases"), (2, "increase the cheeses"), (3, "cheese")],
                               "id bigint, description string")
    write_table(df, f"{folder}/randomtable.parquet")
    postings = work_dir(spark, "postings")
    corpus.write_postings(lexemes.lexeme_postings(df, "id", "description"), "lexeme", postings)
    assert _rows(corpus.lexeme_search_job(spark, folder)) == [(1,), (2,)]
    assert _rows(corpus.lexeme_search_job(spark, folder, postings_dir=postings)) == [(1,), (2,)]


def test_a_batch_may_omit_columns(spark):
    path = work_dir(spark, "omitted")
    write_batch(spark.createDataFrame([(1, "a", 2.5)], "n int, label string, amount double"), path, "batch", 1)
    write_batch(spark.createDataFrame([("b",)], "label string"), path, "batch", 2)
    second = spark.read.parquet(f"{path}/batch=2")
    assert dict(second.dtypes) == {"n": "int", "label": "string", "amount": "double"}
    assert {tuple(r) for r in spark.read.parquet(path).select("n", "label", "amount", "batch").collect()} == {(1, "a", 2.5, 1), (None, "b", None, 2)}

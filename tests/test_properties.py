"""Laws of the numbering, sampling, code, generator and bucket operators, and plan shapes."""

import re
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tablesmith.functions.draws import uniform
from tablesmith.operators import generators as G
from tablesmith.operators.relational import assign_serial, sample_rows
from tablesmith.plans.values import MAKERS
from tablesmith.session import work_dir
from tablesmith.sources.sinks import partition_lookup, write_range_partitioned
from tablesmith.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_assign_serial_is_dense_and_ordered_with_ties_and_a_hot_key(spark):
    base = datetime(2026, 1, 1)
    # One timestamp holds a third of the rows, some rows repeat exactly.
    rows = [(base, "hot")] * 300 + [(base + timedelta(seconds=i % 250), f"r{i % 7}") for i in range(600)]
    df = spark.createDataFrame(rows, "t timestamp, v string").repartition(5)
    out = assign_serial(df, ["t"], num_partitions=6).collect()
    serials = sorted(r.serial for r in out)
    assert serials == list(range(1, len(rows) + 1))
    by_serial = sorted(out, key=lambda r: r.serial)
    assert all(a.t <= b.t for a, b in zip(by_serial, by_serial[1:]))


def test_sample_rows_exact_and_stable(spark):
    df = spark.range(0, 5000).withColumn("k", F.col("id") % 3)
    a = sorted(r.id for r in sample_rows(df, 700, 42, ["id"]).collect())
    b = sorted(r.id for r in df.orderBy(uniform(42, "sample", F.col("id")), "id").limit(700).collect())
    assert len(a) == 700 and len(set(a)) == 700
    assert a == b
    assert a == sorted(r.id for r in sample_rows(df.repartition(7), 700, 42, ["id"]).collect())
    assert sample_rows(df, 10_000, 42, ["id"]).count() == 5000
    assert sample_rows(df.where("id < 0"), 10, 42, ["id"]).count() == 0


def test_sample_distinct_is_uniform_over_values(spark):
    from tablesmith.operators.relational import sample_distinct
    # One value holds most rows.
    df = spark.range(0, 9000).select(F.when(F.col("id") < 6000, 0).otherwise(F.col("id")).alias("k"))
    got = sorted(r.k for r in sample_distinct(df, ["k"], 300, 42).collect())
    want = sorted(r.k for r in df.distinct().orderBy(uniform(42, "sample", F.col("k")), "k").limit(300).collect())
    assert got == want
    assert sample_distinct(df, ["k"], 9000, 42).count() == 3001


def test_sample_offences_over_positions(spark, sf001):
    from tablesmith.plans.offences import sample_offences
    stored = read_table(spark, sf001, "infraccion")
    got = sample_offences(spark, sf001, n=500).collect()
    assert len(got) == 500
    have = Counter(tuple(r) for r in stored.collect())
    took = Counter(tuple(r) for r in got)
    assert all(took[k] <= have[k] for k in took)


def test_unique_codes(spark):
    df = spark.range(0, 3000).withColumnRenamed("id", "k")
    codes = [r.code for r in G.unique_code(df, "code", 4, 42, "k").collect()]
    assert len(codes) == len(set(codes)) == 3000
    assert all(len(c) == 4 and c[0] != "0" and c.isdigit() for c in codes)
    with pytest.raises(ValueError):
        G.unique_code(spark.range(0, 91).withColumnRenamed("id", "k"), "code", 2, 42, "k")


def test_random_foreign_key_uses_only_existing_sparse_keys(spark):
    parent = spark.createDataFrame([(3,), (17,), (17,), (None,), (1000,)], "id bigint")
    child = spark.range(0, 3000).withColumnRenamed("id", "k")
    got = Counter(r.fk for r in G.random_foreign_key(child, "fk", parent, "id", 42, "k").collect())
    assert set(got) == {3, 17, 1000}
    assert all(850 <= n <= 1150 for n in got.values())


def test_negative_keys_truncate_toward_zero(spark):
    df = spark.createDataFrame([(-10012345,), (-99999,), (99999,), (100000,)], "dni bigint")
    out = work_dir(spark, "neg-buckets")
    write_range_partitioned(df, "dni", 100_000, out)
    got = {r.dni: r.bucket for r in spark.read.parquet(out).collect()}
    assert got == {-10012345: -100, -99999: 0, 99999: 0, 100000: 1}
    assert partition_lookup(spark, out, "dni", 100_000, -10012345).count() == 1


def test_lag_within_key_matches_a_plain_window_with_a_hot_key(spark):
    from pyspark.sql import Window

    from tablesmith.operators.relational import lag_within_key
    # One key holds most rows, with repeated order values; rows made up for the test.
    rows = [("hot", i // 3, i % 5) for i in range(900)] + [(f"k{i % 13}", i, i % 2) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, t int, v int").repartition(4)
    got = lag_within_key(df, "k", ["t", "v"], "t", "prev", num_partitions=12)
    expected = df.withColumn("prev", F.lag("t").over(Window.partitionBy("k").orderBy("t", "v")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_validated_load_publishes_and_reruns_in_place(spark, odd):
    from tablesmith.plans.checks import load_registry
    out = work_dir(spark, "load-test")
    first = {r.table_name: tuple(r) for r in load_registry(spark, odd, out).collect()}
    again = {r.table_name: tuple(r) for r in load_registry(spark, odd, out).collect()}
    assert first == again
    people = spark.read.parquet(f"{out}/persona")
    assert {"status", "bucket"} <= set(people.columns)
    rejected = spark.read.parquet(f"{out}/persona/status=rejected")
    assert rejected.count() == first["persona"][3] > 0
    assert rejected.where(F.size("rules") == 0).count() == 0
    clean = spark.read.parquet(f"{out}/patentes/status=clean")
    assert clean.count() == first["patentes"][2]
    assert clean.where(F.size("rules") > 0).count() == 0


def test_lexeme_postings_vectors_and_search_agree(spark, sf01):
    from tablesmith.operators import lexemes
    phrases = read_table(spark, sf01, "randomtable")
    vectors = lexemes.lexeme_vectors(phrases, "id", "description").cache()
    postings = lexemes.lexeme_postings(phrases, "id", "description").cache()
    assert sorted((r.lexeme, r.id) for r in vectors.select("lexeme", "id").collect()) == \
        sorted((r.lexeme, r.id) for r in postings.collect())
    common = [r.lexeme for r in postings.groupBy("lexeme").count().orderBy(F.desc("count"), "lexeme").limit(2)
              .collect()]
    by_lexeme = {lx: {r.id for r in postings.where(F.col("lexeme") == lx).collect()} for lx in common}
    found = {r.id for r in lexemes.lexeme_search(phrases, "id", "description", common).collect()}
    assert found == by_lexeme[common[0]] & by_lexeme[common[1]]
    limited = lexemes.lexeme_postings(phrases, "id", "description", terms=[common[0], "the"])
    assert {r.lexeme for r in limited.collect()} == {common[0]}


def test_document_lookup_reads_only_the_holders_buckets(spark, sf01):
    from tablesmith.plans.offences import people_with_document, people_with_document_in_buckets
    docs = read_table(spark, sf01, "documento")
    people = read_table(spark, sf01, "persona")
    folder = work_dir(spark, "people-for-docs")
    write_range_partitioned(people, "dni", 1000, folder)
    row = (docs.where(F.col("documento.tipo") == "DNI").join(people.select("dni"), "dni")
               .select(F.col("documento.num").alias("num")).where(F.col("num").isNotNull()).orderBy("num").first())
    expected = sorted(map(tuple, people_with_document(docs, people, "DNI", row.num).collect()))
    got = people_with_document_in_buckets(spark, docs, folder, "DNI", row.num, width=1000)
    assert sorted(map(tuple, got.collect())) == expected and expected
    assert re.search(r"dynamicpruning[^\n]*bucket", _plan(got))

"""Generate the six-table vehicle registry, validate it and publish it.

People are generated from an integer range, makers are a literal table, models
draw an existing maker, plates draw an owner from the ID range and an existing
model, offences and credit listings sample existing plates and people. Every
value is a seeded function of its row key, so the same parameters rebuild
identical tables after a restart.
"""

from __future__ import annotations

from datetime import date

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tablesmith.functions.draws import ROUNDED, UNIFORM, choice, draw_int, uniform
from tablesmith.operators.generators import code_from_index, past_date, random_foreign_key
from tablesmith.operators.relational import sample_distinct
from tablesmith.plans import values as V
from tablesmith.session import run_concurrently
from tablesmith.sources.sinks import write_range_partitioned, write_table

PLATE_CODE_WIDTH = 6


def makers_table(spark: SparkSession, makers=V.MAKERS) -> DataFrame:
    """The literal makers table (id_emp, nombre_emp, pais), built inside the JVM."""
    rows = [F.struct(F.lit(a).alias("id_emp"), F.lit(b).alias("nombre_emp"), F.lit(c).alias("pais"))
            for a, b, c in makers]
    return spark.range(1).select(F.inline(F.array(*rows)))


def generate_offences(plates: DataFrame, as_of: date, n: int = 30, seed: int = V.DEFAULT_SEED) -> DataFrame:
    """One offence for each of min(n, d) distinct plates sampled without replacement."""
    sampled = sample_distinct(plates, ["patente"], n, seed, stream="infraccion.sample")
    return sampled.select(
        "patente",
        past_date(as_of, draw_int(uniform(seed, "infraccion.fecha", F.col("patente")), 0, 100, ROUNDED),
                  "days").alias("fecha"),
        choice(V.SEVERITIES, uniform(seed, "infraccion.gravedad", F.col("patente")), ROUNDED).alias("gravedad"),
    )


def generate_credit_listings(people: DataFrame, as_of: date, n: int = 70,
                             seed: int = V.DEFAULT_SEED) -> DataFrame:
    """Listings for min(n, d) distinct people sampled without replacement."""
    sampled = sample_distinct(people, ["dni"], n, seed, stream="veraz.sample")
    return sampled.select(
        "dni",
        past_date(as_of, draw_int(uniform(seed, "veraz.desde", F.col("dni")), 0, 100, ROUNDED),
                  "days").alias("desde"),
        F.lit(None).cast("string").alias("descripcion"),
    )


def _rule_counts(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """(table_name, rule, row_count, violations) for row rules, in one aggregation."""
    aggs = [F.count(F.lit(1)).alias("_ts_rows")] + [
        F.sum(F.when(F.coalesce(broken, F.lit(False)), 1).otherwise(0)).alias(f"_ts_r{i}")
        for i, (_, broken) in enumerate(rules)
    ]
    pairs = ", ".join(f"'{name}', _ts_r{i}" for i, (name, _) in enumerate(rules))
    return df.agg(*aggs).selectExpr(
        f"'{table}' as table_name", f"stack({len(rules)}, {pairs}) as (rule, violations)", "_ts_rows"
    ).select("table_name", "rule", F.col("_ts_rows").cast("bigint").alias("row_count"),
             F.col("violations").cast("bigint"))


def _key_rule(df: DataFrame, table: str, key: Column, primary: bool) -> DataFrame:
    """Rows breaking a primary key (repeated or NULL) or unique key (repeated, NULLs allowed)."""
    per_key = df.groupBy(key.alias("_ts_key")).agg(F.count(F.lit(1)).alias("_ts_n"))
    broken = (F.col("_ts_n") > 1) & F.col("_ts_key").isNotNull()
    if primary:
        broken = broken | F.col("_ts_key").isNull()
    return per_key.select(
        F.lit(table).alias("table_name"), F.lit("primary_key" if primary else "unique").alias("rule"), "_ts_n",
        F.when(broken, F.col("_ts_n")).otherwise(0).alias("_ts_broken"),
    ).groupBy("table_name", "rule").agg(F.sum("_ts_n").alias("row_count"), F.sum("_ts_broken").alias("violations"))


def registry_report(tables: dict[str, DataFrame], as_of: date) -> DataFrame:
    """Per-table, per-rule violation counts of the six registry tables."""
    p, e, c = tables["persona"], tables["empresas"], tables["coche"]
    pl, o, v = tables["patentes"], tables["infraccion"], tables["veraz"]
    parts = [
        _key_rule(p, "persona", F.col("dni"), True),
        _key_rule(e, "empresas", F.rtrim("id_emp"), True),
        _key_rule(c, "coche", F.col("id_coche"), True),
        _key_rule(pl, "patentes", F.rtrim("patente"), True),
        _rule_counts(pl, "patentes", [
            ("region_in_set", ~F.col("region").isin(*V.REGIONS)),
            ("dni_positive", ~(F.col("dni") > 0)),
        ]),
        _rule_counts(o, "infraccion", [("gravedad_declared", ~F.col("gravedad").isin(*V.SEVERITIES))]),
        _key_rule(v, "veraz", F.col("dni"), False),
        _rule_counts(v, "veraz", [("dni_positive", ~(F.col("dni") > 0))]),
    ]
    parts += [
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report

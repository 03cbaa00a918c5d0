"""Everything the registry knows about each person, as one wide row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.plans.checks import registry_tables
from tablesmith.session import work_dir
from tablesmith.sources.sinks import write_table

_COUNTS = ("documents", "plates", "makers", "offences", "grave")


def person_facts(t: dict[str, DataFrame]) -> DataFrame:
    """Counts and dates for every national ID that any table but the people mentions.

    Each table is first reduced to one row per person, and offences to one row per plate, so a
    fleet owner or a cloned plate is small before anything is joined. The reduced tables are then
    stacked and added up in one aggregation instead of being joined one after the other.
    """
    documents = (t["documento"].where("documento.tipo is not null and documento.num is not null")
                 .groupBy("dni").agg(F.count_distinct("documento.tipo", "documento.num").alias("documents")))
    plates = t["patentes"].groupBy("dni").agg(F.count("*").alias("plates"))
    makers = t["empresas"].select(F.rtrim("id_emp").alias("maker")).distinct()
    models = t["coche"].select("id_coche", F.rtrim("id_emp").alias("maker")).join(makers, "maker").distinct()
    driven = (t["patentes"].select("dni", "id_coche").distinct().join(models, "id_coche")
              .groupBy("dni").agg(F.count_distinct("maker").alias("makers")))
    per_plate = t["infraccion"].groupBy(F.rtrim("patente").alias("plate")).agg(
        F.count("*").alias("offences"), F.count_if(F.col("gravedad") == "GRAVE").alias("grave"), F.max("fecha").alias("last_fecha"))
    owners = t["patentes"].select("dni", F.rtrim("patente").alias("plate")).distinct()
    offences = owners.join(per_plate, "plate").groupBy("dni").agg(
        F.sum("offences").alias("offences"), F.sum("grave").alias("grave"), F.max("last_fecha").alias("last_fecha"))
    listings = t["veraz"].groupBy("dni").agg(F.max("desde").alias("desde")).withColumn("listed", F.lit(True))
    parts = (documents, plates, driven, offences, listings)
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).where("dni is not null")
    return stacked.groupBy("dni").agg(*[F.sum(c).alias(c) for c in _COUNTS], *[F.max(c).alias(c) for c in ("last_fecha", "listed", "desde")])


def person_dossier(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the dossier of every person: documents, plates, makers, offences and credit listing; return it read back."""
    t = registry_tables(spark, tables_dir)
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in _COUNTS]
    rows = t["persona"].select("dni").join(person_facts(t), "dni", "left").select(
        "dni", *counts, "last_fecha", F.coalesce("listed", F.lit(False)).alias("listed"), "desde")
    out = write_table(rows, out_dir or work_dir(spark, "person_dossier"))
    return spark.read.parquet(out)

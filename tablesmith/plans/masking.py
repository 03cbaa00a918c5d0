"""A copy of the registry that can be shared: new identities for people, plates and documents, same structure.

Every old value gets one new value, the same in all tables, so joins over the copy find what they find over the
original. New values come from a list of candidates of the same form, less those that the original holds
anywhere. Both sides are numbered, the old values in a random order that only the seed gives, and paired by number:
a one-to-one mapping without any retries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.functions.checks import CUIL_WEIGHTS
from tablesmith.functions.draws import UNIFORM, choice, uniform
from tablesmith.operators.relational import assign_serial
from tablesmith.plans import values as V
from tablesmith.plans.checks import registry_tables
from tablesmith.session import run_concurrently, work_dir
from tablesmith.sources.sinks import write_table

FIRST_NUMBER = 10_000_000
_TABLES = ("persona", "patentes", "infraccion", "veraz", "documento")


def new_values(old: DataFrame, candidate: Callable[[int], Column], seed: int) -> DataFrame:
    """(old, new) for every distinct non-null value of ``old``, a table of one column.

    ``candidate(n)`` makes a value from the column ``id`` (0 to n - 1), each different. Twice as many
    candidates as old values are enough, as no more than half of them can be old values themselves.
    """
    name = old.columns[0]
    values = old.where(F.col(name).isNotNull()).distinct().select(F.col(name).alias("old"))
    numbered = assign_serial(values, [uniform(seed, f"mask.{name}", "old"), F.col("old")], out="_ts_n")
    count = numbered.count()
    free = old.sparkSession.range(2 * count).select("id", candidate(2 * count).alias("new"))
    free = free.join(values, F.col("new") == F.col("old"), "left_anti")
    return numbered.join(assign_serial(free, ["id"], out="_ts_n").select("_ts_n", "new"), "_ts_n").select("old", "new")


def plate_code(n: int) -> Column:
    """Letters and three digits from the column ``id``: three letters, or as many as n codes need."""
    letters = 3
    while 26 ** letters * 1000 < n:
        letters += 1
    rest = F.expr("id div 1000")
    code = [F.char(F.lit(65) + F.pmod(F.floor(rest / F.lit(26 ** k)), F.lit(26))) for k in reversed(range(letters))]
    return F.concat(*code, F.lpad(F.pmod("id", F.lit(1000)).cast("string"), 3, "0"))


def cuil_for(dni: str) -> Column:
    """An 11-digit labour ID with a right check digit for a national ID."""
    digits = [F.pmod(F.floor(F.col(dni) / F.lit(10 ** k)), F.lit(10)) for k in reversed(range(8))]
    total = sum((d * F.lit(w) for d, w in zip(digits, CUIL_WEIGHTS[2:])), F.lit(0))

    def with_prefix(prefix: int) -> tuple[Column, Column]:
        check = F.pmod(-(total + F.lit(prefix // 10 * CUIL_WEIGHTS[0] + prefix % 10 * CUIL_WEIGHTS[1])), F.lit(11))
        return check, F.lit(prefix * 10 ** 9) + F.pmod(F.col(dni), F.lit(10 ** 8)) * 10 + check

    check, cuil = with_prefix(20)
    return F.when(check < 10, cuil).otherwise(with_prefix(23)[1]).cast("bigint")  # 23 is for those without a digit under 20


def masked_tables(t: dict[str, DataFrame], numbers: DataFrame, plates: DataFrame, seed: int) -> dict[str, DataFrame]:
    """The five tables with new identities; numbers and plates are mappings from :func:`new_values`."""
    def mapped(df: DataFrame, column: Column, mapping: DataFrame, out: str) -> DataFrame:
        return df.join(mapping.select(F.col("old").alias("_ts_old"), F.col("new").alias(out)), column == F.col("_ts_old"), "left").drop("_ts_old")

    def renamed(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
        by = F.rtrim(column) if column == "patente" else F.col(column)
        return mapped(df, by, mapping, "_ts_new").withColumn(column, F.col("_ts_new")).drop("_ts_new")

    def invented(column: str, value: Column) -> Column:
        return F.when(F.col(column).isNotNull(), value)

    out = {name: t[name] for name in _TABLES}
    for name in ("persona", "patentes", "veraz", "documento"):
        out[name] = renamed(out[name], "dni", numbers)
    for name in ("patentes", "infraccion"):
        out[name] = renamed(out[name], "patente", plates)
    out["persona"] = (out["persona"]
                      .withColumn("nombre", invented("nombre", choice(V.FIRST_NAMES, uniform(seed, "mask.nombre", "dni"), UNIFORM)))
                      .withColumn("apellido", invented("apellido", choice(V.SURNAMES, uniform(seed, "mask.apellido", "dni"), UNIFORM)))
                      .withColumn("cuil", invented("cuil", cuil_for("dni"))).withColumn("observ", F.lit(None).cast("string")))
    out["veraz"] = out["veraz"].withColumn("descripcion", F.lit(None).cast("string"))
    document = F.col("documento").withField("num", F.col("_ts_num"))
    out["documento"] = mapped(out["documento"], F.col("documento.num"), numbers, "_ts_num").withColumn("documento", document).drop("_ts_num")
    return {name: df.select(t[name].columns) for name, df in out.items()}


def mask_registry(spark: SparkSession, tables_dir: str, out_dir: str | None = None, keys_dir: str | None = None,
                  seed: int = V.DEFAULT_SEED) -> DataFrame:
    """Write the masked tables to out_dir and the private key list of plates to keys_dir; return the key list.

    National IDs and document numbers share one mapping, so a document that carries its owner's number still
    does. Missing values stay missing. The key list also counts, over the masked tables, the offences of each new
    plate and tells whether its owner is a known person and listed: what the original says of the old plate.
    The same seed gives the same copy; whoever has the seed and the original can undo it, so keep it like the key list.
    """
    out, keys = out_dir or work_dir(spark, "registry_masked"), keys_dir or work_dir(spark, "registry_mask_keys")
    t = registry_tables(spark, tables_dir, _TABLES)
    numbers = t["documento"].select(F.col("documento.num").alias("number"))
    for name in ("persona", "patentes", "veraz", "documento"):
        numbers = numbers.union(t[name].select("dni"))
    plates = t["patentes"].select(F.rtrim("patente").alias("plate")).union(t["infraccion"].select(F.rtrim("patente")))
    write_table(new_values(numbers, lambda n: F.lit(FIRST_NUMBER) + F.col("id"), seed), f"{keys}/numbers")
    write_table(new_values(plates, plate_code, seed), f"{keys}/plates")
    numbers, plates = spark.read.parquet(f"{keys}/numbers"), spark.read.parquet(f"{keys}/plates")
    masked = masked_tables(t, numbers, plates, seed)
    run_concurrently([lambda name=name, df=df: write_table(df, f"{out}/{name}.parquet") for name, df in masked.items()])

    new = registry_tables(spark, out, _TABLES)
    offences = new["infraccion"].groupBy(F.col("patente").alias("new_patente")).agg(F.count("*").alias("offences"))
    owners = (new["persona"].select("dni", F.lit(True).alias("known"), F.lit(None).cast("boolean").alias("listed"))
              .union(new["veraz"].select("dni", F.lit(None), F.lit(True)))
              .groupBy(F.col("dni").alias("new_dni")).agg(F.max("known").alias("known"), F.max("listed").alias("listed")))
    rows = (t["patentes"].select("patente", "dni")
            .join(plates.select(F.col("old").alias("_ts_plate"), F.col("new").alias("new_patente")), F.rtrim("patente") == F.col("_ts_plate"), "left")
            .join(numbers.select(F.col("old").alias("dni"), F.col("new").alias("new_dni")), "dni", "left")
            .join(offences, "new_patente", "left").join(owners, "new_dni", "left")
            .select("patente", "new_patente", "new_dni", F.coalesce("offences", F.lit(0)).cast("bigint").alias("offences"),
                    F.coalesce("known", F.lit(False)).alias("known"), F.coalesce("listed", F.lit(False)).alias("listed")))
    return spark.read.parquet(write_table(rows, f"{keys}/patentes"))

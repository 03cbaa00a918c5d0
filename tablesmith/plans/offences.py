"""Queries over owners, plates and offences, and the bucketed people folder.

Offences are by far the largest table and one plate may hold a large share of
them, so every query that relates offences to plates first aggregates offences
per (trimmed) plate, a map-side combine that turns a hot plate into one row,
and only then joins the much smaller plate-level result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesmith.operators.relational import (assign_serial, collect_array, collect_text, lag_within_key,
                                             sample_distinct, sample_rows)
from tablesmith.operators.search import most_similar
from tablesmith.plans import values as V
from tablesmith.session import work_dir
from tablesmith.sources.sinks import add_to_buckets, bucket_of, partition_lookup, read_bucketed, write_range_partitioned
from tablesmith.sources.tables import read_table, read_with_position, table_path

DAY_MICROS = 86_400_000_000


def plates_by_owner(plates: DataFrame) -> DataFrame:
    """(dni, plates, plate_count): each owner's plates sorted by code point.

    ``collect_list`` is partially aggregated map-side; the result row of an
    owner still holds all of that owner's plates, as the output requires.
    """
    owned = collect_array(plates.where(F.col("dni").isNotNull()), ["dni"], "patente", out="plates")
    return owned.select("dni", "plates", F.size("plates").cast("bigint").alias("plate_count"))


def owner_plate_text(plates: DataFrame) -> DataFrame:
    """(dni, plate_list): each owner's plates, sorted, joined by commas."""
    return collect_text(plates.where(F.col("dni").isNotNull()), ["dni"], "patente", ",", out="plate_list")


def offences_of_listed_owners(offences: DataFrame, plates: DataFrame, listings: DataFrame) -> DataFrame:
    """Offences whose plate belongs to an owner present in the credit-bureau listing.

    Semi-joins only: each offence is kept once however many plate rows match,
    and repeated offences stay repeated.
    """
    listed = listings.select("dni").where(F.col("dni").isNotNull())
    listed_plates = (plates.where(F.col("dni").isNotNull() & F.col("patente").isNotNull())
                           .join(listed, "dni", "left_semi")
                           .select(F.rtrim("patente").alias("_ts_key")).distinct())
    keyed = offences.withColumn("_ts_key", F.rtrim("patente"))
    return keyed.join(listed_plates, "_ts_key", "left_semi").drop("_ts_key")


def offences_after_listing(offences: DataFrame, plates: DataFrame, listings: DataFrame) -> DataFrame:
    """Offences committed on or after the day the plate's owner was listed by the credit bureau.

    A semi-join on the trimmed plate with the date condition attached: each
    offence is kept once however many plate rows or listings match.
    """
    listed = (plates.where(F.col("dni").isNotNull() & F.col("patente").isNotNull())
                    .join(listings.where(F.col("dni").isNotNull() & F.col("desde").isNotNull()), "dni")
                    .groupBy(F.rtrim("patente").alias("_ts_key")).agg(F.min("desde").alias("_ts_since")))
    keyed = offences.withColumn("_ts_key", F.rtrim("patente"))
    cond = (keyed["_ts_key"] == listed["_ts_key"]) & (keyed["fecha"] >= listed["_ts_since"])
    return keyed.join(listed, cond, "left_semi").drop("_ts_key")


def owner_offence_summary(offences: DataFrame, plates: DataFrame) -> DataFrame:
    """(dni, offences, plates, last_fecha) per owner with at least one matched offence."""
    per_plate = (offences.where(F.col("patente").isNotNull())
                         .groupBy(F.rtrim("patente").alias("_ts_key"))
                         .agg(F.count(F.lit(1)).alias("_ts_n"), F.max("fecha").alias("_ts_last")))
    owned = (plates.where(F.col("dni").isNotNull() & F.col("patente").isNotNull())
                   .select("dni", "patente", F.rtrim("patente").alias("_ts_key")))
    matched = owned.join(per_plate, "_ts_key")
    per_key = matched.groupBy("dni", "_ts_key").agg(
        F.first("_ts_n").alias("_ts_n"), F.first("_ts_last").alias("_ts_last"),
        F.countDistinct("patente").alias("_ts_plates"))
    return per_key.groupBy("dni").agg(
        F.sum("_ts_n").cast("bigint").alias("offences"),
        F.sum("_ts_plates").cast("bigint").alias("plates"),
        F.max("_ts_last").alias("last_fecha"))


def top_plates(offences: DataFrame, k: int = 100) -> DataFrame:
    """(patente, offences, plate_rank) of the k plates with most offences.

    Counting is a partial aggregation; the ranking is a top-k (each partition
    keeps its best k rows), so only k rows per partition reach the final merge.
    """
    counts = (offences.where(F.col("patente").isNotNull())
                      .groupBy(F.rtrim("patente").alias("patente"))
                      .agg(F.count(F.lit(1)).alias("offences")))
    top = counts.orderBy(F.desc("offences"), F.asc("patente")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("offences"), F.asc("patente")))
    return top.select("patente", "offences", rank.cast("int").alias("plate_rank"))


def plate_makers(plates: DataFrame, models: DataFrame, makers: DataFrame) -> DataFrame:
    """(_ts_key, id_emp): the single maker each trimmed plate resolves to, or NULL.

    A plate whose rows reach no maker, or several distinct stored maker codes,
    maps to NULL.
    """
    resolved = (plates.where(F.col("patente").isNotNull())
                      .select(F.rtrim("patente").alias("_ts_key"), "id_coche")
                      .join(models.select("id_coche", F.rtrim("id_emp").alias("_ts_emp")), "id_coche", "left")
                      .join(makers.select(F.rtrim("id_emp").alias("_ts_emp"), "id_emp"), "_ts_emp", "left"))
    return resolved.groupBy("_ts_key").agg(
        F.when(F.count_distinct("id_emp") == 1, F.max("id_emp")).alias("id_emp"))


def offences_by_maker_severity(offences: DataFrame, plates: DataFrame, models: DataFrame,
                               makers: DataFrame) -> DataFrame:
    """(id_emp, gravedad, offences): offences per maker reached through plate and model."""
    per_plate = (offences.groupBy(F.rtrim("patente").alias("_ts_key"), "gravedad")
                         .agg(F.count(F.lit(1)).alias("_ts_n")))
    joined = per_plate.join(plate_makers(plates, models, makers), "_ts_key", "left")
    return joined.groupBy("id_emp", "gravedad").agg(F.sum("_ts_n").cast("bigint").alias("offences"))


def late_offences(offences: DataFrame, lag_days: int = 30) -> DataFrame:
    """Offences loaded at least ``lag_days`` days after midnight UTC of their day, with the delay."""
    day_start = F.unix_date("fecha").cast("bigint") * F.lit(DAY_MICROS)
    elapsed = F.unix_micros("cargado") - day_start
    return (offences.where(elapsed >= F.lit(lag_days * DAY_MICROS))
                    .withColumn("delay_days", F.floor(elapsed / F.lit(DAY_MICROS)).cast("int")))


def offences_per_day(offences: DataFrame, lag_days: int = 30) -> DataFrame:
    """(fecha, gravedad, offences, late): rows per offence day and severity, split by load delay.

    A row is late when loaded ``lag_days`` or more days after midnight UTC of
    its day. One partial aggregation; the batch counterpart of the stream counts.
    """
    day_start = F.unix_date("fecha").cast("bigint") * F.lit(DAY_MICROS)
    late = (F.unix_micros("cargado") - day_start) >= F.lit(lag_days * DAY_MICROS)
    return offences.groupBy("fecha", "gravedad").agg(
        F.sum(F.when(late, 0).otherwise(1)).cast("bigint").alias("offences"),
        F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("late"))


def offence_gaps(offences: DataFrame) -> DataFrame:
    """Each offence with a plate, with the previous offence day of the same (trimmed) plate and
    the gap in days; offences are ordered by day, load time, severity and stored plate."""
    with_plate = offences.where(F.col("patente").isNotNull())
    order = [F.col("fecha"), F.col("cargado"), F.col("gravedad"), F.col("patente")]
    history = lag_within_key(with_plate, F.rtrim("patente"), order, "fecha", "prev_fecha")
    return history.select("patente", "fecha", "gravedad", "cargado", "prev_fecha",
                          F.datediff("fecha", "prev_fecha").alias("gap_days"))


def single_value(df: DataFrame, key: str, col: str, out: str | None = None) -> DataFrame:
    """(key, value): the value of ``col`` for each key when exactly one distinct value is stored."""
    name = out or col
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.when(F.count_distinct(col) == 1, F.max(col)).alias(name))


def age_on(day: str, born: str) -> F.Column:
    """Whole years between a birth date and a day."""
    before_birthday = (F.month(day) < F.month(born)) | \
        ((F.month(day) == F.month(born)) & (F.dayofmonth(day) < F.dayofmonth(born)))
    return F.year(day) - F.year(born) - before_birthday.cast("int")


def offences_by_owner_age(offences: DataFrame, plates: DataFrame, people: DataFrame, band: int = 10) -> DataFrame:
    """(age_band, gravedad, offences): offences by the owner's age on the offence day.

    A plate resolves to its owner when its rows name exactly one owner, and an
    owner to a birth date when exactly one is stored; otherwise the band is
    NULL. Offences are counted per (plate, day, severity) before the joins.
    """
    per_plate_day = (offences.groupBy(F.rtrim("patente").alias("_ts_key"), "fecha", "gravedad")
                             .agg(F.count(F.lit(1)).alias("_ts_n")))
    owners = single_value(plates.withColumn("_ts_key", F.rtrim("patente")), "_ts_key", "dni")
    births = single_value(people, "dni", "fecha_nac")
    joined = (per_plate_day.join(owners, "_ts_key", "left")
                           .join(births, "dni", "left"))
    age = age_on("fecha", "fecha_nac")
    return joined.groupBy(
        (F.floor(age / F.lit(band)) * F.lit(band)).cast("int").alias("age_band"), "gravedad"
    ).agg(F.sum("_ts_n").cast("bigint").alias("offences"))


def plate_history(offences: DataFrame) -> DataFrame:
    """(patente, seq, fecha, gravedad, cargado, gap_days): each plate's offences in day order.

    All rows are numbered together in (plate, day, load time, severity) order, which spreads a hot
    plate over many tasks. A plate's first number and its previous day come from one row per plate
    and day.
    """
    rows = offences.where(F.col("patente").isNotNull()).withColumn("patente", F.rtrim("patente"))
    numbered = assign_serial(rows, ["patente", "fecha", "cargado", "gravedad"], out="_ts_at")
    by_day = Window.partitionBy("patente").orderBy("fecha")
    days = (numbered.groupBy("patente", "fecha").agg(F.min("_ts_at").alias("_ts_day_at"))
                    .withColumn("_ts_first", F.min("_ts_day_at").over(by_day))
                    .withColumn("_ts_gap", F.datediff("fecha", F.lag("fecha").over(by_day))))
    gap = F.when(F.col("_ts_at") == F.col("_ts_day_at"), F.col("_ts_gap")).otherwise(0)
    return numbered.join(days, ["patente", "fecha"]).select(
        "patente", (F.col("_ts_at") - F.col("_ts_first") + 1).alias("seq"), "fecha", "gravedad", "cargado",
        gap.alias("gap_days"))


def number_offences(offences: DataFrame) -> DataFrame:
    """Every offence numbered densely from 1 in load-time order."""
    return assign_serial(offences, [F.col("cargado")], out="serial")


def people_with_document(documents: DataFrame, people: DataFrame, tipo, num) -> DataFrame:
    """Distinct people holding a document with the given type (exact) and number."""
    tipo_c = tipo if not isinstance(tipo, str) else F.lit(tipo)
    num_c = num if not isinstance(num, int) else F.lit(num)
    holders = (documents.where((F.col("documento.tipo") == tipo_c) & (F.col("documento.num") == num_c))
                        .select("dni").where(F.col("dni").isNotNull()))
    return people.join(holders, "dni", "left_semi").distinct()


def people_with_document_in_buckets(spark: SparkSession, documents: DataFrame, people_folder: str, tipo: str,
                                    num: int, width: int = V.BUCKET_WIDTH) -> DataFrame:
    """Like :func:`people_with_document`, reading only the buckets that can hold the holders.

    ``people_folder`` is a people table written by ``write_range_partitioned``. The join includes the
    bucket, so Spark prunes the folder to the holders' buckets while the query runs.
    """
    holders = (documents.where((F.col("documento.tipo") == F.lit(tipo)) & (F.col("documento.num") == F.lit(num)))
                        .where(F.col("dni").isNotNull()).select("dni", bucket_of("dni", width).alias("bucket")))
    return read_bucketed(spark, people_folder).join(holders, ["bucket", "dni"], "left_semi").drop("bucket").distinct()


# Jobs over a folder of tables.

def plates_by_owner_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each owner's plates as a sorted array, with their number."""
    return plates_by_owner(read_table(spark, tables_dir, "patentes"))


def owner_plate_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each owner's plates sorted and joined by commas."""
    return owner_plate_text(read_table(spark, tables_dir, "patentes"))


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def offences_of_listed_owners_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offences made with plates of owners in the credit-bureau listing."""
    return offences_of_listed_owners(*_tables(spark, tables_dir, "infraccion", "patentes", "veraz"))


def offences_after_listing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offences committed on or after the day the plate's owner was listed."""
    return offences_after_listing(*_tables(spark, tables_dir, "infraccion", "patentes", "veraz"))


def owner_offence_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owner: offences, distinct plates involved and latest offence day."""
    return owner_offence_summary(read_table(spark, tables_dir, "infraccion"),
                                 read_table(spark, tables_dir, "patentes"))


def top_plates_by_offences(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k plates with most offences, ties broken by plate code."""
    return top_plates(read_table(spark, tables_dir, "infraccion"), k)


def offences_by_maker_severity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offences per car maker, reached through plate and model, and severity."""
    return offences_by_maker_severity(*_tables(spark, tables_dir, "infraccion", "patentes", "coche", "empresas"))


def late_offences_job(spark: SparkSession, tables_dir: str, lag_days: int = 30) -> DataFrame:
    """Offences loaded lag_days or more after their day, with the delay in days."""
    return late_offences(read_table(spark, tables_dir, "infraccion"), lag_days)


def offences_per_day_job(spark: SparkSession, tables_dir: str, lag_days: int = 30) -> DataFrame:
    """Offences per day and severity, split into on-time and late loads."""
    return offences_per_day(read_table(spark, tables_dir, "infraccion"), lag_days)


def offence_gaps_by_plate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each offence with the previous offence day of its plate and the gap in days."""
    return offence_gaps(read_table(spark, tables_dir, "infraccion"))


def plate_offence_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each plate's offences numbered in day order, with the days since the one before."""
    return plate_history(read_table(spark, tables_dir, "infraccion"))


def offences_by_owner_age_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offences per owner age band on the offence day and severity."""
    return offences_by_owner_age(*_tables(spark, tables_dir, "infraccion", "patentes", "persona"))


def assign_serial_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every offence numbered densely from 1 in load-time order."""
    return number_offences(read_table(spark, tables_dir, "infraccion")).select(
        "patente", "fecha", "gravedad", "cargado", "serial")


def sample_offences(spark: SparkSession, tables_dir: str, n: int = 10_000, seed: int = V.DEFAULT_SEED) -> DataFrame:
    """An exact-size uniform sample of offence rows; repeated rows are separate positions."""
    rows = read_with_position(spark, table_path(tables_dir, "infraccion"), "_ts_pos")
    return sample_rows(rows, n, seed, ["_ts_pos"], stream="infraccion.sample").drop("_ts_pos")


def sample_plate_owners(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = V.DEFAULT_SEED) -> DataFrame:
    """An exact number of distinct owners, uniform over owners rather than plates."""
    return sample_distinct(read_table(spark, tables_dir, "patentes"), ["dni"], n, seed, stream="owners.sample")


def lookup_person_by_document(spark: SparkSession, tables_dir: str, tipo: str = "DNI",
                              num: int | None = None) -> DataFrame:
    """People holding a document; without ``num``, the smallest number of that type is used."""
    docs = read_table(spark, tables_dir, "documento")
    people = read_table(spark, tables_dir, "persona")
    if num is None:
        num = docs.where(F.col("documento.tipo") == F.lit(tipo)).select(F.min("documento.num")).scalar()
    return people_with_document(docs, people, tipo, num)


def write_persona_partitioned(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              width: int = V.BUCKET_WIDTH) -> DataFrame:
    """Write people into ``dni div width`` buckets and return every row read back with its bucket."""
    out = out_dir or work_dir(spark, "persona_buckets")
    people = read_table(spark, tables_dir, "persona")
    write_range_partitioned(people, "dni", width, out)
    return read_bucketed(spark, out, people.schema)


def add_people_to_buckets(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          width: int = V.BUCKET_WIDTH) -> DataFrame:
    """Store the plate owners in ``dni div width`` buckets, then add everyone else to the same folder;
    every person comes back with their bucket and the load that stored them."""
    out = out_dir or work_dir(spark, "persona_loads")
    people, plates = _tables(spark, tables_dir, "persona", "patentes")
    add_to_buckets(people.join(plates, "dni", "left_semi"), "dni", width, out, 1)
    add_to_buckets(people, "dni", width, out, 2)
    stored = T.StructType(people.schema.fields + [T.StructField("bucket", T.LongType()),
                                                  T.StructField("load", T.IntegerType())])
    return spark.read.schema(stored).parquet(out)


def lookup_person_by_dni(spark: SparkSession, tables_dir: str, value: int | None = None,
                         width: int = V.BUCKET_WIDTH, folder: str | None = None) -> DataFrame:
    """Fetch one person from the bucketed people folder, opening only its bucket.

    Without ``folder`` the people table is first written into buckets; without
    ``value`` the largest stored ID is looked up.
    """
    if folder is None:
        folder = work_dir(spark, "persona_buckets")
        write_range_partitioned(read_table(spark, tables_dir, "persona"), "dni", width, folder)
    if value is None:
        value = read_table(spark, tables_dir, "persona").select(F.max("dni")).first()[0]
    if value is None:
        return read_table(spark, tables_dir, "persona").limit(0)
    return partition_lookup(spark, folder, "dni", width, value)


def match_misread_plates(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """For every offence plate that was never issued, its offences and the most similar issued plate."""
    offences = (read_table(spark, tables_dir, "infraccion").groupBy(F.rtrim("patente").alias("patente"))
                .agg(F.count("*").alias("offences")).where("patente is not null"))
    issued = read_table(spark, tables_dir, "patentes").select(F.rtrim("patente").alias("patente")).where("patente is not null").distinct()
    unknown = offences.join(issued, "patente", "left_anti")
    return (unknown.join(most_similar(unknown, "patente", issued, "patente", threshold), "patente", "left")
            .select("patente", "offences", "suggestion", "similarity", F.coalesce("ties", F.lit(0)).cast("bigint").alias("ties")))

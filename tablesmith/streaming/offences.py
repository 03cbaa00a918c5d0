"""Offences as a stream: ingest with quarantine and de-duplication, then running counts.

Offence files land in a folder, in any order. Each micro-batch trims the plate of valid
rows, drops rows that the batch or an earlier one already holds, and marks invalid rows with a
reason and their file and row of origin. Repeats are looked up among the stored rows of the same load
days, so a row is never too old to be accepted and the stream keeps no state. Rows lie in folders by load
month, and a batch lists only the months it holds rows of, however many batches came before.
Everything a batch makes (rows, late rows, count deltas) goes to folders named by its id, and later
batches read only those of earlier ones: a batch that is run again after a stop rewrites its own
folders and neither loses, repeats nor counts a row twice.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesmith.functions.checks import char_fits
from tablesmith.plans import values as V

OFFENCE_SCHEMA = T.StructType([
    T.StructField("patente", T.StringType()),
    T.StructField("fecha", T.DateType()),
    T.StructField("gravedad", T.StringType()),
    T.StructField("cargado", T.TimestampType()),
])
OFFENCE_COLUMNS = [f.name for f in OFFENCE_SCHEMA.fields]
DAY_MICROS = 86_400_000_000


def invalid_reason(patente: str = "patente", gravedad: str = "gravedad") -> Column:
    """Why an offence row is rejected, or NULL when it is valid."""
    return (F.when(F.col(patente).isNull(), F.lit("patente_null"))
             .when(~char_fits(patente, V.PLATE_WIDTH), F.lit("patente_width"))
             .when(F.col(gravedad).isNull() | ~F.col(gravedad).isin(*V.SEVERITIES), F.lit("gravedad_undeclared")))


def is_late(lag_days: int, fecha: str = "fecha", cargado: str = "cargado") -> Column:
    """True when loaded at or after midnight UTC of the offence day plus ``lag_days`` days."""
    elapsed = F.unix_micros(F.col(cargado)) - F.unix_date(F.col(fecha)).cast("bigint") * F.lit(DAY_MICROS)
    return elapsed >= F.lit(lag_days * DAY_MICROS)


def read_offence_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Offence files of a landing folder as a stream, oldest files first."""
    return (spark.readStream.schema(OFFENCE_SCHEMA)
                 .option("maxFilesPerTrigger", max_files_per_trigger)
                 .option("latestFirst", "false")
                 .parquet(source_dir))


def ingest_offences(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                    lag_days: int = 30, max_files_per_trigger: int = 1, wait: bool = True):
    """Stream offences from ``source_dir`` into the table ``out_dir`` and keep its counts.

    Valid rows (plate trimmed) are kept once, however late they arrive; invalid rows are
    quarantined with their ``reason`` and ``origin`` (landing file and row), every copy. Rows loaded
    ``lag_days`` or more after the offence day are also listed as late. Read the results with
    ``kept_offences``, ``quarantined_offences``, ``late_offences`` and ``offence_counts``. Runs until the
    files present at start are processed (``availableNow``); rerunning resumes from the checkpoint.
    Returns the streaming query.
    """
    stream = read_offence_stream(spark, source_dir, max_files_per_trigger)
    valid = invalid_reason().isNull()
    origin = F.concat_ws(":", F.col("_metadata.file_name"), F.col("_metadata.row_index").cast("string"))
    staged = stream.select(F.when(valid, F.rtrim("patente")).otherwise(F.col("patente")).alias("patente"),
                           "fecha", "gravedad", "cargado", F.when(~valid, origin).alias("origin"))
    month = F.coalesce(F.trunc("cargado", "month").cast("string"), F.lit("none")).alias("month")
    status = F.when(F.col("origin").isNull(), F.lit("kept")).otherwise(F.lit("quarantined")).alias("status")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark, rows = batch.sparkSession, f"{out_dir}/rows"
        day = F.to_date("cargado")
        spans = batch.groupBy(month).agg(F.min(day).alias("first"), F.max(day).alias("last")).collect()
        months = f"status=kept/month={{{','.join(s.month for s in spans)}}}"
        stored = _read(spark, rows, ROW_SCHEMA, months).where((F.col("batch") < batch_id) & _loaded_in(spans))
        # one grouping drops both the repeats within the batch and those of stored rows
        both = batch.withColumn("new", F.lit(True)).union(stored.select(*OFFENCE_COLUMNS, "origin", F.lit(False)))
        new = both.groupBy(*OFFENCE_COLUMNS, "origin").agg(F.min("new").alias("new")).where("new")
        (new.select(*OFFENCE_COLUMNS, invalid_reason().alias("reason"), "origin", status, month, F.lit(batch_id).alias("batch"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("status", "month", "batch").parquet(rows))
        written = _read(spark, rows, ROW_SCHEMA, f"{months}/batch={batch_id}").withColumn("late", is_late(lag_days))
        written.where("late").select(*OFFENCE_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/late/batch={batch_id}")
        (written.groupBy("fecha", "gravedad").agg(F.count_if(~F.col("late")).alias("offences"), F.count_if("late").alias("late"))
         .write.mode("overwrite").parquet(f"{out_dir}/deltas/batch={batch_id}"))

    query = (staged.writeStream.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True)
             .foreachBatch(process).start())
    if wait:
        query.awaitTermination()
    return query


_OFFENCE_DDL = "patente string, fecha date, gravedad string, cargado timestamp"
ROW_SCHEMA = f"{_OFFENCE_DDL}, reason string, origin string, status string, month string, batch bigint"
DELTA_SCHEMA = "fecha date, gravedad string, offences bigint, late bigint, batch bigint"


def _loaded_in(spans: list[Row]) -> Column:
    """True for rows loaded from the ``first`` to the ``last`` day of a span, or without a load time."""
    loaded = F.col("cargado")
    within = loaded.isNull()
    for span in spans:
        if span.first is not None:
            within |= (loaded >= F.lit(span.first)) & (loaded < F.lit(span.last + timedelta(days=1)))
    return within


def _read(spark: SparkSession, path: str, schema: str, folders: str = "") -> DataFrame:
    """A table of batch folders, or those of its ``folders`` that fit a pattern; no rows while there is none yet."""
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(f"{path}/{folders}")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def kept_offences(spark: SparkSession, out_dir: str) -> DataFrame:
    """The kept rows of an ingested offence table."""
    return _read(spark, f"{out_dir}/rows", ROW_SCHEMA).where("status = 'kept'").select(*OFFENCE_COLUMNS)


def quarantined_offences(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantined rows of an ingested offence table, with reason and origin."""
    return (_read(spark, f"{out_dir}/rows", ROW_SCHEMA).where("status = 'quarantined'")
            .select(*OFFENCE_COLUMNS, "reason", "origin"))


def late_offences(spark: SparkSession, out_dir: str) -> DataFrame:
    """The kept rows that were loaded late."""
    return _read(spark, f"{out_dir}/late", f"{_OFFENCE_DDL}, batch bigint").select(*OFFENCE_COLUMNS)


def offence_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Kept offences per day and severity, those loaded in time and those loaded late: the sum of
    what each batch added."""
    return (_read(spark, f"{out_dir}/deltas", DELTA_SCHEMA).groupBy("fecha", "gravedad")
            .agg(F.sum("offences").alias("offences"), F.sum("late").alias("late")))

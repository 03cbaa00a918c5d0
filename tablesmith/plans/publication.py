"""Publish the registry with every reference intact, and export it as lines for a database's bulk loader.

Validation looks at each row alone. A valid row may still point to a row that is missing or was
rejected, and once it is dropped, rows that point to it break in turn. Tables are therefore published from parents
to children, and every child looks at what became of the rows it refers to.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.plans import values as V
from tablesmith.plans.checks import LOAD_SCHEMAS, validate_for_load
from tablesmith.session import run_concurrently, work_dir
from tablesmith.sources.sinks import write_table
from tablesmith.sources.tables import read_table

#: Columns compared, and exported, without trailing blanks.
FIXED_WIDTH = ("id_emp", "patente", "sexo")
#: The registry from parents to children: each step's tables refer to earlier steps only, as column -> (table, key).
STEPS = (
    {"persona": {}, "empresas": {}},
    {"coche": {"id_emp": ("empresas", "id_emp")}, "veraz": {"dni": ("persona", "dni")}},
    {"patentes": {"id_coche": ("coche", "id_coche"), "dni": ("persona", "dni")}},
    {"infraccion": {"patente": ("patentes", "patente")}},
)
#: Columns of the exported lines, in the order in which the database declares them.
EXPORTED = {
    "persona": ("dni", "nombre", "apellido", "sexo", "fecha_nac", "observ", "salario"),
    "empresas": ("id_emp", "nombre_emp", "pais"),
    "coche": ("id_coche", "id_emp", "modelo"),
    "patentes": ("dni", "id_coche", "patente", "region", "anno"),
    "infraccion": ("patente", "fecha", "gravedad"),
    "veraz": ("dni", "desde", "descripcion"),
}
_ESCAPES = (("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"), ("\b", "\\b"), ("\f", "\\f"), ("\v", "\\v"))


def _key(name: str) -> Column:
    return F.rtrim(name) if name in FIXED_WIDTH else F.col(name)


def with_reference_status(child: DataFrame, references: dict[str, DataFrame]) -> DataFrame:
    """Add status and failed: what becomes of each row, and the columns whose reference fails.

    references gives for each column a table of distinct keys, ``key``, and whether each was kept, ``kept``. A row
    is kept if all its references are NULL or kept. Otherwise it is orphaned if one of them has no row at all,
    and else cascaded: the rows it needs were there, but dropped.
    """
    failed, orphaned = [], F.lit(False)
    out = child
    for column, parents in references.items():
        found = f"_ts_{column}_kept"
        out = out.join(parents.select(F.col("key").alias(f"_ts_{column}"), F.col("kept").alias(found)),
                       _key(column) == F.col(f"_ts_{column}"), "left")
        broken = F.col(column).isNotNull() & ~F.coalesce(F.col(found), F.lit(False))
        failed.append(F.when(broken, F.lit(column)))
        orphaned = orphaned | (F.col(column).isNotNull() & F.col(found).isNull())
    names = F.filter(F.array(*failed), lambda x: x.isNotNull()) if failed else F.array().cast("array<string>")
    status = F.when(F.size("failed") == 0, "kept").when(orphaned, "orphaned").otherwise("cascaded")
    return out.withColumn("failed", names).withColumn("status", status).select(*child.columns, "failed", "status")


def _written(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    columns = ", ".join(f"{c} {t}" for c, t in LOAD_SCHEMAS[table])
    return spark.read.schema(f"{columns}, failed array<string>, status string").parquet(f"{out_dir.rstrip('/')}/{table}")


def published(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """The kept rows of a published table."""
    return _written(spark, out_dir, table).where("status = 'kept'").select(*[c for c, _ in LOAD_SCHEMAS[table]])


def publish(spark: SparkSession, tables_dir: str, out_dir: str, as_of: date = V.TABLES_AS_OF) -> None:
    """Write every table of the registry to ``out_dir/<table>``, in folders by status.

    ``status=kept`` is the coherent table; ``orphaned`` and ``cascaded`` hold the dropped rows with the
    columns whose reference failed. Rows that validation rejects are left out. A rerun replaces the tables.
    """
    for step in STEPS:
        writes = []
        for table, references in step.items():
            typed = read_table(spark, tables_dir, table).select(*[F.col(c).cast(t).alias(c) for c, t in LOAD_SCHEMAS[table]])
            clean = validate_for_load(typed, table, as_of).where("status = 'clean'").drop("rules", "status")
            parents = {column: _written(spark, out_dir, parent).select(_key(key).alias("key"), (F.col("status") == "kept").alias("kept"))
                       .groupBy("key").agg(F.max("kept").alias("kept")) for column, (parent, key) in references.items()}
            rows = with_reference_status(clean, parents)
            writes.append(lambda df=rows, p=f"{out_dir.rstrip('/')}/{table}": write_table(df, p, ["status"]))
        run_concurrently(writes)


def publish_coherent_registry(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              as_of: date = V.TABLES_AS_OF) -> DataFrame:
    """Publish the registry without broken references; clean, kept, orphaned and cascaded rows of each table."""
    out = out_dir or work_dir(spark, "registry_coherent")
    publish(spark, tables_dir, out, as_of)
    rows = None
    for table in LOAD_SCHEMAS:
        status = _written(spark, out, table).select("status")
        counts = status.agg(F.count("*").alias("rows_clean"), *[F.count_if(F.col("status") == s).alias(f"rows_{s}")
                                                                for s in ("kept", "orphaned", "cascaded")])
        counts = counts.select(F.lit(table).alias("table_name"), *counts.columns)
        rows = counts if rows is None else rows.unionByName(counts)
    return rows


def bulk_line(df: DataFrame, columns) -> Column:
    """The columns as one line of tab-separated text, as SQL databases bulk-load it.

    NULL is ``\\N``; a backslash, a tab and everything that could end a line are written as escapes.
    """
    types = dict(df.dtypes)

    def field(name: str) -> Column:
        text = F.rtrim(name) if name in FIXED_WIDTH else F.col(name).cast("string")
        if types[name] == "string":
            for raw, escaped in _ESCAPES:
                text = F.replace(text, F.lit(raw), F.lit(escaped))
        return F.coalesce(text, F.lit("\\N"))

    return F.concat_ws("\t", *[field(c) for c in columns])


def export_registry_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          as_of: date = V.TABLES_AS_OF) -> DataFrame:
    """Write each coherent table as text lines to ``out_dir/lines/<table>``; (table_name, line) read back."""
    out = out_dir or work_dir(spark, "registry_lines")
    publish(spark, tables_dir, f"{out}/registry", as_of)

    def write(table: str) -> None:
        rows = published(spark, f"{out}/registry", table)
        rows.select(bulk_line(rows, EXPORTED[table]).alias("line")).write.mode("overwrite").text(f"{out}/lines/{table}")

    run_concurrently([lambda t=table: write(t) for table in EXPORTED])
    rows = None
    for table in EXPORTED:
        lines = spark.read.option("lineSep", "\n").text(f"{out}/lines/{table}").select(F.lit(table).alias("table_name"), F.col("value").alias("line"))
        rows = lines if rows is None else rows.unionByName(lines)
    return rows

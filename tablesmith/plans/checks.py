"""Validation and cleaning jobs over the stored registry tables.

Every job reads the tables of a folder, applies declared rules as Column
expressions and returns offending rows or counts. Text columns declared
CHAR(n) (maker codes, plates) are compared with trailing blanks dropped;
everything else compares exactly, case and other blanks counting. A rule
other than a not-null rule passes on NULL.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.functions.checks import char_fits, conform_char, cuil_valid, enum_rank
from tablesmith.operators.quality import (flag_repeated_keys, impute_by_suffix, key_violations,
                                          only_violations, orphan_counts, tag_duplicates)
from tablesmith.operators.relational import duplicate_groups
from tablesmith.plans import values as V
from tablesmith.session import run_concurrently, work_dir
from tablesmith.sources.sinks import bucket_of, write_table
from tablesmith.sources.tables import read_table

def sex_code_ok(col: str = "sexo") -> Column:
    """At most one character after trailing blanks, and upper case F, M or I."""
    return char_fits(col, V.SEX_WIDTH) & F.upper(F.rtrim(F.col(col))).isin(*V.SEX_CODES)


def person_rules(as_of: date) -> list[tuple[str, Column]]:
    """Declared column rules of the people table, in report order."""
    return [
        ("dni_positive", ~(F.col("dni") > 0)),
        ("nombre_not_null", F.col("nombre").isNull()),
        ("apellido_not_null", F.col("apellido").isNull()),
        ("sexo_in_set", F.col("sexo").isNotNull() & ~sex_code_ok("sexo")),
        ("fecha_nac_past", ~(F.col("fecha_nac") < F.lit(as_of))),
    ]


def person_violations(people: DataFrame, as_of: date) -> DataFrame:
    """(dni, rules) for every person row breaking at least one declared rule."""
    return only_violations(people, person_rules(as_of)).select("dni", "rules")


def cuil_validity(people: DataFrame) -> DataFrame:
    """(dni, cuil, valid) with the weighted modulo-11 check of the labour ID."""
    return people.select("dni", "cuil", cuil_valid("cuil").alias("valid"))


def impute_sex(people: DataFrame) -> DataFrame:
    """Fill missing sexo: M when nombre's last character is a lower-case o, else F."""
    return impute_by_suffix(people, "sexo", "nombre", "o", "M", "F")


def label_report(df: DataFrame, col: str, labels, rank_col: str) -> DataFrame:
    """(label, declared rank, row_count) per distinct label; 0 marks unknown labels."""
    return (df.groupBy(F.col(col).alias(col)).agg(F.count(F.lit(1)).alias("row_count"))
              .select(col, enum_rank(col, labels).alias(rank_col), "row_count"))


def unique_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values breaking the registry's primary keys and the listing's unique key."""
    parts = [
        key_violations(tables["persona"], F.col("dni"), "persona", True),
        key_violations(tables["empresas"], F.rtrim("id_emp"), "empresas", True),
        key_violations(tables["coche"], F.col("id_coche"), "coche", True),
        key_violations(tables["patentes"], F.rtrim("patente"), "patentes", True),
        key_violations(tables["veraz"], F.col("dni"), "veraz", False),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def foreign_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows and orphans for each declared or intended registry reference."""
    t = tables
    parts = [
        orphan_counts(t["coche"], F.rtrim("id_emp"), t["empresas"], F.rtrim("id_emp"), "coche.id_emp"),
        orphan_counts(t["patentes"], F.col("id_coche"), t["coche"], F.col("id_coche"), "patentes.id_coche"),
        orphan_counts(t["infraccion"], F.rtrim("patente"), t["patentes"], F.rtrim("patente"),
                      "infraccion.patente"),
        orphan_counts(t["patentes"], F.col("dni"), t["persona"], F.col("dni"), "patentes.dni"),
        orphan_counts(t["veraz"], F.col("dni"), t["persona"], F.col("dni"), "veraz.dni"),
        orphan_counts(t["documento"], F.col("dni"), t["persona"], F.col("dni"), "documento.dni"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conform_plate_rows(plates: DataFrame) -> DataFrame:
    """Plates conformed to CHAR(6) and origins to CHAR(3), with a fit flag."""
    return plates.select(
        F.col("patente").alias("patente_raw"),
        conform_char("patente", V.PLATE_WIDTH).alias("patente"),
        conform_char("region", V.REGION_WIDTH).alias("region"),
        (char_fits("patente", V.PLATE_WIDTH) & char_fits("region", V.REGION_WIDTH)).alias("fits"),
    )


def document_key_fields(documents: DataFrame) -> DataFrame:
    """The type and number fields of the composite document key, with owner and issue date."""
    return documents.select(F.col("documento.tipo").alias("tipo"), F.col("documento.num").alias("num"),
                            "dni", "emitido")


def document_key_violations(documents: DataFrame) -> DataFrame:
    """Rows breaking the primary key on the (tipo, num) struct, with a reason.

    A NULL struct is ``null_key``; every copy of a (tipo, num) pair with both
    fields set that occurs more than once is ``repeated_key``. A struct with one
    NULL field is neither.
    """
    keyed = documents.select(F.col("documento").isNull().alias("_ts_null"),
                             F.col("documento.tipo").alias("tipo"), F.col("documento.num").alias("num"), "dni")
    flagged = flag_repeated_keys(keyed, [F.col("tipo"), F.col("num")], "_ts_rep")
    reason = (F.when(F.col("_ts_null"), F.lit("null_key"))
               .when(F.col("_ts_rep"), F.lit("repeated_key")))
    return flagged.select("tipo", "num", "dni", reason.alias("reason")).where(F.col("reason").isNotNull())


def model_pair_groups(models: DataFrame) -> DataFrame:
    """(id_emp, modelo, copies) for maker-model pairs held by more than one model row."""
    keyed = models.select(F.rtrim("id_emp").alias("id_emp"), "modelo")
    return duplicate_groups(keyed, ["id_emp", "modelo"], "copies")


def tag_repeated_models(models: DataFrame) -> DataFrame:
    """Append C to the model of every row whose (maker, model) pair repeats."""
    return tag_duplicates(models, [F.rtrim("id_emp"), F.col("modelo")], "modelo", "C").select(
        "id_coche", "id_emp", "modelo")


def dedupe_rows(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """One row per distinct row (NULL equal to NULL) with its number of copies.

    An aggregation, so copies are combined map-side before the shuffle even
    when one row is repeated millions of times.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))


LOAD_SCHEMAS = {
    "persona": [("dni", "bigint"), ("nombre", "string"), ("apellido", "string"), ("sexo", "string"),
                ("fecha_nac", "date"), ("observ", "string"), ("salario", "decimal(8,2)"),
                ("cuil", "bigint")],
    "empresas": [("id_emp", "string"), ("nombre_emp", "string"), ("pais", "string")],
    "coche": [("id_coche", "bigint"), ("id_emp", "string"), ("modelo", "string")],
    "patentes": [("patente", "string"), ("dni", "bigint"), ("id_coche", "bigint"), ("region", "string"),
                 ("anno", "date")],
    "infraccion": [("patente", "string"), ("fecha", "date"), ("gravedad", "string"),
                   ("cargado", "timestamp")],
    "veraz": [("dni", "bigint"), ("desde", "date"), ("descripcion", "string")],
}


def _not_positive(col: str) -> Column:
    return F.col(col).isNotNull() & ~(F.col(col) > 0)


def load_rules(table: str, as_of: date) -> tuple[list[tuple[str, Column]], Column | None]:
    """Row rules and the key (if any) whose repeated values reject every copy."""
    if table == "persona":
        return ([("dni_positive", F.col("dni").isNull() | ~(F.col("dni") > 0)),
                 ("nombre_not_null", F.col("nombre").isNull()),
                 ("apellido_not_null", F.col("apellido").isNull()),
                 ("sexo_in_set", F.col("sexo").isNotNull() & ~sex_code_ok("sexo")),
                 ("fecha_nac_past", ~(F.col("fecha_nac") < F.lit(as_of)))], F.col("dni"))
    if table in ("empresas", "coche"):
        key = F.rtrim("id_emp") if table == "empresas" else F.col("id_coche")
        return [("id_emp_width", ~char_fits("id_emp", V.MAKER_CODE_WIDTH))], key
    if table == "patentes":
        return ([("patente_not_null", F.col("patente").isNull()),
                 ("patente_width", ~char_fits("patente", V.PLATE_WIDTH)),
                 ("region_in_set", F.col("region").isNotNull() & ~F.col("region").isin(*V.REGIONS)),
                 ("dni_positive", _not_positive("dni"))], F.rtrim("patente"))
    if table == "infraccion":
        return ([("patente_width", ~char_fits("patente", V.PLATE_WIDTH)),
                 ("gravedad_declared", F.col("gravedad").isNotNull() & ~F.col("gravedad").isin(*V.SEVERITIES))],
                None)
    if table == "veraz":
        return [("dni_positive", _not_positive("dni"))], F.col("dni")
    raise ValueError(f"unknown registry table {table!r}")


def validate_for_load(df: DataFrame, table: str, as_of: date) -> DataFrame:
    """The table with ``rules`` (broken rule names) and ``status`` (clean or rejected)."""
    rules, key = load_rules(table, as_of)
    checked = df
    if key is not None:
        checked = flag_repeated_keys(checked, [key], "_ts_rep")
        rules = rules + [("repeated_key", F.col("_ts_rep"))]
    names = F.array(*[F.when(F.coalesce(b, F.lit(False)), F.lit(n)) for n, b in rules])
    checked = checked.withColumn("rules", F.filter(names, lambda x: x.isNotNull()))
    if key is not None:
        checked = checked.drop("_ts_rep")
    return checked.withColumn("status", F.when(F.size("rules") > 0, F.lit("rejected")).otherwise(F.lit("clean")))


def load_registry(spark: SparkSession, tables_dir: str, out_dir: str, as_of: date = V.TABLES_AS_OF,
                  width: int = V.BUCKET_WIDTH) -> DataFrame:
    """Read the raw registry with declared types, validate it, publish and quarantine.

    Each table is written once, partitioned by ``status``: the clean table is
    ``out_dir/<table>/status=clean`` and its quarantine, with the rule names of
    every rejected row, ``out_dir/<table>/status=rejected``. People are also
    bucketed by ``dni div width``. A rerun replaces the outputs. Returns one row
    per table with rows read, clean and rejected.
    """
    base = out_dir.rstrip("/")
    reads, written, writes, schemas = [], [], [], {}
    for table, schema in LOAD_SCHEMAS.items():
        raw = read_table(spark, tables_dir, table)
        typed = raw.select(*[F.col(c).cast(t).alias(c) for c, t in schema])
        checked = validate_for_load(typed, table, as_of)
        path = f"{base}/{table}"
        if table == "persona":
            checked = checked.withColumn("bucket", bucket_of("dni", width))
            balanced = checked.hint("rebalance", "status", "bucket").sortWithinPartitions("status", "bucket", "dni")
            writes.append(lambda df=balanced, p=path: write_table(df, p, ["status", "bucket"]))
        else:
            writes.append(lambda df=checked, p=path: write_table(df, p, ["status"]))
        schemas[table] = checked.schema
        reads.append(raw.agg(F.count(F.lit(1)).alias("rows_read")).select(F.lit(table).alias("table_name"),
                                                                           "rows_read"))
    run_concurrently(writes)
    for table in LOAD_SCHEMAS:
        written.append(spark.read.schema(schemas[table]).parquet(f"{base}/{table}").groupBy(F.lit(table).alias("table_name")).agg(
            F.sum(F.when(F.col("status") == "clean", 1).otherwise(0)).alias("rows_clean"),
            F.sum(F.when(F.col("status") == "rejected", 1).otherwise(0)).alias("rows_rejected")))
    read_counts, out_counts = reads[0], written[0]
    for r, w in zip(reads[1:], written[1:]):
        read_counts, out_counts = read_counts.unionByName(r), out_counts.unionByName(w)
    return read_counts.join(out_counts, "table_name", "left").select(
        "table_name", F.col("rows_read").cast("bigint"),
        F.coalesce(F.col("rows_clean"), F.lit(0)).cast("bigint").alias("rows_clean"),
        F.coalesce(F.col("rows_rejected"), F.lit(0)).cast("bigint").alias("rows_rejected"))


def column_profile(df: DataFrame, table_name: str, rsd: float = 0.02) -> DataFrame:
    """(table_name, column_name, row_count, null_count, approx_distinct) for every column.

    One aggregation per table: NULL counts are exact, distinct counts come from
    HyperLogLog sketches (relative standard deviation ``rsd``) combined map-side,
    so no column needs a shuffle of its values. Struct columns are profiled
    field by field; array columns count NULL arrays only.
    """
    columns: list[tuple[str, Column]] = []
    for field in df.schema.fields:
        if field.dataType.typeName() == "struct":
            columns += [(f"{field.name}.{sub.name}", F.col(field.name).getField(sub.name))
                        for sub in field.dataType.fields]
        columns.append((field.name, F.col(field.name)))
    aggs = [F.count(F.lit(1)).alias("_ts_rows")]
    for i, (name, col) in enumerate(columns):
        aggs.append(F.sum(col.isNull().cast("bigint")).alias(f"_ts_n{i}"))
        typed = F.to_json(col) if name in {f.name for f in df.schema.fields
                                           if f.dataType.typeName() in ("array", "struct", "map")} else col
        aggs.append(F.approx_count_distinct(typed, rsd).alias(f"_ts_d{i}"))
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(f"_ts_n{i}").alias("null_count"),
                              F.col(f"_ts_d{i}").alias("approx_distinct"))
                     for i, (name, _) in enumerate(columns)])
    return one.select(F.col("_ts_rows").alias("row_count"), F.inline(rows)).select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("row_count").cast("bigint"),
        F.coalesce(F.col("null_count"), F.lit(0)).cast("bigint").alias("null_count"),
        F.col("approx_distinct").cast("bigint"))


def registry_tables(spark: SparkSession, tables_dir: str, names=("persona", "empresas", "coche", "patentes",
                                                                  "infraccion", "veraz", "documento")):
    return {n: read_table(spark, tables_dir, n) for n in names}


# Jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame.

def check_person_constraints(spark: SparkSession, tables_dir: str, as_of: date = V.TABLES_AS_OF) -> DataFrame:
    """People rows breaking a declared column rule, with the names of every rule broken."""
    return person_violations(read_table(spark, tables_dir, "persona"), as_of)


def validate_cuil(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's labour ID flagged valid or not by its weighted modulo-11 check digit."""
    return cuil_validity(read_table(spark, tables_dir, "persona"))


def impute_sex_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the people table with sexo filled and return (dni, nombre, sexo) read back."""
    out = out_dir or work_dir(spark, "persona_imputed")
    write_table(impute_sex(read_table(spark, tables_dir, "persona")), out)
    return spark.read.parquet(out).select("dni", "nombre", "sexo")


def encode_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offence rows per severity label, with the label's declared rank (0 for unknown labels)."""
    return label_report(read_table(spark, tables_dir, "infraccion"), "gravedad", V.SEVERITIES, "severity_rank")


def encode_document_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identity documents per type label, with the label's declared rank (0 for unknown labels)."""
    docs = read_table(spark, tables_dir, "documento").select(F.col("documento.tipo").alias("tipo"))
    return label_report(docs, "tipo", V.DOCUMENT_TYPES, "type_rank")


def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values breaking the registry's primary keys and the listings' unique key."""
    return unique_key_report(registry_tables(spark, tables_dir, ("persona", "empresas", "coche", "patentes",
                                                                 "veraz")))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child rows and orphans for each declared or intended registry reference."""
    return foreign_key_report(registry_tables(spark, tables_dir))


def conform_plates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plates and origins conformed to their fixed widths, with whether both fit."""
    return conform_plate_rows(read_table(spark, tables_dir, "patentes"))


def check_document_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identity-document rows breaking the composite (type, number) primary key."""
    return document_key_violations(read_table(spark, tables_dir, "documento"))


def document_key_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The type and number fields of each identity document's composite key."""
    return document_key_fields(read_table(spark, tables_dir, "documento"))


def duplicate_model_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maker and model pairs held by more than one car-model row."""
    return model_pair_groups(read_table(spark, tables_dir, "coche"))


def tag_duplicate_models(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the models table with repeated pairs tagged; return it read back."""
    out = out_dir or work_dir(spark, "coche_tagged")
    write_table(tag_repeated_models(read_table(spark, tables_dir, "coche")), out)
    return spark.read.parquet(out)


def dedupe_offences(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the offences with exact repeats collapsed; return them read back."""
    out = out_dir or work_dir(spark, "infraccion_dedup")
    write_table(dedupe_rows(read_table(spark, tables_dir, "infraccion")), out)
    return spark.read.parquet(out)


def profile_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs and approximate distinct values of every column of the registry tables."""
    profiles = [column_profile(df, name) for name, df in registry_tables(spark, tables_dir).items()]
    out = profiles[0]
    for p in profiles[1:]:
        out = out.unionByName(p)
    return out


def load_registry_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and publish the raw registry with a quarantine; rows read, clean and rejected per table."""
    return load_registry(spark, tables_dir, out_dir or work_dir(spark, "registry_load"))

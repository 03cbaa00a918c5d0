"""The coherent registry, its export, dossiers and label periods: against SQL and on hand-built tables."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tablesmith.plans import dossier, publication
from tablesmith.session import work_dir

DAY = date(2026, 1, 1)


def _registry(spark, **rows):
    """A folder of registry tables; tables without rows are empty."""
    base = work_dir(spark, "small-registry")
    schemas = {name: ", ".join(f"{c} {t}" for c, t in columns) for name, columns in publication.LOAD_SCHEMAS.items()}
    schemas["documento"] = "documento struct<tipo:string,num:bigint>, dni bigint, emitido date"
    for name, schema in schemas.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{base}/{name}.parquet")
    return base


def _person(dni, observ=None):
    return (dni, "Ana", "Paz", "F ", date(1990, 5, 1), observ, Decimal("7.50"), None)


def test_a_dropped_row_takes_those_that_need_it_along(spark):
    tables = _registry(
        spark, persona=[_person(1), _person(2), _person(2)], empresas=[("FIAT", "F", None)],
        coche=[(1, "FIAT ", "1"), (2, "NONE", "1"), (3, None, "1")],
        patentes=[("AAA111", 1, 1, "NAC", DAY), ("BBB222 ", 1, 2, "NAC", DAY), ("CCC333", 2, 2, "NAC", DAY), ("DDD444", None, None, None, None)],
        infraccion=[(p, DAY, "LEVE", datetime(2026, 1, 2)) for p in ("AAA111 ", "AAA111 ", "BBB222", "CCC333", "aaa111", None)],
        veraz=[(1, DAY, None), (2, DAY, None)])
    out = work_dir(spark, "coherent")
    for _ in range(2):  # a rerun replaces the tables
        found = {r.table_name: tuple(r)[1:] for r in publication.publish_coherent_registry(spark, tables, out).collect()}
    # persona 2 is rejected, as its key is repeated; BBB222 and CCC333 refer to the dropped model 2
    assert found == {"persona": (1, 1, 0, 0), "empresas": (1, 1, 0, 0), "coche": (3, 2, 1, 0), "patentes": (4, 2, 1, 1),
                     "infraccion": (6, 3, 1, 2), "veraz": (2, 1, 1, 0)}
    dropped = spark.read.parquet(f"{out}/patentes").where("status != 'kept'")
    assert {(r.patente, r.status, *r.failed) for r in dropped.collect()} == {
        ("BBB222 ", "cascaded", "id_coche"), ("CCC333", "orphaned", "id_coche", "dni")}


def test_lines_parse_back(spark):
    odd = "a\\b\tc\nd\re\bf\fg\vh\\N "
    tables = _registry(spark, persona=[_person(1, odd), _person(3, ""), _person(4)], empresas=[("A\t ", "", None)])
    lines = {(r.table_name, r.line) for r in publication.export_registry_lines(spark, tables).collect()}
    assert ("empresas", "A\\t\t\t\\N") in lines and len(lines) == 4
    names = {"\\": "\\", "t": "\t", "n": "\n", "r": "\r", "b": "\b", "f": "\f", "v": "\v"}

    def parsed(field):
        if field == "\\N":
            return None
        out, i = "", 0
        while i < len(field):
            out, i = (out + names[field[i + 1]], i + 2) if field[i] == "\\" else (out + field[i], i + 1)
        return out

    people = {tuple(map(parsed, line.split("\t"))) for table, line in lines if table == "persona"}
    assert people == {(str(i), "Ana", "Paz", "F", "1990-05-01", observ, "7.50") for i, observ in ((1, odd), (3, ""), (4, None))}


def test_dossier_counts_each_offence_once(spark):
    tables = _registry(
        spark, persona=[_person(1), _person(2)], empresas=[("FIAT", "F", None)], coche=[(1, "FIAT", "1"), (2, "FIAT ", "1")],
        patentes=[("AAA111", 1, 1, "NAC", DAY), ("AAA111 ", 1, 2, "NAC", DAY), ("BBB222", 2, 9, "NAC", DAY), (None, 1, 1, None, None)],
        infraccion=[("AAA111", DAY, "GRAVE", datetime(2026, 1, 2)), ("AAA111", DAY, "GRAVE", datetime(2026, 1, 2)), (None, DAY, "GRAVE", datetime(2026, 1, 2))],
        documento=[(("DNI", 1), 1, None), (("DNI", 1), 1, DAY), (("LC", 1), 1, None), (("LC", None), 1, None), (None, 1, None)])
    assert {tuple(r) for r in dossier.person_dossier(spark, tables).collect()} == {
        (1, 2, 3, 1, 2, 2, DAY, False, None), (2, 0, 1, 0, 0, 0, None, False, None)}

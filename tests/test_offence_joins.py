"""Hand-built cases for the joins between offences, plates, models, makers and owners."""

from datetime import date, datetime

from tablesmith.plans import offences

DAY = date(2026, 3, 1)
LOADED = datetime(2026, 3, 2)


def _offences(spark, *plates_and_severities):
    return spark.createDataFrame([(p, DAY, g, LOADED) for p, g in plates_and_severities],
                                 "patente string, fecha date, gravedad string, cargado timestamp")


def _plates(spark, *rows):
    return spark.createDataFrame(list(rows), "patente string, dni bigint, id_coche bigint")


def test_offences_by_maker_needs_one_maker(spark):
    # AAA reaches two makers, BBB one maker through a padded code, CCC has no model, DDD was never issued.
    plates = _plates(spark, ("AAA", 1, 1), ("AAA ", 1, 2), ("BBB", 2, 2), ("CCC", 3, None), (None, 4, 1))
    models = spark.createDataFrame([(1, "FIAT"), (2, "SEAT ")], "id_coche bigint, id_emp string")
    makers = spark.createDataFrame([("FIAT",), ("SEAT",)], "id_emp string")
    rows = _offences(spark, ("AAA", "LEVE"), ("BBB ", "LEVE"), ("BBB", "LEVE"), ("CCC", "LEVE"), ("DDD", "LEVE"),
                     (None, "LEVE"), ("BBB", None))
    got = {(r.id_emp, r.gravedad): r.offences
           for r in offences.offences_by_maker_severity(rows, plates, models, makers).collect()}
    assert got == {("SEAT", "LEVE"): 2, ("SEAT", None): 1, (None, "LEVE"): 4}


def test_owner_summary_counts_an_offence_once_for_two_matching_plate_rows(spark):
    plates = _plates(spark, ("AAA", 1, 1), ("AAA ", 1, 2), ("BBB", 1, 1), ("CCC", None, 1), ("DDD", 5, 1))
    rows = _offences(spark, ("AAA", "LEVE"), ("AAA ", "LEVE"), ("BBB", "LEVE"), ("CCC", "LEVE"), (None, "LEVE"))
    got = [tuple(r) for r in offences.owner_offence_summary(rows, plates).collect()]
    assert got == [(1, 3, 3, DAY)]


def test_top_plates_break_ties_by_plate(spark):
    rows = _offences(spark, ("B", "LEVE"), ("B ", "LEVE"), ("A", "LEVE"), ("A", "LEVE"), ("C", "LEVE"), (None, "LEVE"))
    got = sorted((r.plate_rank, r.patente, r.offences) for r in offences.top_plates(rows, 2).collect())
    assert got == [(1, "A", 2), (2, "B", 2)]


def test_late_offences_start_at_the_limit(spark):
    rows = spark.createDataFrame(
        [("A", DAY, "LEVE", datetime(2026, 3, 30, 23, 59, 59)), ("B", DAY, "LEVE", datetime(2026, 3, 31)),
         ("C", DAY, "LEVE", datetime(2026, 4, 1, 12))],
        "patente string, fecha date, gravedad string, cargado timestamp")
    assert sorted((r.patente, r.delay_days) for r in offences.late_offences(rows, 30).collect()) == [("B", 30), ("C", 31)]

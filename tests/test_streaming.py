"""Offence stream: quarantine, de-duplication across files, restart without loss or repeats."""

from datetime import date, datetime, timedelta

from tablesmith.session import work_dir
from tablesmith.streaming.offences import (OFFENCE_SCHEMA, ingest_offences, kept_offences, late_offences,
                                          offence_counts, quarantined_offences)

# Offence rows made up for the test, in load order, split over three arriving files.
FILE_1 = [
    ("ABC123", date(2026, 1, 1), "GRAVE", datetime(2026, 1, 1, 10)),
    ("ABC123 ", date(2026, 1, 1), "GRAVE", datetime(2026, 1, 1, 10)),   # same row once trimmed
    ("ABC123", date(2026, 1, 1), "leve", datetime(2026, 1, 1, 11)),     # unknown label
    (None, date(2026, 1, 1), "MEDIO", datetime(2026, 1, 1, 12)),        # no plate
]
FILE_2 = [
    ("AB123CD", date(2026, 1, 2), "LEVE", datetime(2026, 1, 2, 9)),     # too wide
    ("XYZ999", date(2025, 11, 1), "MEDIO", datetime(2026, 1, 2, 9)),    # loaded late
    ("XYZ999", date(2026, 1, 2), "MEDIO", datetime(2026, 1, 2, 10)),
]
FILE_3 = [
    ("XYZ999", date(2026, 1, 2), "MEDIO", datetime(2026, 1, 2, 10)),    # repeat of a row in file 2
    ("QQQ111", date(2026, 1, 3), "GRAVE", datetime(2026, 1, 3, 8)),
]
FILE_4 = [
    (None, date(2026, 1, 1), "MEDIO", datetime(2026, 1, 3, 12)),        # another row without a plate
]


def _land(spark, folder, rows):
    spark.createDataFrame(rows, OFFENCE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_ingest_survives_restart_and_counts_late_rows(spark):
    base = work_dir(spark, "stream-test")
    landing, ingested, ckpt = (f"{base}/{n}" for n in ("landing", "ingested", "ckpt"))
    _land(spark, landing, FILE_1)
    _land(spark, landing, FILE_2)
    ingest_offences(spark, landing, ingested, ckpt)
    assert kept_offences(spark, ingested).count() == 3

    _land(spark, landing, FILE_3)
    _land(spark, landing, FILE_4)
    ingest_offences(spark, landing, ingested, ckpt)
    ingest_offences(spark, landing, ingested, ckpt)

    kept = sorted(tuple(r) for r in kept_offences(spark, ingested).collect())
    assert kept == sorted([
        ("ABC123", date(2026, 1, 1), "GRAVE", datetime(2026, 1, 1, 10)),
        ("XYZ999", date(2025, 11, 1), "MEDIO", datetime(2026, 1, 2, 9)),
        ("XYZ999", date(2026, 1, 2), "MEDIO", datetime(2026, 1, 2, 10)),
        ("QQQ111", date(2026, 1, 3), "GRAVE", datetime(2026, 1, 3, 8)),
    ])
    quarantined = quarantined_offences(spark, ingested).collect()
    reasons = sorted(r.reason for r in quarantined)
    assert reasons == ["gravedad_undeclared", "patente_null", "patente_null", "patente_width"]
    assert len({r.origin for r in quarantined}) == 4

    counts = {(r.fecha, r.gravedad): (r.offences, r.late) for r in offence_counts(spark, ingested).collect()}
    assert counts == {
        (date(2026, 1, 1), "GRAVE"): (1, 0),
        (date(2025, 11, 1), "MEDIO"): (0, 1),
        (date(2026, 1, 2), "MEDIO"): (1, 0),
        (date(2026, 1, 3), "GRAVE"): (1, 0),
    }
    assert [r.patente for r in late_offences(spark, ingested).collect()] == ["XYZ999"]


def test_rows_that_arrive_out_of_load_order_are_kept(spark):
    base = work_dir(spark, "stream-order")
    landing, ingested, ckpt = (f"{base}/{n}" for n in ("landing", "ingested", "ckpt"))
    assert kept_offences(spark, ingested).count() == 0
    row = lambda day, plate="ABC123": (plate, date(2026, 1, day), "GRAVE", datetime(2026, 1, day, 10))
    for rows in ([row(1)], [row(10)], [row(5), row(5, None), row(1)]):
        _land(spark, landing, rows)
        ingest_offences(spark, landing, ingested, ckpt)
    assert sorted(r.fecha.day for r in kept_offences(spark, ingested).collect()) == [1, 5, 10]
    assert [r.reason for r in quarantined_offences(spark, ingested).collect()] == ["patente_null"]
    assert {r.fecha.day: r.offences for r in offence_counts(spark, ingested).collect()} == {1: 1, 5: 1, 10: 1}


def test_rows_are_stored_by_load_month_and_repeats_found_there(spark):
    base = work_dir(spark, "stream-months")
    landing, ingested, ckpt = (f"{base}/{n}" for n in ("landing", "ingested", "ckpt"))
    first = datetime(2026, 1, 1)
    rows = [("ABC123", date(2026, 1, 1), "GRAVE", first + timedelta(days=n)) for n in range(59)]   # January and February
    rows += [("ABC123", date(2026, 1, 1), "GRAVE", None)]
    later = ("ABC123", date(2026, 1, 1), "GRAVE", datetime(2026, 2, 28, 23, 59, 59, 999999))
    files = []
    for landed in ([], rows, [*rows[::20], rows[58], rows[59], later], rows):
        _land(spark, landing, landed)
        ingest_offences(spark, landing, ingested, ckpt)
        files.append(len(kept_offences(spark, ingested).inputFiles()))
    assert files == [0, 3, 4, 4]   # one for each month of a batch, one for the row without a load time
    assert kept_offences(spark, ingested).count() == 61
    # without a load time a row is neither in time nor late
    assert [(r.offences + r.late) for r in offence_counts(spark, ingested).collect()] == [60]

"""Stages decide on rows, also when ids are NULL or repeated."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from corpus_pipeline import drop_contaminated, drop_copied_lines, keep_good, keep_one_of_near_copies, run


def test_rows_with_null_or_repeated_ids(spark, tmp_path):
    draw = random.Random(3)
    a, b, c, d, item = (" ".join(f"w{draw.randrange(10**6)}" for _ in range(n)) for n in (80, 80, 80, 80, 20))
    pq.write_table(pa.table({"doc_id": pa.array([], pa.int64()), "quality": pa.array([], pa.int32())}), tmp_path / "labels.parquet")
    pq.write_table(pa.table({"item_id": [1, 2], "text": [item, a.split()[0]]}), tmp_path / "benchmark.parquet")

    def left(stage, rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        return sorted(map(tuple, stage(spark, docs, str(tmp_path)).collect()), key=str)

    clean = sorted([(None, a), (None, b), (5, c), (6, d)], key=str)
    assert left(keep_good, clean + [(None, "short"), (5, "short")]) == clean
    assert left(drop_contaminated, clean + [(None, item), (5, f"x {item} y")]) == clean
    copies = [(None, a), (None, a), (None, b.upper()), (5, c), (7, d), (None, d), (6, d), (6, d)]
    kept = left(keep_one_of_near_copies, clean + copies)
    assert sorted([(i, t.lower()) for i, t in kept], key=str) == clean
    assert left(keep_one_of_near_copies, clean) == clean


def test_own_columns_survive_and_all_stages_run(spark, tmp_path):
    draw = random.Random(4)
    texts = [" ".join(f"w{draw.randrange(10**6)}" for _ in range(70)) for _ in range(6)]
    pq.write_table(pa.table({"doc_id": [0, 1], "quality": pa.array([1, None], pa.int32())}), tmp_path / "labels.parquet")
    pq.write_table(pa.table({"item_id": [1], "text": [" ".join(texts[4].split()[5:30])]}), tmp_path / "benchmark.parquet")
    columns = {"n_lines": [7] * 6, "row_key": ["k"] * 6, "row": [1.5] * 6, "n_words": [None] * 6, "n_chars": [0] * 6}
    documents = pa.table({"doc_id": range(6), "text": [*texts[:5], "short"], **columns})
    documents = pa.concat_tables([documents, documents.slice(0, 1)])
    pq.write_table(documents, tmp_path / "documents.parquet")
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for stage in (keep_good, drop_copied_lines, keep_one_of_near_copies, drop_contaminated):
        left = stage(spark, docs, str(tmp_path))
        assert left.columns == docs.columns and {(r.n_lines, r.row_key, r.row, r.n_words) for r in left.collect()} == {(7, "k", 1.5, None)}
    assert {r.doc_id for r in run(spark, str(tmp_path)).collect()} == {0, 1, 2, 3}
    pq.write_table(documents.slice(0, 0), tmp_path / "documents.parquet")
    assert run(spark, str(tmp_path)).count() == 0

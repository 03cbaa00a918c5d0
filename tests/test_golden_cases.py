"""Small hand-built cases with known answers for the draws, rules, renderings and search."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from tablesmith.functions.draws import ROUNDED, draw_int, uniform
from tablesmith.functions.text import render_literal
from tablesmith.operators import generators as G
from tablesmith.operators import lexemes
from tablesmith.plans import checks
from tablesmith.plans.values import DOCUMENT_TYPES, SEVERITIES


def test_draws_are_the_documented_values(spark):
    df = spark.createDataFrame([(0,), (1,), (2,)], "k bigint").select(
        "k", uniform(42, "a", F.col("k")).alias("u")).orderBy("k")
    out = df.select("u", draw_int(F.col("u"), 0, 12, ROUNDED).alias("g"),
                    F.round(F.col("u") * 10000, 2).cast("decimal(8,2)").alias("amount")).collect()
    assert [r.u for r in out] == [0.9167967574985789, 0.8529124272851394, 0.3737517079763233]
    assert [r.g for r in out] == [11, 10, 4]
    assert [str(r.amount) for r in out] == ["9167.97", "8529.12", "3737.52"]


def test_rounded_shape_halves_both_ends(spark):
    counts = dict(spark.range(100_000).select(draw_int(uniform(42, "a", F.col("id")), 0, 12, ROUNDED).alias("g"))
                  .groupBy("g").count().collect())
    assert counts[0] == 4209 and counts[12] == 4154
    assert all(8110 <= counts[g] <= 8467 for g in range(1, 12))


def test_past_date_in_years_clips_leap_day(spark):
    df = spark.createDataFrame([(1,)], "k int")
    got = df.select(G.past_date(date(2024, 2, 29), F.lit(1), "years").alias("d")).first().d
    assert got == date(2023, 2, 28)


def test_person_rules(spark):
    rows = [(1, "Ana", "X", "f", date(2000, 1, 1)), (2, "Ana", "X", "I", date(2000, 1, 1)),
            (3, "Ana", "X", None, date(2000, 1, 1)), (4, "Ana", "X", "X", date(2000, 1, 1)),
            (0, "Ana", "X", "F", date(2000, 1, 1)), (-1, None, None, "", date(2026, 6, 30)),
            (5, "Ana", "X", "m  ", None)]
    people = spark.createDataFrame(rows, "dni bigint, nombre string, apellido string, sexo string, fecha_nac date")
    got = {r.dni: r.rules for r in checks.person_violations(people, date(2026, 6, 30)).collect()}
    assert got == {4: ["sexo_in_set"], 0: ["dni_positive"],
                   -1: ["dni_positive", "nombre_not_null", "apellido_not_null", "sexo_in_set", "fecha_nac_past"]}


def test_document_key_fields_and_reasons(spark):
    rows = [(("DNI", 123455), 1), (("DNI", 123455), 2), (("LC", None), 3), (("LC", None), 4), (None, 5),
            (("DNI", 7), 6)]
    docs = spark.createDataFrame(rows, "documento struct<tipo:string,num:bigint>, dni bigint") \
        .withColumn("emitido", F.lit(None).cast("date"))
    fields = checks.document_key_fields(docs).where(F.col("dni") == 1).first()
    assert (fields.tipo, fields.num) == ("DNI", 123455)
    got = sorted((r.dni, r.reason) for r in checks.document_key_violations(docs).collect())
    assert got == [(1, "repeated_key"), (2, "repeated_key"), (5, "null_key")]


def test_array_literal(spark):
    # Elements made up for the test, covering every quoting rule.
    rows = [(1, ["a", "b c", "", None]), (2, []), (3, None), (4, ["nuLL", 'say "hi"', "x\\y", "{z}", "ñandú"]),
            (5, ["tab\there", "comma,"])]
    df = spark.createDataFrame(rows, "id int, a array<string>")
    got = {r.id: r.t for r in df.select("id", render_literal("a").alias("t")).collect()}
    assert got[1] == '{a,"b c","",NULL}'
    assert got[2] == "{}"
    assert got[3] is None
    assert got[4] == '{"nuLL","say \\"hi\\"","x\\\\y","{z}",ñandú}'
    assert got[5] == '{"tab\there","comma,"}'


def test_lexemes_of_a_phrase(spark):
    df = spark.createDataFrame([(1, "The cats are running cats"), (2, None), (3, "the and of")],
                               "id int, d string")
    got = {r.lexeme: r.positions for r in lexemes.lexeme_vectors(df, "id", "d").collect()}
    assert got == {"cat": [2, 5], "run": [4]}


def test_lexeme_search_ignores_case_and_form(spark):
    rows = [(1, "Dogs running fast"), (2, "a dog runs"), (3, "dogs sleep"), (4, "RUN, dog!")]
    df = spark.createDataFrame(rows, "id int, d string")
    a = sorted(r.id for r in lexemes.lexeme_search(df, "id", "d", ["running", "dog"]).collect())
    b = sorted(r.id for r in lexemes.lexeme_search(df, "id", "d", ["runs", "DOGS"]).collect())
    assert a == b == [1, 2, 4]
    assert lexemes.lexeme_search(df, "id", "d", ["the", "and"]).count() == 0


def test_random_words_count_zero_is_null(spark):
    dictionary = spark.createDataFrame([(1, "uno"), (2, "dos")], "pos bigint, word string")
    ids = spark.createDataFrame([(1, 0), (2, 3), (3, None)], "id bigint, n int")
    got = {r.id: r.w for r in G.random_words(ids, "id", F.col("n"), dictionary, 42, out="w").collect()}
    assert got[1] is None and got[3] is None
    assert len(got[2]) == 3 and set(got[2]) <= {"uno", "dos"}


def test_collect_in_order(spark):
    from tablesmith.operators.relational import collect_array, collect_text
    df = spark.createDataFrame([(1, "b", 2), (1, "a", 3), (1, "c", 1), (2, "z", 1)], "k int, v string, o int")
    by_value = {r.k: r.v for r in collect_array(df, ["k"], "v").collect()}
    by_order = {r.k: r.v for r in collect_text(df, ["k"], "v", "-", order_by="o").collect()}
    assert by_value == {1: ["a", "b", "c"], 2: ["z"]}
    assert by_order == {1: "c-b-a", 2: "z"}


@pytest.mark.parametrize("text,expected", [
    ("a fat cat sat on a mat and ate a fat rat",
     {"ate": [9], "cat": [3], "fat": [2, 11], "mat": [7], "rat": [12], "sat": [4]}),
    ("a fat  cat sat on a mat - it ate a fat rats",
     {"ate": [9], "cat": [3], "fat": [2, 11], "mat": [7], "rat": [12], "sat": [4]}),
    ("foo-bar-beta1", {"foo-bar-beta1": [1], "foo": [2], "bar": [3], "beta1": [4]}),
    ("state-of-the-art designs", {"state-of-the-art": [1], "state": [2], "art": [5], "design": [6]}),
    ("costs -5 or +2.5, 3-4", {"cost": [1], "-5": [2], "+2.5": [4], "3": [5], "-4": [6]}),
    ("covid-19 on 2020-05-01", {"covid": [1], "-19": [2], "2020": [4], "-05": [5], "-01": [6]}),
    ("Version 8.3.0 costs 2.5 units", {"version": [1], "8.3.0": [2], "cost": [3], "2.5": [4], "unit": [5]}),
])
def test_parser_lexemes(spark, text, expected):
    df = spark.createDataFrame([(1, text)], "id int, d string")
    got = {r.lexeme: r.positions for r in lexemes.parser_lexeme_vectors(df, "id", "d").collect()}
    assert got == expected


STEM_PAIRS = (
    "consign consign|consigned consign|consigning consign|consignment consign|consist consist|consisted consist|"
    "consistency consist|consistent consist|consistently consist|consisting consist|consists consist|"
    "consolation consol|consolations consol|consolatory consolatori|console consol|consoled consol|consoles consol|"
    "consolidate consolid|consolidated consolid|consolidating consolid|consoling consol|consolingly consol|"
    "consols consol|consonant conson|consort consort|consorted consort|consorting consort|conspicuous conspicu|"
    "conspicuously conspicu|conspiracy conspiraci|conspirator conspir|conspirators conspir|conspire conspir|"
    "conspired conspir|conspiring conspir|constable constabl|constables constabl|constance constanc|"
    "constancy constanc|constant constant|knack knack|knackeries knackeri|knacks knack|knag knag|knave knave|"
    "knaves knave|knavish knavish|kneaded knead|kneading knead|knee knee|kneel kneel|kneeled kneel|"
    "kneeling kneel|kneels kneel|knees knee|knell knell|knelt knelt|knew knew|knick knick|knif knif|knife knife|"
    "knight knight|knightly knight|knights knight|knit knit|knits knit|knitted knit|knitting knit|knives knive|"
    "knob knob|knobs knob|knock knock|knocked knock|knocker knocker|knockers knocker|knocking knock|knocks knock|"
    "knopp knopp|knot knot|knots knot|generously generous|running run|cats cat|skies sky|dying die|news news"
)


def test_stemmer_sample_pairs():
    from tablesmith.functions.english import stem
    wrong = [(w, want, stem(w)) for w, want in (p.split() for p in STEM_PAIRS.split("|")) if stem(w) != want]
    assert wrong == []


def test_word_file_to_numbered_dictionary(spark):
    import os

    from tablesmith.plans.corpus import load_dictionary
    from tablesmith.session import work_dir
    from tablesmith.sources.tables import inline_table, read_word_file
    folder = work_dir(spark, "word-file").replace("file:", "")
    os.makedirs(folder)
    # A made-up word file with blank lines, a repeat, a carriage return and a final newline.
    with open(os.path.join(folder, "words.txt"), "w", encoding="utf-8", newline="") as f:
        f.write("alpha\nbeta\n\n  \ngamma\r\nbeta\nDelta\n")
    lines = read_word_file(spark, folder).orderBy("line_no").collect()
    assert [(r.line_no, r.word) for r in lines] == [
        (1, "alpha"), (2, "beta"), (3, ""), (4, "  "), (5, "gamma\r"), (6, "beta"), (7, "Delta")]
    words = [(r.pos, r.word) for r in load_dictionary(read_word_file(spark, folder)).orderBy("pos").collect()]
    assert words == [(1, "alpha"), (2, "beta"), (3, "gamma\r"), (4, "beta"), (5, "Delta")]
    t = inline_table(spark, [("OPEL", "Germany")], "id_emp string, pais string")
    assert t.collect()[0].pais == "Germany"

"""Find secrets in texts, with a random forest that removes false positives.

Every run of 16 or more letters, digits and signs of encoded data, digits among them, is a candidate; a
word without blanks, such as a line of packed JSON, can hold many. The forest sees its length, how often letters
and digits take turns, how much of it the words of a dictionary cover, the kind of path, and the text before it (from
the previous run, or from two words before). Which neighbouring words speak for a secret is learnt from one half
of the labelled findings, and the forest is trained on the other half.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.llm.documents import bound, stored, words

_RUN = r"[A-Za-z0-9+/_\-]{16,}"
#: Findings that the forest is trained on at most: those with the smallest hashes.
TRAINING_ROWS = 20_000
#: Characters before a candidate that may name it.
LEAD_CHARS = 80
#: Findings that count for neither side in the share of secrets after a word.
DOUBT = 2.0
FEATURES = ["length", "digits", "turns", "different", "covered", "test_path", "named", "assigned", "quoted"]


def secret_candidates(files: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(path, value) and the features of every candidate, each different occurrence once."""
    found = bound(words(F.col("text")), lambda w: F.transform(
        F.filter(F.when(F.size(w) > 0, F.sequence(F.lit(0), F.size(w) - 1)).otherwise(F.array().cast("array<int>")),
                 lambda i: (F.length(F.get(w, i)) >= 16) & F.get(w, i).rlike(_RUN) & F.get(w, i).rlike("[0-9]")),
        lambda i: F.struct(F.get(w, i).alias("word"), F.concat_ws(" ", F.get(w, i - 2), F.get(w, i - 1)).alias("before"))))
    rows = files.select("path", F.explode(found).alias("c")).select("path", "c.*").distinct()
    runs, gaps = (F.regexp_extract_all("word", F.lit(rf"(?s)\G(.*?)({_RUN})"), group) for group in (2, 1))
    rows = rows.select("path", runs.alias("value"), gaps.alias("gap"),
                       F.concat(F.array(F.concat("before", F.lit(" "))), runs).alias("previous"))
    rows = (rows.select("path", F.explode(F.arrays_zip("value", "gap", "previous")).alias("c")).where(F.col("c.value").rlike("[0-9]"))
            .select("path", "c.value", F.right(F.concat("c.previous", "c.gap"), F.lit(LEAD_CHARS)).alias("lead")).distinct())
    count = lambda pattern: F.regexp_count("value", F.lit(pattern))
    size = F.length("value")
    lead = F.col("lead")
    rows = stored(rows.select(
        "path", "value", size.cast("double").alias("length"), (count("[0-9]") / size).alias("digits"),
        ((count("[A-Za-z](?=[0-9])") + count("[0-9](?=[A-Za-z])")) / size).alias("turns"),
        (F.size(F.array_distinct(F.split("value", ""))) / size).alias("different"),
        F.coalesce(F.col("path").rlike("(?i)test|example|sample|doc"), F.lit(False)).cast("double").alias("test_path"),
        lead.alias("lead"), lead.rlike(r"(?i)token|secret|passw|key|credential").cast("double").alias("named"),
        lead.rlike(r"[=:]\s*[\"']?$").cast("double").alias("assigned"), lead.rlike("[\"']$").cast("double").alias("quoted")), "candidates")
    known = dictionary.select(F.lower("word").alias("part")).where(F.length("part") >= 3).distinct()
    parts = rows.select("value").distinct().select("value", F.explode(F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{3,}"), 0)).alias("part"))
    covered = parts.join(known, "part").groupBy("value").agg(F.sum(F.length("part")).alias("chars"))
    return (rows.join(covered, "value", "left").withColumn("covered", F.coalesce("chars", F.lit(0)) / F.col("length"))
            .select("path", "value", "lead", *FEATURES))


def _lead_words(rows: DataFrame) -> DataFrame:
    return rows.withColumn("near", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("lead"), F.lit(r"\p{L}+"), 0))))


def with_neighbours(candidates: DataFrame, findings: DataFrame) -> DataFrame:
    """Add what the words before each candidate say: the highest and lowest share of secrets after any of them.

    findings needs ``lead`` and ``label`` and is small, as it is a bounded sample. Words that it doesn't hold say nothing (0.5).
    """
    shares = _lead_words(findings).groupBy("near").agg(((F.sum("label") + DOUBT / 2) / (F.count("*") + DOUBT)).alias("share"))
    known = (_lead_words(candidates.select("lead").distinct()).join(F.broadcast(shares), "near").groupBy("lead")
             .agg(F.max("share").alias("most"), F.min("share").alias("least")))
    return (candidates.join(known, "lead", "left").withColumn("most", F.coalesce("most", F.lit(0.5)))
            .withColumn("least", F.coalesce("least", F.lit(0.5))))


def scan_secrets(files: DataFrame, findings: DataFrame, dictionary: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """(path, value, score) of the candidates that the forest takes for secrets.

    files needs ``path`` and ``text``, findings ``path``, ``value`` and ``is_secret``, and dictionary ``word``;
    other columns are ignored. score is the forest's probability, from 0.5. Without findings of both kinds
    among the candidates of the forest's half nothing can be removed: all are returned with a NULL score. An
    occurrence that repeats in a path is one row. NULL texts hold no secrets.
    """
    candidates = secret_candidates(files, dictionary)
    candidates = stored(candidates, "secret-features")
    labels = findings.where("is_secret is not null").groupBy("path", "value").agg(F.max(F.col("is_secret").cast("double")).alias("label"))
    training = stored(candidates.join(labels, ["path", "value"]).orderBy(F.xxhash64("path", "value"), "path", "value", "lead", *FEATURES)
                      .limit(training_rows).select("lead", *FEATURES, "label", (F.xxhash64("value", "path") % 2 == 0).alias("for_words")), "secret-training")
    of_words, of_forest = training.where("for_words"), training.where("not for_words")
    if of_forest.select("label").distinct().count() < 2:
        return candidates.select("path", "value", F.lit(None).cast("double").alias("score")).distinct()
    vectors = VectorAssembler(inputCols=[*FEATURES, "most", "least"], outputCol="features")
    forest = RandomForestClassifier(numTrees=20, maxDepth=5, seed=7).fit(vectors.transform(with_neighbours(of_forest, of_words)))
    scored = forest.transform(vectors.transform(with_neighbours(candidates, of_words)))
    return (scored.groupBy("path", "value").agg(F.max(vector_to_array("probability")[1]).alias("score")).where("score >= 0.5"))

"""Word corpora: the dictionary, generated word arrays and phrases, and their search.

The word file is a table of (line_no, word). Generated corpora draw words
uniformly from the numbered dictionary; search jobs render arrays as text and
match substrings, regular expressions, trigram similarity and English lexemes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.functions.draws import ROUNDED, draw_int, uniform
from tablesmith.functions.text import literal_elements, render_joined, render_literal, simple_lower
from tablesmith.operators import lexemes, search
from tablesmith.operators.generators import random_words
from tablesmith.operators.relational import assign_serial
from tablesmith.plans import values as V
from tablesmith.session import run_concurrently, work_dir
from tablesmith.sources.series import integer_series
from tablesmith.sources.sinks import write_table
from tablesmith.sources.tables import read_table

# Blank: empty or only white space (blank, tab, newline, carriage return, vertical tab, form feed).
BLANK_LINE = r"^[ \t\n\r\x0B\f]*$"


def load_dictionary(words: DataFrame) -> DataFrame:
    """(pos, word): non-blank lines kept exactly as stored, numbered 1.. by line number."""
    kept = words.where(~F.col("word").rlike(BLANK_LINE)).select("line_no", "word")
    return assign_serial(kept, ["line_no"], out="pos").select("pos", "word")


def dictionary_size(dictionary: DataFrame, corpus: DataFrame, id_col: str = "id") -> DataFrame:
    """(id, dictionary_size): the dictionary's size, computed once, on every corpus row."""
    size = dictionary.select(F.count(F.lit(1))).scalar()
    return corpus.select(F.col(id_col).alias("id"), size.cast("bigint").alias("dictionary_size"))


def generate_word_arrays(spark: SparkSession, dictionary: DataFrame, n: int = 100_000, count: int = 4,
                         seed: int = V.DEFAULT_SEED) -> DataFrame:
    """(id, array_column): rows 1..n of ``count`` words drawn with replacement; NULL if count < 1."""
    ids = integer_series(spark, 1, n, "id")
    return random_words(ids, "id", count, dictionary, seed, out="array_column", stream="testgin.words")


def generate_phrases(spark: SparkSession, dictionary: DataFrame, n: int = 10_000, lo: int = 1, hi: int = 6,
                     seed: int = V.DEFAULT_SEED) -> DataFrame:
    """(id, description): rows 1..n of lo..hi words (rounded shape) joined by single blanks."""
    ids = integer_series(spark, 1, n, "id")
    k = draw_int(uniform(seed, "randomtable.k", F.col("id")), lo, hi, ROUNDED)
    words = random_words(ids, "id", k, dictionary, seed, out="_ts_words", stream="randomtable.words")
    return words.select("id", F.array_join("_ts_words", " ").alias("description"))


def rendered(corpus: DataFrame) -> DataFrame:
    """(id, joined, literal) renderings of each word array."""
    return corpus.select("id", render_joined("array_column").alias("joined"),
                         render_literal("array_column").alias("literal"))


def array_postings(corpus: DataFrame) -> DataFrame:
    """(trigram, id) over the lower-cased literal rendering of each array.

    The short arrays are spread before they become many windows, so a corpus in one file is no single task.
    """
    return search.trigram_postings(corpus.select("id", "array_column").repartition("id"), "id", render_literal("array_column"))


def write_postings(postings: DataFrame, term: str, path: str) -> str:
    """Write (term, id) rows clustered by term; a term found in many rows spreads over many tasks."""
    return write_table(postings.repartitionByRange(term, "id").sortWithinPartitions(term, "id"), path)


# Jobs over a folder of tables.

def load_dictionary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word file as a numbered dictionary, blank lines dropped."""
    return load_dictionary(read_table(spark, tables_dir, "word_list"))


def attach_scalar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dictionary size, computed once, on every word-array row."""
    dictionary = load_dictionary(read_table(spark, tables_dir, "word_list"))
    return dictionary_size(dictionary, read_table(spark, tables_dir, "testgin"))


def render_array_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word array rendered as blank-joined words and as an array literal."""
    return rendered(read_table(spark, tables_dir, "testgin"))


def build_trigram_postings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the postings of the rendered arrays, clustered by trigram, and read them back."""
    out = out_dir or work_dir(spark, "testgin_postings")
    postings = array_postings(read_table(spark, tables_dir, "testgin"))
    write_postings(postings, "trigram", out)
    return spark.read.parquet(out)


def substring_search_job(spark: SparkSession, tables_dir: str, needle: str = "test",
                         postings_dir: str | None = None) -> DataFrame:
    """Word arrays whose literal rendering contains the needle, ignoring case; only rows that the
    stored trigram postings name are checked, if a folder of them is given."""
    corpus = read_table(spark, tables_dir, "testgin")
    postings = spark.read.parquet(postings_dir) if postings_dir else None
    return search.substring_search(corpus, "id", render_literal("array_column"), needle, postings).select("id")


def write_array_index(corpus: DataFrame, path: str) -> str:
    """Store what :func:`search_array_index` needs: the lower-cased rendered elements of each array, in how many arrays
    each different element occurs, and how many arrays hold each run of up to three characters."""
    parts = F.transform(literal_elements("array_column"), simple_lower).alias("parts")
    spread = corpus.select("id", "array_column").where("array_column is not null").repartition("id")
    rendered = spread.select(F.monotonically_increasing_id().alias("id"), parts)
    write_table(search.with_alike(rendered, "parts"), f"{path}/arrays")
    arrays = corpus.sparkSession.read.parquet(f"{path}/arrays")
    texts = arrays.select(F.concat(F.lit("{"), F.array_join("parts", ","), F.lit("}")).alias("text"))
    elements = arrays.select(F.explode(F.array_distinct("parts")).alias("element")).groupBy("element").agg(F.count("*").alias("rows"))
    run_concurrently([lambda: write_table(elements, f"{path}/elements"), lambda: write_table(search.gram_counts(texts, "text"), f"{path}/grams")])
    return path


def search_array_index(spark: SparkSession, needles: DataFrame, path: str) -> DataFrame:
    """(needle, arrays): how many arrays of a stored index contain each needle, ignoring case."""
    arrays, elements, grams = (spark.read.parquet(f"{path}/{name}") for name in ("arrays", "elements", "grams"))
    lowered = needles.select(simple_lower(needles.columns[0]).alias("needle"))
    return search.substring_counts(lowered, "needle", arrays, elements, grams).withColumnRenamed("rows", "arrays")


def search_dictionary_words(spark: SparkSession, tables_dir: str, index_dir: str | None = None) -> DataFrame:
    """Index the word arrays, then count the arrays that contain each word of the dictionary."""
    index = write_array_index(read_table(spark, tables_dir, "testgin"), index_dir or work_dir(spark, "testgin_index"))
    return search_array_index(spark, load_dictionary(read_table(spark, tables_dir, "word_list")).select("word"), index)


def regex_search_job(spark: SparkSession, tables_dir: str, pattern: str = "response") -> DataFrame:
    """Word arrays whose literal rendering matches a regular expression."""
    corpus = read_table(spark, tables_dir, "testgin")
    return search.regex_search(corpus, render_literal("array_column"), pattern).select("id")


def whole_word_regex_search_job(spark: SparkSession, tables_dir: str, word: str = r"ll\p{L}+") -> DataFrame:
    """Word arrays whose literal rendering holds a whole word that matches the pattern; by default,
    one that starts with ``ll``. As in SQL databases, words are made of letters, digits and underscores of any script."""
    pattern = rf"(?<![\p{{L}}\p{{Nd}}_])(?:{word})(?![\p{{L}}\p{{Nd}}_])"
    return regex_search_job(spark, tables_dir, pattern)


def fuzzy_search_any_job(spark: SparkSession, tables_dir: str, term: str = "response",
                         threshold: float = 0.3) -> DataFrame:
    """Word arrays holding an element trigram-similar to the term, with the best similarity."""
    corpus = read_table(spark, tables_dir, "testgin")
    return search.fuzzy_search_any(corpus, "id", "array_column", term, threshold)


def fuzzy_regex_search_job(spark: SparkSession, tables_dir: str, term: str = "response",
                           pattern: str = "response", threshold: float = 0.3) -> DataFrame:
    """Word arrays matching the pattern and holding an element similar to the term."""
    corpus = read_table(spark, tables_dir, "testgin")
    return search.fuzzy_regex_search(corpus, "id", "array_column", render_literal("array_column"), term,
                                     pattern, threshold)


def phrase_substring_search(spark: SparkSession, tables_dir: str, needle: str = "test") -> DataFrame:
    """Phrases containing the needle, ignoring case."""
    phrases = read_table(spark, tables_dir, "randomtable")
    return search.substring_search(phrases, "id", "description", needle).select("id")


def lexeme_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each phrase's English lexemes with the token positions where they occur."""
    return lexemes.lexeme_vectors(read_table(spark, tables_dir, "randomtable"), "id", "description")


def parser_lexeme_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexeme vectors of the phrases with the full-text parser's tokens: hyphenated compounds
    and their parts, numbers with dots, and digit-bearing tokens kept unstemmed."""
    return lexemes.parser_lexeme_vectors(read_table(spark, tables_dir, "randomtable"), "id", "description")


def lexeme_postings_job(spark: SparkSession, tables_dir: str, terms=None, out_dir: str | None = None) -> DataFrame:
    """Write the lexeme postings of the phrases, clustered by lexeme, and read them back."""
    out = out_dir or work_dir(spark, "randomtable_lexemes")
    postings = lexemes.lexeme_postings(read_table(spark, tables_dir, "randomtable"), "id", "description", terms)
    write_postings(postings, "lexeme", out)
    return spark.read.parquet(out)


def lexeme_search_job(spark: SparkSession, tables_dir: str, terms=None, postings_dir: str | None = None) -> DataFrame:
    """Phrases holding every lexeme of the terms, read from stored lexeme postings if a folder of
    them is given. Default terms are the first phrase's first two words that aren't stop words."""
    phrases = read_table(spark, tables_dir, "randomtable")
    if terms is None:
        first = phrases.where(F.col("description").isNotNull()).orderBy("id").select("description").limit(1).collect()
        terms = lexemes.python_lexemes([r[0] for r in first], use_stem=False)[:2]
    if postings_dir:
        return lexemes.search_postings(spark.read.parquet(postings_dir), terms)
    return lexemes.lexeme_search(phrases, "id", "description", terms)


def generate_word_arrays_job(spark: SparkSession, tables_dir: str, n: int = 100_000, count: int = 4,
                             seed: int = V.DEFAULT_SEED, out_dir: str | None = None) -> DataFrame:
    """Generate word arrays from the word file; write them and their trigram postings."""
    base = out_dir or work_dir(spark, "word_arrays")
    dictionary = load_dictionary(read_table(spark, tables_dir, "word_list"))
    write_table(generate_word_arrays(spark, dictionary, n, count, seed), f"{base}/testgin")
    arrays = spark.read.parquet(f"{base}/testgin")
    write_postings(array_postings(arrays), "trigram", f"{base}/testgin_postings")
    return arrays


def generate_phrases_job(spark: SparkSession, tables_dir: str, n: int = 10_000, lo: int = 1, hi: int = 6,
                         seed: int = V.DEFAULT_SEED, out_dir: str | None = None) -> DataFrame:
    """Generate phrases from the word file; write them and their lexeme postings."""
    base = out_dir or work_dir(spark, "phrases")
    dictionary = load_dictionary(read_table(spark, tables_dir, "word_list"))
    write_table(generate_phrases(spark, dictionary, n, lo, hi, seed), f"{base}/randomtable")
    phrases = spark.read.parquet(f"{base}/randomtable")
    write_postings(lexemes.lexeme_postings(phrases, "id", "description"), "lexeme", f"{base}/randomtable_lexemes")
    return phrases

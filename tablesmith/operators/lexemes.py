"""English lexemes of a text corpus: tokens, stop words, stems, positions.

Tokens are maximal runs of Unicode letters or digits, numbered from 1 in
order (stop words keep their numbers). Stemming is the only Python step: a
pandas UDF over Arrow batches that stems each distinct token of a batch once.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesmith.functions.english import STOP_WORDS, stem
from tablesmith.functions.text import WORD_PATTERN


@lru_cache(maxsize=500_000)
def _stem_cached(word: str) -> str:
    return stem(word)


@F.pandas_udf(T.StringType())
def stem_tokens(tokens: pd.Series) -> pd.Series:
    """Porter2 stem of each lower-case token (each distinct token of a batch once)."""
    uniques = tokens.dropna().unique()
    mapping = {w: _stem_cached(w) for w in uniques}
    return tokens.map(mapping)


def python_lexemes(words: Iterable[str], stop_words: Sequence[str] = STOP_WORDS, use_stem: bool = True) -> list[str]:
    """Lexemes of literal query terms, normalised the same way as the corpus."""
    import regex

    stops = set(stop_words)
    out: list[str] = []
    for term in words:
        for tok in (t.lower() for t in regex.findall(WORD_PATTERN, term)):
            if tok in stops:
                continue
            lex = stem(tok) if use_stem else tok
            if lex not in out:
                out.append(lex)
    return out


def tokens(df: DataFrame, id_col: str, text: Column | str) -> DataFrame:
    """(id, pos, token): tokens with 1-based positions, each lower-cased after it is found."""
    t = text if isinstance(text, Column) else F.col(text)
    found = F.transform(F.regexp_extract_all(t, F.lit(WORD_PATTERN), 0), lambda w: F.lower(w))
    return df.select(F.col(id_col), F.posexplode(found).alias("pos", "token")).withColumn(
        "pos", (F.col("pos") + 1).cast("int"))


def lexeme_tokens(df: DataFrame, id_col: str, text: Column | str, stop_words: Sequence[str] = STOP_WORDS,
                  use_stem: bool = True) -> DataFrame:
    """(id, pos, lexeme) for every non-stop token."""
    toks = tokens(df, id_col, text)
    if stop_words:
        toks = toks.where(~F.col("token").isin(*stop_words))
    lexeme = stem_tokens(F.col("token")) if use_stem else F.col("token")
    return toks.select(id_col, "pos", lexeme.alias("lexeme"))


def lexeme_vectors(df: DataFrame, id_col: str, text: Column | str, stop_words: Sequence[str] = STOP_WORDS,
                   use_stem: bool = True) -> DataFrame:
    """(id, lexeme, positions): each lexeme of a text with its ascending token numbers."""
    lex = lexeme_tokens(df, id_col, text, stop_words, use_stem)
    return lex.groupBy(id_col, "lexeme").agg(F.array_sort(F.collect_list("pos")).alias("positions"))


def lexeme_postings(df: DataFrame, id_col: str, text: Column | str, terms: Sequence[str] | None = None,
                    stop_words: Sequence[str] = STOP_WORDS, use_stem: bool = True) -> DataFrame:
    """(lexeme, id) pairs, optionally limited to the lexemes of ``terms``."""
    lex = lexeme_tokens(df, id_col, text, stop_words, use_stem)
    if terms is not None:
        wanted = python_lexemes(terms, stop_words, use_stem)
        if not wanted:
            return lex.select("lexeme", F.col(id_col).alias("id")).limit(0)
        lex = lex.where(F.col("lexeme").isin(*wanted))
    return lex.select("lexeme", F.col(id_col).alias("id")).distinct()


def lexeme_search(df: DataFrame, id_col: str, text: Column | str, terms: Sequence[str],
                  stop_words: Sequence[str] = STOP_WORDS, use_stem: bool = True) -> DataFrame:
    """Ids of texts holding every lexeme of ``terms`` (stop-word terms are ignored)."""
    postings = lexeme_tokens(df, id_col, text, stop_words, use_stem).select("lexeme", F.col(id_col).alias("id"))
    return search_postings(postings, terms, stop_words, use_stem)


def search_postings(postings: DataFrame, terms: Sequence[str], stop_words: Sequence[str] = STOP_WORDS,
                    use_stem: bool = True) -> DataFrame:
    """The same answer from (lexeme, id) postings: stored ones skip all files without the terms."""
    wanted = python_lexemes(terms, stop_words, use_stem)
    if not wanted:
        return postings.select("id").limit(0)
    return (postings.where(F.col("lexeme").isin(*wanted))
                    .groupBy("id").agg(F.count_distinct("lexeme").alias("_ts_n"))
                    .where(F.col("_ts_n") == F.lit(len(wanted))).select("id"))


# Tokens of the full-text parser: compounds whose parts start with a letter, signed numbers (also right after
# another token, so 3-4 is 3 and -4), then numbers with dots or exponents (decimals, versions, scientific), then
# plain runs of letters or digits.
PARSER_TOKEN = (r"\p{L}[\p{L}\p{Nd}]*(?:-\p{L}[\p{L}\p{Nd}]*)+"
                r"|[+-]\p{Nd}+(?:\.\p{Nd}+)?(?:[eE][+-]?\p{Nd}+)?(?!\.?[\p{L}\p{Nd}])"
                r"|\p{Nd}+(?:\.\p{Nd}+)*[eE][+-]?\p{Nd}+"
                r"|\p{Nd}+(?:\.\p{Nd}+)+"
                r"|[\p{L}\p{Nd}]+")


def parser_tokens(df: DataFrame, id_col: str, text: Column | str) -> DataFrame:
    """(id, pos, token, plain): tokens as the English full-text configuration numbers them.

    A hyphenated compound takes one position and each of its parts the next
    ones. ``plain`` marks tokens that hold a digit: they are kept as they are,
    while letter-only words and parts go through stop words and stemming.
    """
    t = text if isinstance(text, Column) else F.col(text)
    found = df.select(F.col(id_col), F.transform(F.regexp_extract_all(t, F.lit(PARSER_TOKEN), 0),
                                                 lambda w: F.lower(w)).alias("_ts_t"))
    expanded = found.select(id_col, F.flatten(F.transform(
        "_ts_t", lambda w: F.when(w.rlike(r"^\p{L}[\p{L}\p{Nd}]*-"), F.concat(F.array(w), F.split(w, "-"))).otherwise(F.array(w))
    )).alias("_ts_t"))
    return (expanded.select(id_col, F.posexplode("_ts_t").alias("pos", "token"))
                    .select(id_col, (F.col("pos") + 1).cast("int").alias("pos"), "token",
                            F.col("token").rlike(r"\p{Nd}").alias("plain")))


def parser_lexeme_vectors(df: DataFrame, id_col: str, text: Column | str,
                          stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """(id, lexeme, positions) with the full-text parser's tokens and dictionary choice."""
    toks = parser_tokens(df, id_col, text)
    kept = toks.where(F.col("plain") | ~F.col("token").isin(*stop_words))
    lexeme = F.when(F.col("plain"), F.col("token")).otherwise(stem_tokens(F.col("token")))
    return (kept.select(id_col, "pos", lexeme.alias("lexeme"))
                .groupBy(id_col, "lexeme").agg(F.array_sort(F.collect_list("pos")).alias("positions")))

"""Text expressions for searching word arrays and phrases.

Everything here is built from Spark's own string, regex and higher-order array
functions, so it runs inside generated code with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that force an array element into double quotes in the literal form:
# white space (blank, tab, newline, carriage return, vertical tab, form feed),
# comma, braces, double quote and backslash.
_QUOTE_TRIGGER = r'[ \t\n\r\x0B\f,{}"\\]'
WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def _c(col) -> Column:
    return col if isinstance(col, Column) else F.col(col)


# Letters whose full lower-case form depends on context or takes two characters, and their simple form.
_SIMPLE_LOWER = {"İ": "i", "Σ": "σ"}


def simple_lower(text) -> Column:
    """Lower case one character at a time, so every character stays one character."""
    return F.lower(F.translate(_c(text), "".join(_SIMPLE_LOWER), "".join(_SIMPLE_LOWER.values())))


def python_simple_lower(text: str) -> str:
    """The same mapping for a literal text."""
    return text.translate(str.maketrans(_SIMPLE_LOWER)).lower()


def render_joined(arr) -> Column:
    """Non-null elements joined by one blank; '' for an empty array, NULL for NULL."""
    return F.array_join(_c(arr), " ")


def _literal_element(x: Column) -> Column:
    needs_quotes = (x == F.lit("")) | x.rlike("^(?i:null)$") | x.rlike(_QUOTE_TRIGGER)
    escaped = F.regexp_replace(x, r'(["\\])', r"\\$1")
    return (F.when(x.isNull(), F.lit("NULL"))
             .when(needs_quotes, F.concat(F.lit('"'), escaped, F.lit('"')))
             .otherwise(x))


def literal_elements(arr) -> Column:
    """Each element as it stands in the array literal: quoted where needed, NULL as a word."""
    return F.transform(_c(arr), _literal_element)


def render_literal(arr) -> Column:
    """The array literal ``{a,"b c","",NULL}``; '{}' for an empty array, NULL for NULL."""
    a = _c(arr)
    body = F.array_join(literal_elements(a), ",")
    return F.when(a.isNotNull(), F.concat(F.lit("{"), body, F.lit("}")))


def windows(text, size: int | Column = 3) -> Column:
    """Distinct ``size``-character substrings of a text (code points); empty if shorter.

    Pass a plain column reference: the text is read once per window, so an
    expensive expression should be computed in an earlier projection.
    """
    t = _c(text)
    n = F.length(t) - F.lit(size) + 1
    grams = F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: F.substring(t, i, size))
    return F.when(n >= 1, F.array_distinct(grams)).otherwise(F.array().cast("array<string>"))


def word_trigrams(text) -> Column:
    """Trigram set for similarity: lower-case, split into words of letters or digits,
    pad each word with two blanks in front and one behind, take 3-character windows."""
    words = F.regexp_extract_all(F.lower(_c(text)), F.lit(WORD_PATTERN), 0)
    grams = F.transform(
        words,
        lambda w: F.transform(F.sequence(F.lit(1), F.length(w) + F.lit(1)),
                              lambda i: F.substring(F.concat(F.lit("  "), w, F.lit(" ")), i, 3)))
    return F.array_distinct(F.flatten(grams))


def python_word_trigrams(text: str) -> list[str]:
    """The same trigram set for one literal search term, computed on the driver."""
    import regex

    grams: list[str] = []
    for w in regex.findall(r"[\p{L}\p{Nd}]+", text.lower()):
        padded = f"  {w} "
        for i in range(len(padded) - 2):
            g = padded[i:i + 3]
            if g not in grams:
                grams.append(g)
    return grams


def python_windows(text: str, size: int = 3) -> list[str]:
    """Distinct ``size``-character substrings of a literal text."""
    out: list[str] = []
    for i in range(len(text) - size + 1):
        g = text[i:i + size]
        if g not in out:
            out.append(g)
    return out


def best_similarity(arr, term: str, threshold_num: int = 3, threshold_den: int = 10) -> Column:
    """Largest trigram similarity of a matching element to ``term``, NULL if none matches.

    An element matches when ``den * |A and B| >= num * |A or B|`` (exact integer
    comparison; 3/10 by default) and the union is non-empty. Each element's
    trigram set is built once: the nested ``transform`` steps only refer to
    lambda variables, never re-evaluate an outer expression per element.
    """
    term_grams = python_word_trigrams(term)
    term_arr = F.array(*[F.lit(g) for g in term_grams]) if term_grams else F.array().cast("array<string>")
    n_term = F.lit(len(term_grams))
    grams = F.transform(_c(arr), lambda x: F.when(x.isNotNull(), word_trigrams(x)))
    stats = F.transform(grams, lambda g: F.when(
        g.isNotNull(),
        F.struct(F.size(F.array_intersect(g, term_arr)).alias("i"), F.size(g).alias("n"))))

    def score(s: Column) -> Column:
        inter = s.getField("i")
        union = s.getField("n") + n_term - inter
        ok = s.isNotNull() & (union > 0) & (F.lit(threshold_den) * inter >= F.lit(threshold_num) * union)
        return F.when(ok, inter.cast("double") / union.cast("double"))

    return F.array_max(F.transform(stats, score))

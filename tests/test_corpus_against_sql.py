"""Dictionary, rendering and search jobs against their reference SQL."""

import pytest

from tablesmith.plans import corpus, reference_sql
from tests.oracle import assert_same

CASES = [
    (corpus.load_dictionary_job, "numbered_dictionary"),
    (corpus.attach_scalar, "dictionary_size_per_array"),
    (corpus.render_array_text, "rendered_arrays"),
    (corpus.build_trigram_postings, "array_literal_trigrams"),
    (corpus.substring_search_job, "arrays_containing_test"),
    (corpus.regex_search_job, "arrays_matching_response"),
    (corpus.fuzzy_search_any_job, "arrays_similar_to_response"),
    (corpus.fuzzy_regex_search_job, "arrays_matching_and_similar"),
    (corpus.phrase_substring_search, "phrases_containing_test"),
]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_unstemmed_lexemes_match_sql(spark, request, folder):
    from tablesmith.operators.lexemes import lexeme_vectors
    from tablesmith.sources.tables import read_table
    tables_dir = request.getfixturevalue(folder)
    phrases = read_table(spark, tables_dir, "randomtable")
    got = lexeme_vectors(phrases, "id", "description", use_stem=False)
    assert_same(got, tables_dir, reference_sql("unstemmed_phrase_lexemes"))

"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files tablesmith.zip tablesmith/run.py check_foreign_keys s3://bucket/raw s3://bucket/fk
    python -m tablesmith.run --list

Each job reads the tables of TABLES_DIR (one ``<table>.parquet`` per table);
jobs that publish tables of their own write them under ``spark.checkpoint.dir``
unless called from Python with an output folder.
"""

from __future__ import annotations

import argparse

from tablesmith.plans import checks, columns, corpus, dossier, grid, masking, offences, publication
from tablesmith.session import build_session
from tablesmith.streaming import phrases

JOBS = {
    # validation and cleaning
    "check_person_constraints": checks.check_person_constraints,
    "validate_cuil": checks.validate_cuil,
    "impute_sex": checks.impute_sex_job,
    "encode_severity": checks.encode_severity,
    "encode_document_type": checks.encode_document_type,
    "check_unique_keys": checks.check_unique_keys,
    "check_foreign_keys": checks.check_foreign_keys,
    "conform_plates": checks.conform_plates,
    "check_document_key": checks.check_document_key,
    "document_key_fields": checks.document_key_fields_job,
    "duplicate_model_groups": checks.duplicate_model_groups,
    "tag_duplicate_models": checks.tag_duplicate_models,
    "dedupe_offences": checks.dedupe_offences,
    "load_registry": checks.load_registry_job,
    "profile_registry": checks.profile_registry,
    # the whole registry
    "publish_coherent_registry": publication.publish_coherent_registry,
    "export_registry_lines": publication.export_registry_lines,
    "mask_registry": masking.mask_registry,
    "person_dossier": dossier.person_dossier,
    # owners, plates and offences
    "match_misread_plates": offences.match_misread_plates,
    "plates_by_owner": offences.plates_by_owner_job,
    "owner_plate_text": offences.owner_plate_text_job,
    "offences_of_listed_owners": offences.offences_of_listed_owners_job,
    "owner_offence_summary": offences.owner_offence_summary_job,
    "top_plates_by_offences": offences.top_plates_by_offences,
    "offences_by_maker_severity": offences.offences_by_maker_severity_job,
    "late_offences": offences.late_offences_job,
    "offences_per_day": offences.offences_per_day_job,
    "offences_after_listing": offences.offences_after_listing_job,
    "offence_gaps_by_plate": offences.offence_gaps_by_plate,
    "plate_offence_history": offences.plate_offence_history,
    "offences_by_owner_age": offences.offences_by_owner_age_job,
    "assign_serial": offences.assign_serial_job,
    "sample_offences": offences.sample_offences,
    "sample_plate_owners": offences.sample_plate_owners,
    "lookup_person_by_document": offences.lookup_person_by_document,
    "write_persona_partitioned": offences.write_persona_partitioned,
    "lookup_person_by_dni": offences.lookup_person_by_dni,
    "add_people_to_buckets": offences.add_people_to_buckets,
    # corpora and search
    "load_dictionary": corpus.load_dictionary_job,
    "attach_scalar": corpus.attach_scalar,
    "render_array_text": corpus.render_array_text,
    "build_trigram_postings": corpus.build_trigram_postings,
    "search_dictionary_words": corpus.search_dictionary_words,
    "index_phrases_stream": phrases.index_phrases_stream,
    "substring_search": corpus.substring_search_job,
    "regex_search": corpus.regex_search_job,
    "whole_word_regex_search": corpus.whole_word_regex_search_job,
    "fuzzy_search_any": corpus.fuzzy_search_any_job,
    "fuzzy_regex_search": corpus.fuzzy_regex_search_job,
    "phrase_substring_search": corpus.phrase_substring_search,
    "lexeme_vectors": corpus.lexeme_vectors_job,
    "parser_lexeme_vectors": corpus.parser_lexeme_vectors_job,
    "lexeme_postings": corpus.lexeme_postings_job,
    "lexeme_search": corpus.lexeme_search_job,
    "generate_word_arrays": corpus.generate_word_arrays_job,
    "generate_phrases": corpus.generate_phrases_job,
    # generators and series
    "random_choice_column": columns.random_choice_column,
    "random_int_column": columns.random_int_column,
    "random_decimal_column": columns.random_decimal_column,
    "random_past_date_column": columns.random_past_date_column,
    "unique_code_column": columns.unique_code_column,
    "random_key_in_range": columns.random_key_in_range,
    "random_enum_column": columns.random_enum_column,
    "random_foreign_key": columns.random_foreign_key,
    "generate_people": columns.generate_people,
    "generate_car_models": columns.generate_car_models,
    "generate_plates": columns.generate_plates,
    "generate_offences": columns.generate_offences,
    "generate_credit_listings": columns.generate_credit_listings,
    "generate_registry": columns.generate_registry,
    "integer_series": grid.integer_series_job,
    "timestamp_series": grid.timestamp_series_job,
    "cross_grid": grid.cross_grid_job,
    "generate_time_grid": grid.generate_time_grid,
    "grid_label_history": grid.grid_label_history,
    "append_time_grid_batch": grid.append_time_grid_batch,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tablesmith.run", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder with one <table>.parquet per table")
    parser.add_argument("output", nargs="?", help="folder for the result (Parquet, replaced)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in JOBS.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return
    if not (args.job and args.tables_dir and args.output):
        parser.error("job, tables_dir and output are required")
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(app_name=f"tablesmith-{args.job}")
    JOBS[args.job](spark, args.tables_dir).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()

"""Registry checks and offence queries against their reference SQL, on two table folders."""

import pytest

from tablesmith.plans import checks, offences, reference_sql
from tests.oracle import assert_same

CASES = [
    (checks.check_person_constraints, "person_rule_violations"),
    (checks.validate_cuil, "cuil_validity"),
    (checks.impute_sex_job, "sex_imputed"),
    (checks.encode_severity, "severity_label_counts"),
    (checks.encode_document_type, "document_type_counts"),
    (checks.check_unique_keys, "repeated_key_values"),
    (checks.check_foreign_keys, "orphans_by_reference"),
    (checks.conform_plates, "plates_fixed_width"),
    (checks.check_document_key, "document_key_violations"),
    (checks.document_key_fields_job, "document_key_fields"),
    (checks.duplicate_model_groups, "repeated_model_pairs"),
    (checks.tag_duplicate_models, "tagged_models"),
    (checks.dedupe_offences, "distinct_offences"),
    (checks.load_registry_job, "validated_load_counts"),
    (offences.plates_by_owner_job, "plates_per_owner"),
    (offences.owner_plate_text_job, "owner_plate_lists"),
    (offences.offences_of_listed_owners_job, "offences_of_listed_owners"),
    (offences.owner_offence_summary_job, "owner_offence_totals"),
    (offences.top_plates_by_offences, "top_plates_by_offences"),
    (offences.offences_by_maker_severity_job, "offences_per_maker_severity"),
    (offences.late_offences_job, "late_loaded_offences"),
    (offences.offences_per_day_job, "offences_per_day"),
    (offences.offences_after_listing_job, "offences_after_listing"),
    (offences.offence_gaps_by_plate, "offence_gaps"),
    (offences.offences_by_owner_age_job, "offences_by_owner_age"),
    (offences.sample_plate_owners, "sampled_plate_owners"),
    (offences.lookup_person_by_document, "people_holding_document"),
    (offences.write_persona_partitioned, "people_with_bucket"),
    (offences.lookup_person_by_dni, "person_with_largest_id"),
    (offences.add_people_to_buckets, "people_with_load"),
    (offences.plate_offence_history, "plate_offence_history"),
]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql_name", CASES, ids=[c[1] for c in CASES])
def test_job_matches_sql(spark, request, folder, job, sql_name):
    tables_dir = request.getfixturevalue(folder)
    n = assert_same(job(spark, tables_dir), tables_dir, reference_sql(sql_name))
    assert n >= 0


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_profile_counts_nulls_exactly_and_distincts_closely(spark, request, folder):
    from tests.oracle import duck_rows
    tables_dir = request.getfixturevalue(folder)
    got = {(r.table_name, r.column_name): r for r in checks.profile_registry(spark, tables_dir).collect()}
    for table, column in [("persona", "dni"), ("persona", "nombre"), ("infraccion", "patente"),
                          ("infraccion", "gravedad"), ("patentes", "region"), ("documento", "documento.tipo")]:
        _, rows = duck_rows(tables_dir, f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) "
                                        f"FROM {table}")
        total, nulls, distinct = rows[0]
        r = got[(table, column)]
        assert (r.row_count, r.null_count) == (total, nulls)
        assert abs(r.approx_distinct - distinct) <= max(2, 0.06 * distinct)

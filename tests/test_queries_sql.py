"""Each query that has a DuckDB statement of its result is compared with it on the small tables and on
the odd tables (nulls, repeated rows and keys)."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from cohortkit.plans import adhoc_jobs, coding_jobs, export_jobs, genotype_jobs, load_jobs, phenotype_jobs, review_jobs

TABLES = [
    "basket_core", "basket_health", "field_dictionary", "coding_entries", "sample_qc", "kinship_pairs",
    "consent_withdrawals", "genotype_samples", "variant_calls",
]

CASES = [
    (adhoc_jobs.adhoc_query, adhoc_jobs.ADHOC_QUERY_SQL),
    (adhoc_jobs.select_alias, adhoc_jobs.SELECT_ALIAS_SQL),
    (adhoc_jobs.select_expression, adhoc_jobs.SELECT_EXPRESSION_SQL),
    (adhoc_jobs.filter_conjunction, adhoc_jobs.FILTER_CONJUNCTION_SQL),
    (adhoc_jobs.filter_null, adhoc_jobs.FILTER_NULL_SQL),
    (adhoc_jobs.filter_in_list, adhoc_jobs.FILTER_IN_LIST_SQL),
    (adhoc_jobs.filter_between, adhoc_jobs.FILTER_BETWEEN_SQL),
    (adhoc_jobs.filter_like, adhoc_jobs.FILTER_LIKE_SQL),
    (adhoc_jobs.filter_date, adhoc_jobs.FILTER_DATE_SQL),
    (adhoc_jobs.nullifneg_values, adhoc_jobs.NULLIFNEG_VALUES_SQL),
    (adhoc_jobs.latest_valid_value, adhoc_jobs.LATEST_VALID_VALUE_SQL),
    (adhoc_jobs.string_concat, adhoc_jobs.STRING_CONCAT_SQL),
    (adhoc_jobs.string_lower, adhoc_jobs.STRING_LOWER_SQL),
    (adhoc_jobs.case_when_flag, adhoc_jobs.CASE_WHEN_FLAG_SQL),
    (adhoc_jobs.cast_values, adhoc_jobs.CAST_VALUES_SQL),
    (adhoc_jobs.null_coalesce, adhoc_jobs.NULL_COALESCE_SQL),
    (adhoc_jobs.math_power, adhoc_jobs.MATH_POWER_SQL),
    (adhoc_jobs.array_unnest, adhoc_jobs.ARRAY_UNNEST_SQL),
    (adhoc_jobs.exclude_withdrawn, adhoc_jobs.EXCLUDE_WITHDRAWN_SQL),
    (phenotype_jobs.case_control, phenotype_jobs.CASE_CONTROL_SQL),
    (phenotype_jobs.case_control_filtered, phenotype_jobs.CASE_CONTROL_FILTERED_SQL),
    (phenotype_jobs.matched_controls, phenotype_jobs.MATCHED_CONTROLS_SQL),
    (phenotype_jobs.categorical_phenotype, phenotype_jobs.CATEGORICAL_PHENOTYPE_SQL),
    (phenotype_jobs.derived_phenotype, phenotype_jobs.DERIVED_PHENOTYPE_SQL),
    (phenotype_jobs.union_event_sources, phenotype_jobs.UNION_EVENT_SOURCES_SQL),
    (coding_jobs.node_closure, coding_jobs.NODE_CLOSURE_SQL),
    (coding_jobs.join_pair_members, coding_jobs.JOIN_PAIR_MEMBERS_SQL),
    (coding_jobs.prune_related, coding_jobs.PRUNE_RELATED_SQL),
    (coding_jobs.coding_descendants, coding_jobs.CODING_DESCENDANTS_SQL),
    (coding_jobs.join_field_codings, coding_jobs.JOIN_FIELD_CODINGS_SQL),
    (adhoc_jobs.select_regex, adhoc_jobs.SELECT_REGEX_SQL),
    (adhoc_jobs.array_avg_values, adhoc_jobs.ARRAY_AVG_VALUES_SQL),
    (adhoc_jobs.array_membership, adhoc_jobs.ARRAY_MEMBERSHIP_SQL),
    (adhoc_jobs.has_event_or, phenotype_jobs.HAS_EVENT_OR_SQL),
    (adhoc_jobs.lacks_event, phenotype_jobs.LACKS_EVENT_SQL),
    (phenotype_jobs.case_control_many, phenotype_jobs.CASE_CONTROL_MANY_SQL),
    (phenotype_jobs.hierarchy_phenotype, phenotype_jobs.HIERARCHY_PHENOTYPE_SQL),
    (phenotype_jobs.qc_cohort, phenotype_jobs.QC_COHORT_SQL),
    (load_jobs.parse_dictionary, load_jobs.PARSE_DICTIONARY_SQL),
    (load_jobs.all_participants, load_jobs.ALL_PARTICIPANTS_SQL),
    (load_jobs.merge_repeated_columns, load_jobs.MERGE_REPEATED_COLUMNS_SQL),
    (load_jobs.check_unique_keys, load_jobs.CHECK_UNIQUE_KEYS_SQL),
    (load_jobs.load_codings, load_jobs.LOAD_CODINGS_SQL),
    (load_jobs.load_kinship_pairs, load_jobs.LOAD_KINSHIP_PAIRS_SQL),
    (load_jobs.load_withdrawals, load_jobs.LOAD_WITHDRAWALS_SQL),
    (load_jobs.late_withdrawals, load_jobs.LATE_WITHDRAWALS_SQL),
    (load_jobs.load_sample_order, load_jobs.LOAD_SAMPLE_ORDER_SQL),
    (genotype_jobs.load_genotype_index, genotype_jobs.LOAD_GENOTYPE_INDEX_SQL),
    (genotype_jobs.genotype_probabilities, genotype_jobs.GENOTYPE_PROBABILITIES_SQL),
    (genotype_jobs.variant_allele_stats, genotype_jobs.VARIANT_ALLELE_STATS_SQL),
    (genotype_jobs.sample_call_rate, genotype_jobs.SAMPLE_CALL_RATE_SQL),
    (genotype_jobs.variants_in_range, genotype_jobs.VARIANTS_IN_RANGE_SQL),
    (genotype_jobs.variants_open_range, genotype_jobs.VARIANTS_OPEN_RANGE_SQL),
    (genotype_jobs.cohort_dosages, genotype_jobs.COHORT_DOSAGES_SQL),
    (load_jobs.load_extracts, load_jobs.LOAD_EXTRACTS_SQL),
    (load_jobs.field_catalog, load_jobs.FIELD_CATALOG_SQL),
    (load_jobs.list_fields, load_jobs.LIST_FIELDS_SQL),
    (load_jobs.register_side_fields, load_jobs.REGISTER_SIDE_FIELDS_SQL),
    (review_jobs.group_field_columns, review_jobs.GROUP_FIELD_COLUMNS_SQL),
    (review_jobs.field_missingness, review_jobs.FIELD_MISSINGNESS_SQL),
    (coding_jobs.node_prevalence, coding_jobs.NODE_PREVALENCE_SQL),
    (export_jobs.align_to_samples, export_jobs.ALIGN_TO_SAMPLES_SQL),
    (export_jobs.export_json, export_jobs.EXPORT_JSON_SQL),
    (load_jobs.extract_events, load_jobs.EXTRACT_EVENTS_SQL),
    (load_jobs.load_sample_qc, load_jobs.LOAD_SAMPLE_QC_SQL),
    (phenotype_jobs.phenotype_table, phenotype_jobs.PHENOTYPE_TABLE_SQL),
]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def canon(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, folder, duck, query, sql):
    got = [tuple(r) for r in query(spark, folder).collect()]
    assert canon(got) == canon(duck.sql(sql).fetchall())

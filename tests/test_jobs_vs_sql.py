"""Every job against the SQL statement of its result, on the small and the odd tables.

The odd tables repeat rows and keys and hold NULLs in every nullable column.
Row-level jobs (one output row per link) are checked on the small tables only,
to keep the suite quick; aggregates are checked on both.
"""

from __future__ import annotations

import pytest

from cohortlake.plans import arrivals, employment, pipeline, published, quality, statistics, variants
from support import assert_same_rows, data_dir

ROW_LEVEL = [
    (published.parse_amounts, employment.PARSE_AMOUNTS_SQL),
    (published.lookup_occupation, employment.LOOKUP_OCCUPATION_SQL),
    (published.decode_disability, employment.DECODE_DISABILITY_SQL),
    (published.decode_education, employment.DECODE_EDUCATION_SQL),
    (published.enrich_links, employment.ENRICH_LINKS_SQL),
    (variants.cohort_members, variants.COHORT_MEMBERS_SQL),
    (quality.dedupe_links, quality.DEDUPE_LINKS_SQL),
    (quality.decode_links_unique, quality.DECODE_LINKS_UNIQUE_SQL),
    (quality.quarantine_links, quality.QUARANTINE_LINKS_SQL),
]

AGGREGATES = [
    (published.cohort_kpis, published.COHORT_KPIS_SQL),
    (published.state_summary, published.STATE_SUMMARY_SQL),
    (published.top_cells, published.TOP_CELLS_SQL),
    (published.national_headline, published.NATIONAL_HEADLINE_SQL),
    (published.headline_text, published.HEADLINE_TEXT_SQL),
    (pipeline.publish_refresh, pipeline.PUBLISH_REFRESH_SQL),
    (variants.cohort_kpis_keep_empty, variants.COHORT_KPIS_KEEP_EMPTY_SQL),
    (variants.cohort_kpis_all_years, variants.COHORT_KPIS_ALL_YEARS_SQL),
    (variants.cohort_kpis_other_code, variants.COHORT_KPIS_OTHER_CODE_SQL),
    (variants.cohort_active_only, variants.COHORT_ACTIVE_ONLY_SQL),
    (variants.cohort_kpis_by_code, variants.COHORT_KPIS_BY_CODE_SQL),
    (variants.cohort_by_broad_area, variants.COHORT_BY_BROAD_AREA_SQL),
    (variants.cohort_by_contract_type, variants.COHORT_BY_CONTRACT_TYPE_SQL),
    (variants.cohort_by_sex, variants.COHORT_BY_SEX_SQL),
    (variants.cohort_by_age_band, variants.COHORT_BY_AGE_BAND_SQL),
    (variants.cohort_by_subsector, variants.COHORT_BY_SUBSECTOR_SQL),
    (variants.cohort_pay_band_mix, variants.COHORT_PAY_BAND_MIX_SQL),
    (variants.disability_mix_by_state, variants.DISABILITY_MIX_BY_STATE_SQL),
    (variants.pay_gap_by_cell, variants.PAY_GAP_BY_CELL_SQL),
    (variants.pay_gap_by_state, variants.PAY_GAP_BY_STATE_SQL),
    (variants.pay_sm_by_cell, variants.PAY_SM_BY_CELL_SQL),
    (variants.state_summary_full, variants.STATE_SUMMARY_FULL_SQL),
    (variants.state_summary_keep_empty, variants.STATE_SUMMARY_KEEP_EMPTY_SQL),
    (variants.weighted_national_headline, variants.WEIGHTED_NATIONAL_HEADLINE_SQL),
    (variants.cohort_grouping_sets, variants.COHORT_GROUPING_SETS_SQL),
    (variants.cohort_share_trend, variants.COHORT_SHARE_TREND_SQL),
    (variants.headline_by_year, variants.HEADLINE_BY_YEAR_SQL),
    (variants.top_occupations_regrouped, variants.TOP_OCCUPATIONS_REGROUPED_SQL),
    (variants.top_cells_per_state, variants.TOP_CELLS_PER_STATE_SQL),
    (variants.cell_rank_within_state, variants.CELL_RANK_WITHIN_STATE_SQL),
    (quality.redelivered_links, quality.REDELIVERED_LINKS_SQL),
    (quality.label_variants, quality.LABEL_VARIANTS_SQL),
    (quality.occupation_conflicts, quality.OCCUPATION_CONFLICTS_SQL),
    (quality.upsert_occupations, quality.UPSERT_OCCUPATIONS_SQL),
    (quality.latest_codebook, quality.LATEST_CODEBOOK_SQL),
    (quality.late_links, quality.LATE_LINKS_SQL),
    (quality.unmatched_codes, quality.UNMATCHED_CODES_SQL),
    (quality.dictionary_fanout, quality.DICTIONARY_FANOUT_SQL),
    (quality.enrichment_row_audit, quality.ENRICHMENT_ROW_AUDIT_SQL),
    (quality.amount_format_profile, quality.AMOUNT_FORMAT_PROFILE_SQL),
    (quality.amount_validation, quality.AMOUNT_VALIDATION_SQL),
    (quality.late_dictionary_relabel, quality.LATE_DICTIONARY_RELABEL_SQL),
    (statistics.exact_pay_quantiles, statistics.EXACT_PAY_QUANTILES_SQL),
    (statistics.distinct_occupations, statistics.DISTINCT_OCCUPATIONS_SQL),
    (arrivals.cohort_kpis_as_of, arrivals.COHORT_KPIS_AS_OF_SQL),
    (arrivals.kpi_restatement, arrivals.KPI_RESTATEMENT_SQL),
    (variants.state_summary_normalised, variants.STATE_SUMMARY_NORMALISED_SQL),
    (quality.state_code_variants, quality.STATE_CODE_VARIANTS_SQL),
    (variants.cohort_kpis_normalised, variants.COHORT_KPIS_NORMALISED_SQL),
]

ORDERED = [
    (published.state_ranking, published.STATE_RANKING_SQL),
    (published.top_cells_chart, published.TOP_CELLS_CHART_SQL),
]


def _id(pair):
    return pair[0].__name__


@pytest.mark.parametrize("job,sql", ROW_LEVEL + AGGREGATES, ids=[_id(p) for p in ROW_LEVEL + AGGREGATES])
def test_small_tables(spark, job, sql):
    root = data_dir("sf0.001")
    assert_same_rows(job(spark, root), root, sql)


@pytest.mark.parametrize("job,sql", AGGREGATES, ids=[_id(p) for p in AGGREGATES])
def test_odd_tables(spark, job, sql):
    root = data_dir("odd")
    assert_same_rows(job(spark, root), root, sql)


@pytest.mark.parametrize("job,sql", ORDERED, ids=[_id(p) for p in ORDERED])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_order(spark, job, sql, folder):
    root = data_dir(folder)
    assert_same_rows(job(spark, root), root, sql, ordered=True)


def test_strict_validation_fails_on_odd_tables(spark):
    with pytest.raises(ValueError, match="malformed pay texts"):
        quality.amount_validation(spark, data_dir("odd"), strict=True)

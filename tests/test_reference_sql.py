"""Each job against its reference SQL, run independently on DuckDB."""

import pytest

from skillpanel.plans import jobs, reference_sql
from tests.helpers import assert_matches_sql

# Jobs checked on the smallest delivery (quick) ...
SMALL = [
    "catalog_archives", "select_periods", "ingest_postings", "ingest_skills", "read_predicted_wages",
    "soc_hierarchy", "exclude_military", "postings_with_employer", "postings_with_county",
    "naics_hierarchy", "exclude_naics_sectors", "classify_occupation", "posting_skill_breadth",
    "posting_skill_fact", "skill_cluster_conflicts", "posting_skill_lists", "unmatched_postings_and_skills",
    "employer_names_normalized", "skills_with_taxonomy", "taxonomy_coverage",
    "skill_counts", "cluster_counts", "family_counts", "skill_weights", "cluster_weights", "family_weights",
    "cell_summary", "year_summary", "skill_demand", "top_skills_per_cell", "ordered_skill_counts",
    "normalized_employer_skill_counts", "skill_share_by_occupation", "skill_growth_yoy", "cluster_growth_yoy", "occupation_skill_tfidf",
    "oes_detail_rows", "oes_drop_suppressed", "oes_refresh", "oes_coverage", "postings_with_oes_wages",
    "advertised_wages", "cell_wage_summary", "year_wage_summary", "postings_with_predictions",
    "skill_wage_means", "predicted_vs_advertised_wages", "oes_vs_advertised_wages",
    "employer_skill_concentration", "skill_type_demand", "occupation_skill_change", "skill_wage_premium",
    "employment_weighted_skill_demand", "related_occupations",
    "skill_demand_shift_share", "skill_trend_breaks", "occupation_complexity", "vacancy_spells",
    "labor_market_concentration", "postings_with_latest_oes_wages", "employer_name_typos",
    "group_moments", "merge_moments", "finalize_moments", "running_moments",
]
# ... and the written panel jobs, which take longer.
PANEL_JOBS = [
    "yearly_skill_panels", "monthly_skill_panels", "occupation_type_panels", "employer_skill_panels",
    "oes_wage_panels", "advertised_wage_panels", "refresh_year_panels", "reload_panels",
    "normalized_employer_panels", "occupation_skill_panels", "county_skill_panels",
    "sector_skill_panels", "metro_skill_panels", "social_skill_panels", "predicted_wage_panels",
]


@pytest.mark.parametrize("name", SMALL)
def test_job_matches_reference(spark, small, name):
    assert_matches_sql(getattr(jobs, name)(spark, small), small, getattr(reference_sql, name.upper()))


@pytest.mark.parametrize("name", PANEL_JOBS)
def test_panel_job_matches_reference(spark, small, name):
    assert_matches_sql(getattr(jobs, name)(spark, small), small, getattr(reference_sql, name.upper()))


def test_every_reference_names_a_job():
    for name in reference_sql.reference_sql():
        if name.startswith("streaming_"):
            continue
        assert hasattr(jobs, name), name

"""One function per job, each taking ``(spark, data_dir)`` and returning a DataFrame.

``data_dir`` is a delivery folder holding the posting and skill lines, the
archive listing and the side tables (see ``skillpanel.sources.delivery``).
Jobs that write (landed inputs, panel tables, the survey table, models) put
their files below the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillpanel.functions import normalize_employer, null_if_missing, null_if_sentinel
from skillpanel.operators import (
    analysis, bundles, cleaning, complexity, demand, employer_names, moments, panels, skills, survey, trends, vacancies, wages,
)
from skillpanel.plans import panel_job, pipeline
from skillpanel.plans.panel_job import PanelInputs
from skillpanel.sources import catalog as cat
from skillpanel.sources.delivery import Delivery
from skillpanel.sources.postings import conform_postings, land_postings
from skillpanel.sources import redelivery
from skillpanel.sources.skills import conform_skills, land_skills
from skillpanel.sources.survey_files import read_prepared_oes, write_prepared_oes
from skillpanel.sources.zipped_delivery import land_archives
from skillpanel.spec import PanelSpec
from skillpanel.workspace import job_folder

DEFAULT = PanelSpec()


# --------------------------------------------------------------------------
# Inputs shared by the jobs
# --------------------------------------------------------------------------


def chosen_archives(spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT) -> DataFrame:
    return panel_job.choose_archives(Delivery(spark, data_dir), spec)


def postings_of(spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT) -> DataFrame:
    """Conformed posting rows of the chosen archives (not landed)."""
    d = Delivery(spark, data_dir)
    return conform_postings(d.posting_lines(), panel_job.choose_archives(d, spec))


def skills_of(spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT) -> DataFrame:
    """Conformed skill rows of the chosen archives (not landed)."""
    d = Delivery(spark, data_dir)
    return conform_skills(d.skill_lines(), panel_job.choose_archives(d, spec))


def fact_of(spark: SparkSession, data_dir: str, spec: PanelSpec = DEFAULT, **side) -> DataFrame:
    return pipeline.build_fact(postings_of(spark, data_dir, spec), skills_of(spark, data_dir, spec), spec, **side)


def predictions_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both prediction files as (source, job_id, wage_pred, wage_pred_se)."""
    d = Delivery(spark, data_dir)
    a = d.predictions_a().select(
        F.lit("a").alias("source"),
        "job_id",
        null_if_sentinel(F.col("wage_pred_a").cast("double")).alias("wage_pred"),
        F.lit(None).cast("double").alias("wage_pred_se"),
    )
    b = d.predictions_b().select(
        F.lit("b").alias("source"),
        "job_id",
        null_if_sentinel(F.col("wage_pred_b").cast("double")).alias("wage_pred"),
        null_if_sentinel(F.col("wage_pred_b_se").cast("double")).alias("wage_pred_se"),
    )
    return a.unionByName(b)


def prepared_oes(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey.prepare_oes(Delivery(spark, data_dir).oes())


def panel_out(spark: SparkSession, job: str, data_dir: str) -> str:
    return job_folder(spark, "panels", job, panel_job.delivery_key(data_dir))


# --------------------------------------------------------------------------
# Archives and ingest
# --------------------------------------------------------------------------


def catalog_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip archives of the delivery with dataset and file period."""
    return cat.catalog_archives(Delivery(spark, data_dir).archive_listing())


def select_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive chosen per dataset and requested month."""
    return chosen_archives(spark, data_dir)


def ingest_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the chosen postings as Parquet partitioned by (t, m); read back."""
    d = Delivery(spark, data_dir)
    chosen = panel_job.choose_archives(d, DEFAULT)
    path = job_folder(spark, "landed", panel_job.delivery_key(data_dir), "postings")
    landed = land_postings(spark, d.posting_lines(), chosen, path)
    return landed.join(F.broadcast(chosen.select("t", "m").distinct()), ["t", "m"], "left_semi").select(
        *landed.columns
    )


def ingest_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the chosen skills as Parquet partitioned by (t, m); read back."""
    d = Delivery(spark, data_dir)
    chosen = panel_job.choose_archives(d, DEFAULT)
    path = job_folder(spark, "landed", panel_job.delivery_key(data_dir), "skills")
    landed = land_skills(spark, d.skill_lines(), chosen, path)
    return landed.join(F.broadcast(chosen.select("t", "m").distinct()), ["t", "m"], "left_semi").select(
        *landed.columns
    )


def _land_zipped(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    folder = job_folder(spark, "landed", panel_job.delivery_key(data_dir), "zipped")
    return land_archives(spark, Delivery(spark, data_dir).zip_archives(), folder)


def zipped_delivery_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the lines of newly arrived zip archives; return all that has landed."""
    postings, skill_rows = _land_zipped(spark, data_dir)
    postings = postings.select(F.lit(cat.POSTINGS_DATASET).alias("dataset"), "*")
    skill_rows = skill_rows.select(F.lit(cat.SKILLS_DATASET).alias("dataset"), "*")
    return postings.unionByName(skill_rows, allowMissingColumns=True)


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each corrected postings file changes against the one that jobs read."""
    d = Delivery(spark, data_dir)
    catalog = cat.catalog_archives(d.archive_listing())
    return redelivery.redelivery_changes(d.posting_lines(), catalog, panel_job.choose_archives(d, DEFAULT))


def read_predicted_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions_of(spark, data_dir)


def employer_names_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct employer spelling with its name without legal forms."""
    employer = null_if_missing(F.col("employer"))
    names = Delivery(spark, data_dir).posting_lines().select(employer.alias("employer")).where(
        F.col("employer").isNotNull()
    )
    return names.distinct().select("employer", normalize_employer(F.col("employer")).alias("firm_norm"))


# --------------------------------------------------------------------------
# Posting cleaning
# --------------------------------------------------------------------------

SOC_COLUMNS = ("job_id", "t", "m", "soc", "soc_name", "soc6", "soc4", "soc2")


def soc_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.soc_hierarchy(postings_of(spark, data_dir)).select(*SOC_COLUMNS)


def _civil_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings with an occupation outside the military."""
    return cleaning.exclude_soc(cleaning.soc_hierarchy(postings_of(spark, data_dir)), cleaning.MILITARY_SOC2)


def exclude_military(spark: SparkSession, data_dir: str) -> DataFrame:
    return _civil_postings(spark, data_dir).select(*SOC_COLUMNS)


def postings_with_employer(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.require_firm(postings_of(spark, data_dir)).select("job_id", "t", "m", "firm")


def postings_with_county(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.require_fips(postings_of(spark, data_dir)).select(
        "job_id", "t", "m", "fips", "fips_state", "fips_county"
    )


def naics_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.naics_hierarchy(postings_of(spark, data_dir)).select("job_id", "t", "m", "naics3", "naics2")


def exclude_naics_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings outside public administration (sector 92)."""
    p = cleaning.exclude_naics(cleaning.naics_hierarchy(postings_of(spark, data_dir)), [92])
    return p.select("job_id", "t", "m", "naics3", "naics2")


def classify_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.classify_occupation(postings_of(spark, data_dir)).select("job_id", "t", "m", "soc", "occ_type")


# --------------------------------------------------------------------------
# Skills and the fact
# --------------------------------------------------------------------------

FACT_COLUMNS = (
    "job_id", "t", "m", "soc", "soc_name", "soc6", "soc4", "soc2", "naics3", "naics2",
    "firm", "fips", "s", "sc", "scf", "s_n", "sc_n", "scf_n",
)


def posting_skill_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    return skills.posting_skill_breadth(skills_of(spark, data_dir)).select(
        "job_id", "t", "m", "s", "sc", "scf", "s_n", "sc_n", "scf_n"
    )


def posting_skill_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_of(spark, data_dir).select(*FACT_COLUMNS)


def skill_cluster_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return skills.skill_cluster_conflicts(skills_of(spark, data_dir))


def posting_skill_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return skills.posting_skill_lists(skills_of(spark, data_dir))


def unmatched_postings_and_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    return skills.unmatched_postings_and_skills(postings_of(spark, data_dir), skills_of(spark, data_dir))


def skills_with_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    breadth = skills.posting_skill_breadth(skills_of(spark, data_dir))
    joined = skills.join_taxonomy(breadth, Delivery(spark, data_dir).taxonomy())
    return joined.select(
        "job_id", "t", "m", "s", "sc", "scf", "s_n", "sc_n", "scf_n",
        "num_social_skills", "skill_type", "is_software",
    )


def taxonomy_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return skills.taxonomy_coverage(skills_of(spark, data_dir), Delivery(spark, data_dir).taxonomy())


# --------------------------------------------------------------------------
# Single panels (industry x occupation x year)
# --------------------------------------------------------------------------

CELL = ("naics3", "soc6", "t")


def skill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.skill_counts(fact_of(spark, data_dir), CELL)


def cluster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.cluster_counts(fact_of(spark, data_dir), CELL)


def family_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.family_counts(fact_of(spark, data_dir), CELL)


def skill_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.skill_weights(fact_of(spark, data_dir), CELL)


def cluster_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.cluster_weights(fact_of(spark, data_dir), CELL)


def family_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.family_weights(fact_of(spark, data_dir), CELL)


def cell_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.cell_summary(fact_of(spark, data_dir), CELL)


def year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.year_summary(fact_of(spark, data_dir))


def skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skill counts and posting-weighted demand per industry, occupation, year."""
    return panels.counts_and_weights(fact_of(spark, data_dir), CELL)


def top_skills_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = panels.skill_counts(fact_of(spark, data_dir), CELL)
    top = panels.top_n_per_group(counts, CELL, "n", ["s"], n=5)
    return top.select("naics3", "soc6", "t", F.col("rank").cast("int").alias("rank"), "s", "n")


def ordered_skill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = panels.skill_counts(fact_of(spark, data_dir), CELL)
    placed = panels.with_position(counts, ["t", "naics3", "soc6", "s"])
    return placed.select("position", "naics3", "soc6", "t", "s", "n")


def approx_cluster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct postings per cell and cluster from mergeable HLL sketches.

    Sketches combine map-side, so this needs one shuffle of small sketches
    instead of the two-level exact distinct aggregation.
    """
    fact = fact_of(spark, data_dir)
    keys = [*CELL, "sc"]
    keyed = fact.where(F.col("naics3").isNotNull() & F.col("soc6").isNotNull() & F.col("sc").isNotNull())
    return keyed.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("job_id", 14)).cast("long").alias("n")
    )


# --------------------------------------------------------------------------
# Panel jobs (stacked, written as tab-separated tables)
# --------------------------------------------------------------------------


def _panel_job(spark: SparkSession, data_dir: str, job: str, spec: PanelSpec, inputs: PanelInputs | None = None):
    return panel_job.run_panel_job(spark, data_dir, spec, panel_out(spark, job, data_dir), inputs)


def yearly_skill_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main batch job: eight yearly panels by industry and occupation."""
    return _panel_job(spark, data_dir, "yearly", DEFAULT)


def occupation_skill_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _panel_job(spark, data_dir, "occupation", PanelSpec(dims=("soc6",)))


def monthly_skill_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _panel_job(spark, data_dir, "monthly", PanelSpec(grain="month"))


def employer_skill_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _panel_job(spark, data_dir, "employer", PanelSpec(dims=("firm",)))


def normalized_employer_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly panels by employer, with the spellings of one firm taken together."""
    return _panel_job(spark, data_dir, "normalized_employer", PanelSpec(dims=("firm_norm",)))


def county_skill_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _panel_job(spark, data_dir, "county", PanelSpec(dims=("fips",)))


def occupation_type_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _panel_job(spark, data_dir, "occupation_type", PanelSpec(dims=("occ_type",)))


def sector_skill_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _panel_job(spark, data_dir, "sector", PanelSpec(dims=("naics2", "soc2")))


def metro_skill_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _panel_job(spark, data_dir, "metro", PanelSpec(dims=("msa",)))


def social_skill_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    taxonomy = Delivery(spark, data_dir).taxonomy()
    return _panel_job(spark, data_dir, "social", DEFAULT, PanelInputs(taxonomy=taxonomy))


def advertised_wage_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _panel_job(spark, data_dir, "advertised", PanelSpec(advertised_wages=True))


def predicted_wage_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _panel_job(spark, data_dir, "predicted", DEFAULT, PanelInputs(predictions=predictions_of(spark, data_dir)))


def oes_wage_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    oes_table = oes_refresh(spark, data_dir)
    return _panel_job(spark, data_dir, "survey", DEFAULT, PanelInputs(oes=oes_table))


def debug_sample_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel job on the first 10,000 lines of each file of four months
    (January and February of 2015 and 2017)."""
    spec = PanelSpec(years=(2015, 2017), months=(1, 2), rows_per_file=10_000)
    return _panel_job(spark, data_dir, "debug", spec)


REFRESH_YEAR = 2016


def refresh_year_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild 2016's yearly panels; other years' written files stay as they are."""
    return panel_job.refresh_year(
        spark, data_dir, DEFAULT, panel_out(spark, "yearly", data_dir), REFRESH_YEAR
    )


def delivery_year_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """From zip archives to panels: land new archives and add their years to the saved yearly panels.

    A year is rebuilt from all of its archives that have landed so far, so later
    archives of the same year take effect. Archives that don't unpack are listed by
    ``zipped_delivery.unreadable_archives``.
    """
    postings, skill_rows = _land_zipped(spark, data_dir)
    return panel_job.write_years(spark, postings, skill_rows, DEFAULT, panel_out(spark, "yearly", data_dir))


def resume_yearly_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main batch job committed year by year; a rerun finishes what is missing."""
    return panel_job.resumable_panel_job(spark, data_dir, DEFAULT, panel_out(spark, "resumable", data_dir))


def reload_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the main job's panels, then read the tables back with declared types."""
    folder_root = panel_out(spark, "reload", data_dir)
    panel_job.run_panel_job(spark, data_dir, DEFAULT, folder_root)
    from skillpanel.sources.panel_files import panel_folder

    return panel_job.reload_panels(
        spark, panel_folder(folder_root, DEFAULT), DEFAULT, panel_job.posting_dim_types(DEFAULT)
    )


# --------------------------------------------------------------------------
# Survey wages
# --------------------------------------------------------------------------


def oes_detail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey.oes_detail_rows(Delivery(spark, data_dir).oes())


def oes_drop_suppressed(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey.oes_drop_suppressed(survey.oes_detail_rows(Delivery(spark, data_dir).oes()))


def oes_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the survey table, save it as tab-separated text, read it back."""
    path = job_folder(spark, "survey", panel_job.delivery_key(data_dir), "oes_prepared")
    write_prepared_oes(prepared_oes(spark, data_dir), path)
    return read_prepared_oes(spark, path)


def oes_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey.oes_coverage(prepared_oes(spark, data_dir))


def postings_with_oes_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    p = cleaning.exclude_soc(cleaning.soc_hierarchy(postings_of(spark, data_dir)))
    joined = wages.join_oes(p, prepared_oes(spark, data_dir))
    return joined.select(
        "job_id", "t", "m", "soc", "soc6", "a_mean", "h_mean", "emp_share", "wage_a_weighted", "wage_h_weighted"
    )


# --------------------------------------------------------------------------
# Advertised and predicted wages
# --------------------------------------------------------------------------


def advertised_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    return wages.advertised_wages(postings_of(spark, data_dir)).select(
        "job_id", "t", "m", "soc", "naics3", "wage_a", "wage_h"
    )


def _wage_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_of(spark, data_dir, PanelSpec(advertised_wages=True))


def cell_wage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.cell_summary(_wage_fact(spark, data_dir), CELL, pipeline.WAGE_MEAN_STD)


def year_wage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.year_summary(_wage_fact(spark, data_dir), ("t",), pipeline.WAGE_MEAN_STD)


def postings_with_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = wages.join_predictions(postings_of(spark, data_dir), predictions_of(spark, data_dir))
    return joined.select("job_id", "t", "m", "soc", "naics3", "wage_pred_a", "wage_pred_b", "wage_pred_b_se")


def skill_wage_means(spark: SparkSession, data_dir: str) -> DataFrame:
    wage_postings = wages.advertised_wages(postings_of(spark, data_dir))
    breadth = skills.posting_skill_breadth(skills_of(spark, data_dir))
    return analysis.skill_wage_means(wage_postings, breadth)


def predicted_vs_advertised_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    matched = wages.with_advertised_wages(
        wages.join_predictions(postings_of(spark, data_dir), predictions_of(spark, data_dir))
    )
    return analysis.predicted_vs_advertised(matched)


def oes_vs_advertised_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    wage_postings = wages.advertised_wages(postings_of(spark, data_dir))
    return analysis.oes_vs_advertised(wage_postings, prepared_oes(spark, data_dir))


# --------------------------------------------------------------------------
# Wage moments
# --------------------------------------------------------------------------


def _wage_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = wages.advertised_wages(postings_of(spark, data_dir)).where(F.col("soc").isNotNull())
    return rows.withColumn("soc2", F.substring("soc", 1, 2))


def group_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return moments.group_moments(_wage_rows(spark, data_dir), ["soc2", "t"], "wage_a")


def merge_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    monthly = moments.group_moments(_wage_rows(spark, data_dir), ["soc2", "t", "m"], "wage_a")
    return moments.merge_moments(monthly, ["soc2", "t"])


def finalize_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return moments.finalize_moments(group_moments(spark, data_dir)).select(
        "soc2", "t", "n", "mean", "std_pop", "std_samp"
    )


def running_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _wage_rows(spark, data_dir).select("soc2", "t", "m", "job_id", "wage_a")
    out = moments.running_moments(rows, "soc2", ["t", "m", "job_id", "wage_a"], "wage_a")
    return out.select("soc2", "t", "m", "job_id", "wage_a", "n", "mean", "m2")


def approx_wage_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return moments.approx_quartiles(_wage_rows(spark, data_dir), ["soc2", "t"], "wage_a")


# --------------------------------------------------------------------------
# Analyses
# --------------------------------------------------------------------------


def normalized_employer_skill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.normalized_employer_skill_counts(postings_of(spark, data_dir), skills_of(spark, data_dir))


def skill_share_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    share = analysis.skill_share_by_group(fact_of(spark, data_dir), ("soc2", "t"), "scf")
    return share.select("soc2", "t", "scf", "postings", "cell_postings", "share")


def skill_growth_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.skill_growth_yoy(fact_of(spark, data_dir)).select("t", "s", "weight", "prev_weight", "growth")


def cluster_growth_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of posting-weighted demand per skill cluster and family.

    Returns (level, item, t, weight, prev_weight, growth) with level 'sc' or
    'scf'; weights sum 1 / sc_n (or 1 / scf_n) over fact rows, as the
    cluster and family weight panels do.
    """
    return analysis.level_growth_yoy(fact_of(spark, data_dir), ("sc", "scf"))


def occupation_skill_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.occupation_skill_tfidf(fact_of(spark, data_dir))


def related_occupations(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.related_occupations(occupation_skill_tfidf(spark, data_dir))


def occupation_skill_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.occupation_skill_change(fact_of(spark, data_dir))


def skill_type_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.skill_type_demand(fact_of(spark, data_dir), Delivery(spark, data_dir).taxonomy())


def employment_weighted_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.employment_weighted_skill_demand(fact_of(spark, data_dir), prepared_oes(spark, data_dir))


def employer_skill_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.employer_skill_concentration(normalized_employer_skill_counts(spark, data_dir))


def skill_wage_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.skill_wage_premium(wages.advertised_wages(postings_of(spark, data_dir)), skills_of(spark, data_dir))


def skill_demand_shift_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.skill_demand_shift_share(fact_of(spark, data_dir)).select("t", "s", "prev_t", "change", "within", "between")


def skill_trend_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.skill_trend_breaks(fact_of(spark, data_dir))


def occupation_complexity(spark: SparkSession, data_dir: str) -> DataFrame:
    return complexity.occupation_complexity(fact_of(spark, data_dir))


def skill_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    return bundles.skill_bundles(skills_of(spark, data_dir))


def employer_name_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    return employer_names.employer_name_typos(postings_of(spark, data_dir))


def vacancy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    return vacancies.vacancy_spells(postings_of(spark, data_dir))


def labor_market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return vacancies.labor_market_concentration(_civil_postings(spark, data_dir))


def postings_with_latest_oes_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = wages.join_latest_oes(_civil_postings(spark, data_dir), prepared_oes(spark, data_dir))
    return joined.select("job_id", "t", "m", "soc", "survey_year", "a_mean", "h_mean", "emp_share")

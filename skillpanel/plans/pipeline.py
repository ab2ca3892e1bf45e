"""The panel job: cleaned postings, the posting-skill fact, eight panels.

``build_panels`` returns lazy DataFrames; nothing runs until a panel is
written or collected. The fact is shared by all panels: when the panels are
written together, the stacked plan reuses the shuffles of the postings and
skills that feed the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillpanel.functions import normalize_employer
from skillpanel.operators import cleaning, panels, skills, wages
from skillpanel.spec import PanelSpec

WAGE_MEAN_STD = ("wage_a", "wage_h")
OES_WEIGHTED = ("wage_a_weighted", "wage_h_weighted")


def clean_postings(
    postings: DataFrame,
    spec: PanelSpec,
    oes: DataFrame | None = None,
    predictions: DataFrame | None = None,
) -> DataFrame:
    """Postings after the cleaning the dims ask for, in the job's order.

    Advertised wages and predictions come first; then occupation ('soc' in a
    dim name), employer ('firm'), county ('fips'), survey wages, industry
    ('naics') and occupation type ('occ_type'). The dim firm_norm is the
    employer's name without legal forms. A dim that matches no rule
    (such as msa) filters nothing.
    """
    p = postings
    if spec.advertised_wages:
        p = wages.advertised_wages(p)
    if predictions is not None:
        p = wages.join_predictions(p, predictions)
    if spec.uses("soc"):
        p = cleaning.exclude_soc(cleaning.soc_hierarchy(p), spec.exclude_soc2)
    if spec.uses("firm"):
        p = cleaning.require_firm(p)
    if "firm_norm" in spec.dims:
        p = p.withColumn("firm_norm", normalize_employer("firm"))
    if spec.uses("fips"):
        p = cleaning.require_fips(p)
    if oes is not None:
        p = wages.join_oes(p, oes)
    if spec.uses("naics"):
        p = cleaning.exclude_naics(cleaning.naics_hierarchy(p), spec.exclude_naics2)
    if spec.uses("occ_type"):
        p = cleaning.classify_occupation(p)
    return p


def build_fact(
    postings: DataFrame,
    skill_rows: DataFrame,
    spec: PanelSpec,
    oes: DataFrame | None = None,
    predictions: DataFrame | None = None,
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """The posting-by-skill fact all panels aggregate.

    Breadth counts are computed over all of a posting's skills before an
    optional restriction to social-skill-tagged skills.
    """
    p = clean_postings(postings, spec, oes, predictions)
    s = skills.posting_skill_breadth(skill_rows)
    if taxonomy is not None:
        s = skills.keep_tagged_skills(s, taxonomy)
    return skills.join_skills(p, s)


def wage_measures(fact: DataFrame, spec: PanelSpec, oes: bool) -> tuple[tuple, tuple, tuple]:
    """Which wage statistics the summaries carry: (cell mean+std, cell mean
    only, year mean+std)."""
    mean_std: tuple = WAGE_MEAN_STD if spec.advertised_wages else ()
    cell_mean_only: tuple = OES_WEIGHTED if oes else ()
    year_mean_std: tuple = mean_std + (OES_WEIGHTED if oes else ())
    return mean_std, cell_mean_only, year_mean_std


def level_tables(fact: DataFrame, spec: PanelSpec) -> dict[str, DataFrame]:
    """Counts and weights together, for skills, clusters and families."""
    return {level: panels.counts_and_weights(fact, list(spec.cell_keys), level) for level in panels.LEVELS}


def build_panels(
    fact: DataFrame, spec: PanelSpec, oes: bool = False, levels: dict[str, DataFrame] | None = None
) -> dict[str, DataFrame]:
    """The eight panels of a fact, keyed by panel name.

    Count and weight panels are columns of ``levels`` (see ``level_tables``), which a
    caller that needs both can persist and pass in.
    """
    cell = list(spec.cell_keys)
    mean_std, cell_mean_only, year_mean_std = wage_measures(fact, spec, oes)
    levels = levels or level_tables(fact, spec)
    return {
        **{name: levels[level].drop("weight") for name, level in panels.COUNT_PANELS.items()},
        **{name: levels[level].drop("n") for name, level in panels.WEIGHT_PANELS.items()},
        "cell_summary": panels.cell_summary(fact, cell, mean_std, cell_mean_only),
        "year_summary": panels.year_summary(fact, spec.time_keys, year_mean_std, ()),
    }


PANEL_ITEM = {
    "skill_counts": "s",
    "cluster_counts": "sc",
    "family_counts": "scf",
    "skill_weights": "s",
    "cluster_weights": "sc",
    "family_weights": "scf",
    "cell_summary": None,
    "year_summary": None,
}


def stack_panels(tables: dict[str, DataFrame], spec: PanelSpec, dim_types: dict[str, str]) -> DataFrame:
    """Stack panels as (panel, dims..., time..., item, measure, value).

    Each panel row gives one row per measure, with the value as double.
    The year summary carries null dims.
    """
    out = None
    for name, table in tables.items():
        item = PANEL_ITEM[name]
        ids = [F.lit(name).alias("panel")]
        for d in spec.dims:
            ids.append(F.col(d) if d in table.columns else F.lit(None).cast(dim_types[d]).alias(d))
        ids += [F.col(k) for k in spec.time_keys]
        ids.append(F.col(item).alias("item") if item else F.lit(None).cast("string").alias("item"))
        keys = {"panel", *spec.dims, *spec.time_keys, "item", item}
        measures = [c for c in table.columns if c not in keys]
        typed = table.select(*ids, *[F.col(m).cast("double").alias(m) for m in measures])
        long = typed.unpivot(
            ["panel", *spec.dims, *spec.time_keys, "item"], measures, "measure", "value"
        )
        out = long if out is None else out.unionByName(long)
    return out


def dim_types(fact: DataFrame, spec: PanelSpec) -> dict[str, str]:
    return {d: fact.schema[d].dataType.simpleString() for d in spec.dims}

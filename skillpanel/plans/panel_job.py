"""Running the panel job end to end: choose archives, land inputs, write panels.

The batch job lands the chosen months' postings and skills once as Parquet
partitioned by (t, m), builds the fact from the landed tables (so period
filters prune folders and only needed columns are read), and writes the eight
panels as tab-separated tables partitioned by year.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skillpanel.operators.panels import PANEL_NAMES
from skillpanel.plans import pipeline
from skillpanel.sources import catalog as cat
from skillpanel.sources import panel_files
from skillpanel.sources.delivery import Delivery
from skillpanel.sources.postings import POSTING_SCHEMA, land_postings
from skillpanel.sources.skills import land_skills
from skillpanel.spec import PanelSpec
from skillpanel.workspace import job_folder


@dataclass
class PanelInputs:
    """Side tables that switch optional steps on."""

    oes: DataFrame | None = None
    predictions: DataFrame | None = None
    taxonomy: DataFrame | None = None


# Version of the landed and written layouts; a new version never reuses
# tables written under an older one.
LAYOUT_VERSION = "4"


def delivery_key(data_dir: str) -> str:
    """A short stable name for a delivery folder, used for its written tables."""
    return hashlib.sha1(f"{LAYOUT_VERSION}:{data_dir.rstrip('/')}".encode()).hexdigest()[:12]


def choose_archives(delivery: Delivery, spec: PanelSpec) -> DataFrame:
    catalog = cat.catalog_archives(delivery.archive_listing())
    return cat.select_periods(catalog, spec.years, spec.months)


def head_per_archive(lines: DataFrame, n: int) -> DataFrame:
    """The first ``n`` lines of each archive, in stored line order.

    ``lines`` is read straight from files: a line's place is its file and its row
    there, however Spark splits the files. The row_number filter is planned as a
    group limit: each task keeps at most n lines per archive before the shuffle,
    so no archive's lines are gathered in one place.
    """
    placed = lines.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias("_line"))
    w = Window.partitionBy("archive").orderBy("_line")
    return placed.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_line", "_rank")


def land_inputs(
    spark: SparkSession,
    delivery: Delivery,
    chosen: DataFrame,
    spec: PanelSpec,
    data_dir: str,
) -> tuple[DataFrame, DataFrame]:
    """Land the chosen months' postings and skills; return the landed rows of
    exactly those months. Stops if a chosen month lacks its skills archive."""
    cat.check_skills_present(chosen)
    tag = delivery_key(data_dir) + ("" if spec.rows_per_file is None else f"_head{spec.rows_per_file}")
    root = job_folder(spark, "landed", tag)
    posting_lines, skill_lines = delivery.posting_lines(), delivery.skill_lines()
    if spec.rows_per_file is not None:
        # Only the chosen archives are ranked; there are at most two for each month.
        wanted = [r.path for r in chosen.select("path").collect()]
        posting_lines, skill_lines = (
            head_per_archive(x.where(F.col("archive").isin(wanted)), spec.rows_per_file) for x in (posting_lines, skill_lines)
        )
    # The two landings are independent jobs; run them side by side.
    with ThreadPoolExecutor(max_workers=2) as pool:
        p = pool.submit(land_postings, spark, posting_lines, chosen, f"{root}/postings")
        s = pool.submit(land_skills, spark, skill_lines, chosen, f"{root}/skills")
        postings, skills = p.result(), s.result()
    # The landed folders may hold other months from earlier runs; keep the
    # chosen ones (at most one row per month, so the filter is broadcast and
    # prunes period folders).
    months = F.broadcast(chosen.select("t", "m").distinct())
    return postings.join(months, ["t", "m"], "left_semi"), skills.join(months, ["t", "m"], "left_semi")


def panel_schemas(spec: PanelSpec, fact: DataFrame, oes: bool) -> dict:
    mean_std, cell_mean_only, year_mean_std = pipeline.wage_measures(fact, spec, oes)
    types = pipeline.dim_types(fact, spec)
    out = {}
    for name in PANEL_NAMES:
        if name == "cell_summary":
            out[name] = panel_files.panel_schema(name, spec, types, mean_std, cell_mean_only)
        elif name == "year_summary":
            out[name] = panel_files.panel_schema(name, spec, types, year_mean_std, ())
        else:
            out[name] = panel_files.panel_schema(name, spec, types)
    return out


def _fact(postings: DataFrame, skills: DataFrame, spec: PanelSpec, inputs: PanelInputs) -> DataFrame:
    return pipeline.build_fact(postings, skills, spec, inputs.oes, inputs.predictions, inputs.taxonomy)


def materialize_fact(spark: SparkSession, fact: DataFrame, spec: PanelSpec, path: str) -> DataFrame:
    """Write the fact once as Parquet and read it back.

    Eight panels aggregate the same fact. Writing it once costs one pass;
    each panel then scans only its own columns, instead of redoing the scans,
    shuffles and window of the join eight times. Each task of the join writes
    its rows where they are: every panel reads all of them anyway.
    """
    keep = sorted(
        {*spec.dims, "t", "m", "job_id", "s", "sc", "scf", "s_n", "sc_n", "scf_n",
         *[c for c in (*pipeline.WAGE_MEAN_STD, *pipeline.OES_WEIGHTED) if c in fact.columns]}
    )
    kept = fact.select(*keep)
    kept.write.mode("overwrite").parquet(path)
    # Without any row there is no file to take the schema from.
    return spark.read.schema(kept.schema).parquet(path)


def write_fact_panels(
    spark: SparkSession, fact: DataFrame, spec: PanelSpec, out_root: str, schemas: dict, oes: bool, year: int | None = None
) -> str:
    """Write the eight panels of a fact; returns their folder.

    Counts and weights of a level come from one aggregate, written once: by employer
    it can be nearly as large as the fact. With ``year``, only that year is replaced.
    """
    stored = f"{out_root}/_levels/{spec.folder}" + ("" if year is None else f"_t{year}")

    def store(level: str, table: DataFrame) -> DataFrame:
        table.write.mode("overwrite").parquet(f"{stored}/{level}")
        return spark.read.schema(table.schema).parquet(f"{stored}/{level}")

    levels = pipeline.level_tables(fact, spec)
    with ThreadPoolExecutor(max_workers=len(levels)) as pool:
        levels = dict(zip(levels, pool.map(store, levels, levels.values()), strict=True))
    return panel_files.write_panels(pipeline.build_panels(fact, spec, oes, levels), out_root, spec, schemas, year)


def stacked_from_folder(
    spark: SparkSession, folder: str, spec: PanelSpec, schemas: dict, types: dict, years: list[int] | None = None
) -> DataFrame:
    tables = panel_files.read_panels(spark, folder, schemas, spec.prefix)
    if years is not None:
        tables = {k: v.where(F.col("t").isin(years)) for k, v in tables.items()}
    return pipeline.stack_panels(tables, spec, types)


def run_panel_job(
    spark: SparkSession,
    data_dir: str,
    spec: PanelSpec,
    out_root: str,
    inputs: PanelInputs | None = None,
) -> DataFrame:
    """Build and write all eight panels; return them stacked, read back.

    The chosen months are landed afresh on every run, so files that changed in
    place since the last run count as they are now.
    """
    inputs = inputs or PanelInputs()
    delivery = Delivery(spark, data_dir)
    chosen = choose_archives(delivery, spec)
    postings, skills = land_inputs(spark, delivery, chosen, spec, data_dir)
    fact = materialize_fact(spark, _fact(postings, skills, spec, inputs), spec, f"{out_root}/_fact/{spec.folder}")
    has_oes = inputs.oes is not None
    schemas = panel_schemas(spec, fact, has_oes)
    folder = write_fact_panels(spark, fact, spec, out_root, schemas, has_oes)
    return stacked_from_folder(spark, folder, spec, schemas, pipeline.dim_types(fact, spec))


def write_year(
    spark: SparkSession,
    postings: DataFrame,
    skills: DataFrame,
    spec: PanelSpec,
    out_root: str,
    year: int,
    inputs: PanelInputs | None = None,
    signature: str = "",
) -> DataFrame:
    """Build one year's panels from its posting and skill rows; other years' files stay.

    Each panel's folder of that year is replaced, also by nothing if no rows are left.
    The year counts as open until all panels are written; then it is committed
    with the signature of its inputs.
    """
    inputs = inputs or PanelInputs()
    folder = panel_files.panel_folder(out_root, spec)
    panel_files.mark_year(spark, folder, year, None)
    fact = materialize_fact(spark, _fact(postings, skills, spec, inputs), spec, f"{out_root}/_fact/{spec.folder}_t{year}")
    has_oes = inputs.oes is not None
    schemas = panel_schemas(spec, fact, has_oes)
    write_fact_panels(spark, fact, spec, out_root, schemas, has_oes, year)
    panel_files.mark_year(spark, folder, year, signature)
    return stacked_from_folder(spark, folder, spec, schemas, pipeline.dim_types(fact, spec), [year])


def write_years(spark: SparkSession, postings: DataFrame, skills: DataFrame, spec: PanelSpec, out_root: str) -> DataFrame:
    """Build the panels of every year that has rows, and add them to the saved ones; return those years."""
    # Calendar years: a handful at most.
    years = sorted(r.t for r in postings.select("t").union(skills.select("t")).distinct().collect())
    for year in years:
        own = F.col("t") == year
        write_year(spark, postings.where(own), skills.where(own), spec, out_root, year)
    types = posting_dim_types(spec)
    if not years:
        return pipeline.stack_panels(pipeline.build_panels(_fact(postings, skills, spec, PanelInputs()), spec), spec, types)
    return reload_panels(spark, panel_files.panel_folder(out_root, spec), spec, types).where(F.col("t").isin(years))


def refresh_year(
    spark: SparkSession,
    data_dir: str,
    spec: PanelSpec,
    out_root: str,
    year: int,
    inputs: PanelInputs | None = None,
    signature: str = "",
    landed: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Rebuild one year's panels from all its months; other years' files stay.

    The months are landed again, unless ``landed`` has the postings and skills of this run.
    """
    year = int(year)
    year_spec = replace(spec, years=(year,))
    if landed is None:
        delivery = Delivery(spark, data_dir)
        landed = land_inputs(spark, delivery, choose_archives(delivery, year_spec), year_spec, data_dir)
    postings, skills = (rows.where(F.col("t") == year) for rows in landed)
    return write_year(spark, postings, skills, year_spec, out_root, year, inputs, signature)


def content_sums(rows: DataFrame) -> list:
    """Aggregates that tell tables of different rows apart, in whatever order rows stand."""
    mixed = F.xxhash64(*rows.columns)
    # Signed halves: their sums stay far from a long's limits.
    return [F.count("*"), F.sum(F.shiftright(mixed, 32)), F.sum(F.shiftright(F.shiftleft(mixed, 32), 32))]


def year_signatures(
    delivery: Delivery, chosen: DataFrame, spec: PanelSpec, inputs: PanelInputs | None = None
) -> dict[int, str]:
    """For each chosen year, a digest of all that its panels are made from.

    That is the chosen archives and their lines, the side tables and the job's
    settings. Lines are read once; each task sends on a few sums for each year.
    """
    years: dict[int, list] = {}
    # At most one archive per dataset and month.
    for r in chosen.orderBy("t", "dataset", "m").collect():
        years.setdefault(r.t, []).append(r.path)
    for dataset, lines in ((cat.POSTINGS_DATASET, delivery.posting_lines()), (cat.SKILLS_DATASET, delivery.skill_lines())):
        of_year = lines.join(F.broadcast(cat.archives_of(chosen, dataset)), "archive")
        for r in of_year.groupBy("t").agg(*content_sums(lines)).collect():
            years[r.t].append((dataset, *r[1:]))
    side = inputs or PanelInputs()
    tables = [None if x is None else tuple(x.agg(*content_sums(x)).first()) for x in (side.oes, side.predictions, side.taxonomy)]
    settings = (LAYOUT_VERSION, replace(spec, years=()), tables)
    return {t: hashlib.sha256(repr((settings, known)).encode()).hexdigest() for t, known in years.items()}


def resumable_panel_job(
    spark: SparkSession,
    data_dir: str,
    spec: PanelSpec,
    out_root: str,
    inputs: PanelInputs | None = None,
) -> DataFrame:
    """The panel job done and committed one year at a time.

    Each year is built, written and marked committed before the next one starts, so
    a stop loses at most the year in progress. A rerun skips years committed with
    the same inputs and builds the others anew; readers only see committed years.
    The years to build are landed together: the delivery's lines are read once for
    all of them.
    """
    delivery = Delivery(spark, data_dir)
    chosen = choose_archives(delivery, spec)
    cat.check_skills_present(chosen)
    folder = panel_files.panel_folder(out_root, spec)
    done = panel_files.committed_years(spark, folder)
    signatures = year_signatures(delivery, chosen, spec, inputs)
    stale = {year: signature for year, signature in sorted(signatures.items()) if done.get(year) != signature}
    if stale:
        landed = land_inputs(spark, delivery, chosen.where(F.col("t").isin(list(stale))), spec, data_dir)
        for year, signature in stale.items():
            refresh_year(spark, data_dir, spec, out_root, year, inputs, signature, landed)
    stacked = reload_panels(spark, folder, spec, posting_dim_types(spec), inputs is not None and inputs.oes is not None)
    return stacked.where(F.col("t").isin(list(signatures)))


def reload_panels(
    spark: SparkSession, folder: str, spec: PanelSpec, dim_types: dict[str, str], oes: bool = False
) -> DataFrame:
    """Read a written panel folder back with declared schemas, stacked."""
    mean_std = pipeline.WAGE_MEAN_STD if spec.advertised_wages else ()
    cell_mean_only = pipeline.OES_WEIGHTED if oes else ()
    schemas = {}
    for name in PANEL_NAMES:
        if name == "cell_summary":
            schemas[name] = panel_files.panel_schema(name, spec, dim_types, mean_std, cell_mean_only)
        elif name == "year_summary":
            schemas[name] = panel_files.panel_schema(name, spec, dim_types, mean_std + cell_mean_only, ())
        else:
            schemas[name] = panel_files.panel_schema(name, spec, dim_types)
    return stacked_from_folder(spark, folder, spec, schemas, dim_types)


def posting_dim_types(spec: PanelSpec) -> dict[str, str]:
    """Types of the dims as the fact carries them."""
    derived = {"soc6": "string", "soc4": "string", "soc2": "string", "naics2": "int", "occ_type": "string"}
    base = {f.name: f.dataType.simpleString() for f in POSTING_SCHEMA.fields}
    return {d: derived.get(d, base.get(d, "string")) for d in spec.dims}

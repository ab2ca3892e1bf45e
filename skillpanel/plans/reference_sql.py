"""Reference SQL for the jobs, for checking them against an independent engine.

Each constant is one DuckDB query over the delivery tables registered as views
under their table names (job_postings, posting_skills, archive_files, ...).
The queries restate what each job returns in plain SQL, without sharing any
code with the Spark implementation. Shared steps (archive choice, ingest, the
fact) are common table expressions composed below.
"""

from __future__ import annotations

from skillpanel.functions.text import LEGAL_FORMS, LEGAL_FORMS_EXACT, MISSING_TOKENS

_TOKENS = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS) + ")"
_YEARS = "(2007, 2010, 2011, 2012, 2013, 2014, 2015, 2016, 2017, 2018, 2019, 2020)"
_CONTROL = "chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def _mt(col: str) -> str:
    """Null when the text is a missing token."""
    return f"CASE WHEN {col} IN {_TOKENS} THEN NULL ELSE {col} END"


def _num(col: str) -> str:
    """Null when the number is the -999 sentinel."""
    return f"CASE WHEN {col} = -999 THEN NULL ELSE {col} END"


def _whole(text: str, to: str = "INTEGER") -> str:
    return f"CASE WHEN TRY_CAST({text} AS DOUBLE) % 1 = 0 THEN TRY_CAST(TRY_CAST({text} AS DOUBLE) AS {to}) END"


def _ctes(years: str = _YEARS, months: str = "BETWEEN 1 AND 12") -> str:
    text_cols = ", ".join(
        f"{_mt(c)} AS {c}"
        for c in ("soc", "soc_name", "sector", "sector_name", "city", "state", "county",
                  "fips_state", "fips_county", "fips", "msa", "msa_name")
    )
    naics = ", ".join(f"{_whole(_mt(c))} AS {c}" for c in ("naics3", "naics4", "naics5", "naics6"))
    nums = ", ".join(f"{_num(c)} AS {c}" for c in ("lat", "lon", "min_salary", "max_salary", "min_hourly", "max_hourly"))
    return f"""
archive_catalog AS (
  SELECT path,
         split_part(path, '/', 1) AS dataset,
         CAST(NULLIF(regexp_extract(regexp_extract(path, '[^/]*$'), '(\\d{{4}})-(0[1-9]|1[0-2])', 1), '') AS INTEGER) AS t,
         CAST(NULLIF(regexp_extract(regexp_extract(path, '[^/]*$'), '(\\d{{4}})-(0[1-9]|1[0-2])', 2), '') AS INTEGER) AS m
  FROM archive_files
  WHERE regexp_extract(path, '[^/]*$') LIKE '%.zip'
),
chosen_all AS (
  SELECT dataset, t, m, min(path) AS path
  FROM archive_catalog
  WHERE dataset IN ('Main', 'Skill') AND t IN {years} AND m {months}
  GROUP BY dataset, t, m
),
chosen AS (
  SELECT c.* FROM chosen_all c
  WHERE EXISTS (SELECT 1 FROM chosen_all p WHERE p.dataset = 'Main' AND p.t = c.t AND p.m = c.m)
),
ip AS (
  SELECT {_num('l.job_id')} AS job_id, c.t, c.m, {text_cols}, {_mt('employer')} AS firm, {naics}, {nums}
  FROM job_postings l JOIN chosen c ON c.dataset = 'Main' AND l.archive = c.path
),
isk_raw AS (
  SELECT {_num('l.job_id')} AS job_id, c.t, c.m,
         {_mt('skill')} AS skill, {_mt('skill_cluster')} AS sc0, {_mt('skill_cluster_family')} AS scf0
  FROM posting_skills l JOIN chosen c ON c.dataset = 'Skill' AND l.archive = c.path
),
isk AS (
  SELECT job_id, t, m,
         translate(skill, {_CONTROL}, '') AS s,
         translate(sc0, {_CONTROL}, '') AS sc,
         translate(scf0, {_CONTROL}, '') AS scf
  FROM isk_raw WHERE job_id IS NOT NULL AND skill IS NOT NULL
),
brd AS (
  SELECT job_id, t, m, s, sc, scf,
         CAST(count(DISTINCT s) OVER (PARTITION BY t, m, job_id) AS BIGINT) AS s_n,
         CAST(count(DISTINCT sc) OVER (PARTITION BY t, m, job_id) AS BIGINT) AS sc_n,
         CAST(count(DISTINCT scf) OVER (PARTITION BY t, m, job_id) AS BIGINT) AS scf_n
  FROM isk
),
soc_p AS (
  SELECT * REPLACE (coalesce(soc_name, 'nan') AS soc_name),
         replace(soc, '-', '') AS soc6,
         substr(replace(soc, '-', ''), 1, 4) AS soc4,
         substr(replace(soc, '-', ''), 1, 2) AS soc2
  FROM ip WHERE soc IS NOT NULL
),
mil_p AS (SELECT * FROM soc_p WHERE soc2 <> '55'),
fact_p AS (
  SELECT *, CAST(substr(CAST(naics3 AS VARCHAR), 1, 2) AS INTEGER) AS naics2
  FROM mil_p WHERE naics3 IS NOT NULL
),
fact AS (
  SELECT p.*, b.s, b.sc, b.scf, b.s_n, b.sc_n, b.scf_n
  FROM fact_p p JOIN brd b ON p.t = b.t AND p.m = b.m AND p.job_id = b.job_id
),
aw AS (
  SELECT *,
         coalesce((min_salary + max_salary) / 2, min_salary, max_salary) AS wage_a,
         coalesce((min_hourly + max_hourly) / 2, min_hourly, max_hourly) AS wage_h
  FROM ip
),
adv AS (
  SELECT * FROM aw
  WHERE job_id IS NOT NULL AND wage_a IS NOT NULL AND wage_a <> 0 AND (wage_h IS NULL OR wage_h <> 0)
),
pred AS (
  SELECT 'a' AS source, job_id, {_num('wage_pred_a')} AS wage_pred, CAST(NULL AS DOUBLE) AS wage_pred_se
  FROM wage_predictions_a
  UNION ALL
  SELECT 'b' AS source, job_id, {_num('wage_pred_b')} AS wage_pred, {_num('wage_pred_b_se')} AS wage_pred_se
  FROM wage_predictions_b
),
oes_d AS (
  SELECT * FROM oes_national
  WHERE (year IN (2010, 2011) AND grp IS NULL) OR (year BETWEEN 2012 AND 2018 AND occ_group = 'detailed')
),
oes_s AS (
  SELECT year,
         {", ".join(f"CASE WHEN {c} IN ('*', '#') THEN NULL ELSE {c} END AS {c}" for c in ("occ_code", "occ_title", "grp", "occ_group", "tot_emp", "h_mean", "a_mean", "h_median", "a_median"))}
  FROM oes_d
),
oes_k AS (SELECT * FROM oes_s WHERE h_mean IS NOT NULL AND a_mean IS NOT NULL),
oes_t AS (
  SELECT occ_code, occ_title, {_whole('tot_emp', 'BIGINT')} AS tot_emp,
         TRY_CAST(h_mean AS DOUBLE) AS h_mean, TRY_CAST(a_mean AS DOUBLE) AS a_mean, CAST(year AS INTEGER) AS year
  FROM oes_k
),
oes_r AS (
  SELECT *, CAST(sum(tot_emp) OVER (PARTITION BY year) AS BIGINT) AS year_tot_emp,
         tot_emp / sum(tot_emp) OVER (PARTITION BY year) AS emp_share
  FROM oes_t
),
tax AS (SELECT * FROM skill_taxonomy)"""


PRELUDE = "WITH " + _ctes()


def _q(body: str, prelude: str = PRELUDE) -> str:
    """A whole query; a body that starts with a comma adds tables of its own to the prelude."""
    return prelude + "\n" + body.strip() + "\n"


# ---------------------------------------------------------------- archives

CATALOG_ARCHIVES = _q("SELECT path, dataset, t, m FROM archive_catalog")
SELECT_PERIODS = _q("SELECT dataset, t, m, path FROM chosen")

# ------------------------------------------------------------------ ingest

INGEST_POSTINGS = _q(
    """
SELECT job_id, t, m, soc, soc_name, firm, sector, sector_name, naics3, naics4, naics5, naics6,
       city, state, county, fips_state, fips_county, fips, lat, lon, msa, msa_name,
       min_salary, max_salary, min_hourly, max_hourly
FROM ip"""
)
INGEST_SKILLS = _q("SELECT job_id, t, m, s, sc, scf FROM isk")
READ_PREDICTED_WAGES = _q("SELECT source, job_id, wage_pred, wage_pred_se FROM pred")

# ---------------------------------------------------------------- cleaning

SOC_HIERARCHY = _q("SELECT job_id, t, m, soc, soc_name, soc6, soc4, soc2 FROM soc_p")
EXCLUDE_MILITARY = _q("SELECT job_id, t, m, soc, soc_name, soc6, soc4, soc2 FROM mil_p")
POSTINGS_WITH_EMPLOYER = _q("SELECT job_id, t, m, firm FROM ip WHERE firm IS NOT NULL")
POSTINGS_WITH_COUNTY = _q("SELECT job_id, t, m, fips, fips_state, fips_county FROM ip WHERE fips IS NOT NULL")
NAICS_HIERARCHY = _q(
    "SELECT job_id, t, m, naics3, CAST(substr(CAST(naics3 AS VARCHAR), 1, 2) AS INTEGER) AS naics2 "
    "FROM ip WHERE naics3 IS NOT NULL"
)
EXCLUDE_NAICS_SECTORS = _q(
    """
SELECT * FROM (
  SELECT job_id, t, m, naics3, CAST(substr(CAST(naics3 AS VARCHAR), 1, 2) AS INTEGER) AS naics2
  FROM ip WHERE naics3 IS NOT NULL
) WHERE naics2 <> 92"""
)

_OCC_TYPE = """CASE
    WHEN soc LIKE '11%' THEN 'is_top_manager'
    WHEN regexp_matches(substr(soc, 1, 2), '^[0-9]{2}$') AND CAST(substr(soc, 1, 2) AS INTEGER) BETWEEN 13 AND 31
      THEN 'is_professional'
    WHEN regexp_matches(substr(soc, 1, 2), '^[0-9]{2}$') AND CAST(substr(soc, 1, 2) AS INTEGER) BETWEEN 33 AND 54
         AND contains(soc, '-10') THEN 'is_middle_manager'
    ELSE 'other' END"""
CLASSIFY_OCCUPATION = _q(f"SELECT job_id, t, m, soc, {_OCC_TYPE} AS occ_type FROM ip WHERE soc IS NOT NULL")

# ------------------------------------------------------------------ skills

POSTING_SKILL_BREADTH = _q("SELECT job_id, t, m, s, sc, scf, s_n, sc_n, scf_n FROM brd")
POSTING_SKILL_FACT = _q(
    """
SELECT job_id, t, m, soc, soc_name, soc6, soc4, soc2, naics3, naics2, firm, fips,
       s, sc, scf, s_n, sc_n, scf_n
FROM fact"""
)
SKILL_CLUSTER_CONFLICTS = _q(
    """
SELECT s, CAST(count(DISTINCT sc) AS BIGINT) AS n_clusters,
       list_sort(list(DISTINCT sc) FILTER (WHERE sc IS NOT NULL)) AS clusters,
       CAST(count(*) AS BIGINT) AS n_rows
FROM isk GROUP BY s HAVING count(DISTINCT sc) >= 2"""
)
POSTING_SKILL_LISTS = _q("SELECT job_id, t, m, list_sort(list(lower(s))) AS skills FROM isk GROUP BY job_id, t, m")
UNMATCHED_POSTINGS_AND_SKILLS = _q(
    """
SELECT pr.t, pr.m,
  CAST((SELECT count(*) FROM ip p WHERE p.t = pr.t AND p.m = pr.m AND NOT EXISTS (
      SELECT 1 FROM isk s WHERE s.t = p.t AND s.m = p.m AND s.job_id = p.job_id)) AS BIGINT) AS postings_without_skills,
  CAST((SELECT count(*) FROM isk s WHERE s.t = pr.t AND s.m = pr.m AND NOT EXISTS (
      SELECT 1 FROM ip p WHERE s.t = p.t AND s.m = p.m AND s.job_id = p.job_id)) AS BIGINT) AS skills_without_posting
FROM (SELECT DISTINCT t, m FROM ip UNION SELECT DISTINCT t, m FROM isk) pr"""
)
SKILLS_WITH_TAXONOMY = _q(
    """
SELECT b.job_id, b.t, b.m, b.s, b.sc, b.scf, b.s_n, b.sc_n, b.scf_n,
       x.num_social_skills, x.skill_type, x.is_software
FROM brd b JOIN tax x ON b.s = x.skill"""
)
TAXONOMY_COVERAGE = _q(
    """
SELECT t, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(x.skill) AS BIGINT) AS matched,
       CAST(count(*) FILTER (WHERE x.num_social_skills > 0) AS BIGINT) AS tagged,
       count(x.skill) / count(*) AS matched_share
FROM isk s LEFT JOIN tax x ON s.s = x.skill GROUP BY t"""
)

_NORM = f"""array_to_string(list_filter(
    list_filter(regexp_split_to_array(lower(employer), '[, \\t\\n\\x0B\\f\\r]+'), lambda w: w <> ''),
    lambda w, i: i = 1 OR NOT (replace(w, '.', '') IN ({", ".join("'" + f + "'" for f in LEGAL_FORMS)})
                               OR w IN ({", ".join("'" + f + "'" for f in LEGAL_FORMS_EXACT)}))), ' ')"""
EMPLOYER_NAMES_NORMALIZED = _q(
    f"""
SELECT employer, {_NORM} AS firm_norm
FROM (SELECT DISTINCT {_mt('employer')} AS employer FROM job_postings) e
WHERE employer IS NOT NULL"""
)
NORMALIZED_EMPLOYER_SKILL_COUNTS = _q(
    f"""
SELECT p.firm_norm, p.t, k.s, CAST(count(*) AS BIGINT) AS n
FROM (SELECT t, m, job_id, {_NORM.replace('employer', 'firm')} AS firm_norm FROM ip WHERE firm IS NOT NULL) p
JOIN isk k ON p.t = k.t AND p.m = k.m AND p.job_id = k.job_id
GROUP BY p.firm_norm, p.t, k.s"""
)

# ------------------------------------------------------------------ panels

_CELL_NN = "naics3 IS NOT NULL AND soc6 IS NOT NULL AND t IS NOT NULL"


def _summary_cols(prefix_cols: str, extra: str = "") -> str:
    stats = ", ".join(
        f"avg({x}) AS {x}_mean, stddev_samp({x}) AS {x}_std, CAST(median({x}) AS DOUBLE) AS {x}_median"
        for x in ("s_n", "sc_n", "scf_n")
    )
    return f"{prefix_cols}, CAST(count(*) AS BIGINT) AS n_rows, {stats}{extra}"


SKILL_COUNTS = _q(f"SELECT naics3, soc6, t, s, CAST(count(*) AS BIGINT) AS n FROM fact WHERE {_CELL_NN} AND s IS NOT NULL GROUP BY ALL")
CLUSTER_COUNTS = _q(
    f"SELECT naics3, soc6, t, sc, CAST(count(DISTINCT job_id) AS BIGINT) AS n FROM fact WHERE {_CELL_NN} AND sc IS NOT NULL GROUP BY ALL"
)
FAMILY_COUNTS = _q(
    f"SELECT naics3, soc6, t, scf, CAST(count(DISTINCT job_id) AS BIGINT) AS n FROM fact WHERE {_CELL_NN} AND scf IS NOT NULL GROUP BY ALL"
)
SKILL_WEIGHTS = _q(f"SELECT naics3, soc6, t, s, sum(1.0 / s_n) AS weight FROM fact WHERE {_CELL_NN} AND s IS NOT NULL GROUP BY ALL")
CLUSTER_WEIGHTS = _q(
    f"SELECT naics3, soc6, t, sc, sum(1.0 / sc_n) AS weight FROM fact WHERE {_CELL_NN} AND sc IS NOT NULL GROUP BY ALL"
)
FAMILY_WEIGHTS = _q(
    f"SELECT naics3, soc6, t, scf, sum(1.0 / scf_n) AS weight FROM fact WHERE {_CELL_NN} AND scf IS NOT NULL GROUP BY ALL"
)
CELL_SUMMARY = _q(f"SELECT {_summary_cols('naics3, soc6, t')} FROM fact WHERE {_CELL_NN} GROUP BY naics3, soc6, t")
YEAR_SUMMARY = _q(f"SELECT {_summary_cols('t')} FROM fact GROUP BY t")
SKILL_DEMAND = _q(
    f"SELECT naics3, soc6, t, s, CAST(count(*) AS BIGINT) AS n, sum(1.0 / s_n) AS weight "
    f"FROM fact WHERE {_CELL_NN} AND s IS NOT NULL GROUP BY ALL"
)
TOP_SKILLS_PER_CELL = _q(
    f"""
SELECT naics3, soc6, t, CAST(rank AS INTEGER) AS rank, s, n FROM (
  SELECT *, row_number() OVER (PARTITION BY naics3, soc6, t ORDER BY n DESC, s ASC) AS rank
  FROM (SELECT naics3, soc6, t, s, CAST(count(*) AS BIGINT) AS n FROM fact WHERE {_CELL_NN} AND s IS NOT NULL GROUP BY ALL)
) WHERE rank <= 5"""
)
ORDERED_SKILL_COUNTS = _q(
    f"""
SELECT CAST(row_number() OVER (ORDER BY t, naics3, soc6, s) AS BIGINT) AS position, naics3, soc6, t, s, n
FROM (SELECT naics3, soc6, t, s, CAST(count(*) AS BIGINT) AS n FROM fact WHERE {_CELL_NN} AND s IS NOT NULL GROUP BY ALL)"""
)

# ---------------------------------------------------------- stacked panels


def _stacked(dims: list[str], fact_cte: str, time: list[str] = ("t",), cell_extra=(), year_extra=(),
             cell_mean_only=(), where_t: str = "") -> str:
    """The eight panels of a fact, stacked as (panel, dims, time, item, measure, value)."""
    time = list(time)
    keys = ", ".join([*dims, *time])
    nn = " AND ".join(f"{k} IS NOT NULL" for k in [*dims, *time])
    null_dims = ", ".join(f"NULL AS {d}" for d in dims)

    def stats(extra_ms, extra_mo):
        names = ["n_rows"] + [f"{x}_{s}" for x in ("s_n", "sc_n", "scf_n") for s in ("mean", "std", "median")]
        exprs = ["CAST(count(*) AS DOUBLE)"]
        for x in ("s_n", "sc_n", "scf_n"):
            exprs += [f"avg({x})", f"stddev_samp({x})", f"CAST(median({x}) AS DOUBLE)"]
        for x in extra_ms:
            names += [f"{x}_mean", f"{x}_std"]
            exprs += [f"avg({x})", f"stddev_samp({x})"]
        for x in extra_mo:
            names += [f"{x}_mean"]
            exprs += [f"avg({x})"]
        return names, exprs

    def level(panel, item, agg, measure):
        return (
            f"SELECT '{panel}' AS panel, {keys}, {item} AS item, '{measure}' AS measure, CAST({agg} AS DOUBLE) AS value "
            f"FROM pf WHERE {nn} AND {item} IS NOT NULL GROUP BY {keys}, {item}"
        )

    parts = [
        level("skill_counts", "s", "count(*)", "n"),
        level("cluster_counts", "sc", "count(DISTINCT job_id)", "n"),
        level("family_counts", "scf", "count(DISTINCT job_id)", "n"),
        level("skill_weights", "s", "sum(1.0 / s_n)", "weight"),
        level("cluster_weights", "sc", "sum(1.0 / sc_n)", "weight"),
        level("family_weights", "scf", "sum(1.0 / scf_n)", "weight"),
    ]
    cn, ce = stats(cell_extra, cell_mean_only)
    parts.append(
        f"SELECT 'cell_summary' AS panel, {keys}, CAST(NULL AS VARCHAR) AS item, "
        f"unnest([{', '.join(repr(n) for n in cn)}]) AS measure, unnest([{', '.join(ce)}]) AS value "
        f"FROM pf WHERE {nn} GROUP BY {keys}"
    )
    yn, ye = stats(year_extra, ())
    parts.append(
        f"SELECT 'year_summary' AS panel, {null_dims}, {', '.join(time)}, CAST(NULL AS VARCHAR) AS item, "
        f"unnest([{', '.join(repr(n) for n in yn)}]) AS measure, unnest([{', '.join(ye)}]) AS value "
        f"FROM pf GROUP BY {', '.join(time)}"
    )
    body = "\nUNION ALL\n".join(parts)
    cols = ", ".join(["panel", *dims, *time, "item", "measure", "value"])
    filt = f" WHERE {where_t}" if where_t else ""
    return PRELUDE + f",\npf AS ({fact_cte})\nSELECT {cols} FROM (\n{body}\n){filt}\n"


def _fact_from(postings: str, skills: str = "brd") -> str:
    return (
        f"SELECT p.*, b.s, b.sc, b.scf, b.s_n, b.sc_n, b.scf_n FROM ({postings}) p "
        f"JOIN {skills} b ON p.t = b.t AND p.m = b.m AND p.job_id = b.job_id"
    )


_YEARLY_FACT = "SELECT * FROM fact"
YEARLY_SKILL_PANELS = _stacked(["naics3", "soc6"], _YEARLY_FACT)
REFRESH_YEAR_PANELS = _stacked(["naics3", "soc6"], _YEARLY_FACT, where_t="t = 2016")
RESUME_YEARLY_PANELS = YEARLY_SKILL_PANELS
RELOAD_PANELS = YEARLY_SKILL_PANELS
MONTHLY_SKILL_PANELS = _stacked(["naics3", "soc6"], _YEARLY_FACT, time=["t", "m"])
OCCUPATION_SKILL_PANELS = _stacked(["soc6"], _fact_from("SELECT * FROM mil_p"))
EMPLOYER_SKILL_PANELS = _stacked(["firm"], _fact_from("SELECT * FROM ip WHERE firm IS NOT NULL"))
COUNTY_SKILL_PANELS = _stacked(["fips"], _fact_from("SELECT * FROM ip WHERE fips IS NOT NULL"))
OCCUPATION_TYPE_PANELS = _stacked(
    ["occ_type"], _fact_from(f"SELECT *, {_OCC_TYPE} AS occ_type FROM ip WHERE soc IS NOT NULL")
)
SECTOR_SKILL_PANELS = _stacked(["naics2", "soc2"], _YEARLY_FACT)
METRO_SKILL_PANELS = _stacked(["msa"], _fact_from("SELECT * FROM ip"))
SOCIAL_SKILL_PANELS = _stacked(
    ["naics3", "soc6"],
    _fact_from(
        "SELECT * FROM fact_p",
        "(SELECT * FROM brd WHERE s IN (SELECT skill FROM tax WHERE num_social_skills > 0))",
    ),
)

_ADV_CLEAN = """
  SELECT *, CAST(substr(CAST(naics3 AS VARCHAR), 1, 2) AS INTEGER) AS naics2 FROM (
    SELECT * REPLACE (coalesce(soc_name, 'nan') AS soc_name),
           replace(soc, '-', '') AS soc6, substr(replace(soc, '-', ''), 1, 2) AS soc2
    FROM {src} WHERE soc IS NOT NULL
  ) WHERE soc2 <> '55' AND naics3 IS NOT NULL"""
ADVERTISED_WAGE_PANELS = _stacked(
    ["naics3", "soc6"],
    _fact_from(_ADV_CLEAN.format(src="adv")),
    cell_extra=("wage_a", "wage_h"),
    year_extra=("wage_a", "wage_h"),
)
_PREDICTED = """
  SELECT p.* FROM ip p
  JOIN (SELECT job_id FROM pred WHERE source = 'a') a ON p.job_id = a.job_id
  JOIN (SELECT job_id FROM pred WHERE source = 'b') b ON p.job_id = b.job_id"""
PREDICTED_WAGE_PANELS = _stacked(["naics3", "soc6"], _fact_from(_ADV_CLEAN.format(src=f"({_PREDICTED})")))
_OES_POSTINGS = """
  SELECT *, CAST(substr(CAST(naics3 AS VARCHAR), 1, 2) AS INTEGER) AS naics2 FROM (
    SELECT p.*, o.a_mean * o.emp_share AS wage_a_weighted, o.h_mean * o.emp_share AS wage_h_weighted
    FROM mil_p p JOIN oes_r o ON p.soc = o.occ_code AND p.t = o.year
  ) WHERE naics3 IS NOT NULL"""
OES_WAGE_PANELS = _stacked(
    ["naics3", "soc6"],
    _fact_from(_OES_POSTINGS),
    cell_mean_only=("wage_a_weighted", "wage_h_weighted"),
    year_extra=("wage_a_weighted", "wage_h_weighted"),
)

# ------------------------------------------------------------- survey wages

OES_DETAIL_ROWS = _q(
    "SELECT year, occ_code, occ_title, grp, occ_group, tot_emp, h_mean, a_mean, h_median, a_median FROM oes_d"
)
OES_DROP_SUPPRESSED = _q(
    "SELECT year, occ_code, occ_title, grp, occ_group, tot_emp, h_mean, a_mean, h_median, a_median FROM oes_k"
)
OES_REFRESH = _q("SELECT occ_code, occ_title, tot_emp, h_mean, a_mean, year, year_tot_emp, emp_share FROM oes_r")
OES_COVERAGE = _q(
    "SELECT year, CAST(sum(tot_emp) AS BIGINT) AS tot_emp_sum, CAST(count(tot_emp) AS BIGINT) AS occupations "
    "FROM oes_r GROUP BY year"
)
POSTINGS_WITH_OES_WAGES = _q(
    """
SELECT p.job_id, p.t, p.m, p.soc, p.soc6, o.a_mean, o.h_mean, o.emp_share,
       o.a_mean * o.emp_share AS wage_a_weighted, o.h_mean * o.emp_share AS wage_h_weighted
FROM mil_p p JOIN oes_r o ON p.soc = o.occ_code AND p.t = o.year"""
)

# ---------------------------------------------------------- advertised wages

ADVERTISED_WAGES = _q("SELECT job_id, t, m, soc, naics3, wage_a, wage_h FROM adv")
_WAGE_FACT = f"SELECT * FROM ({_fact_from(_ADV_CLEAN.format(src='adv'))})"
CELL_WAGE_SUMMARY = _q(
    f"""
SELECT {_summary_cols('naics3, soc6, t', ', avg(wage_a) AS wage_a_mean, stddev_samp(wage_a) AS wage_a_std, avg(wage_h) AS wage_h_mean, stddev_samp(wage_h) AS wage_h_std')}
FROM ({_WAGE_FACT}) WHERE {_CELL_NN} GROUP BY naics3, soc6, t"""
)
YEAR_WAGE_SUMMARY = _q(
    f"""
SELECT {_summary_cols('t', ', avg(wage_a) AS wage_a_mean, stddev_samp(wage_a) AS wage_a_std, avg(wage_h) AS wage_h_mean, stddev_samp(wage_h) AS wage_h_std')}
FROM ({_WAGE_FACT}) GROUP BY t"""
)
POSTINGS_WITH_PREDICTIONS = _q(
    """
SELECT p.job_id, p.t, p.m, p.soc, p.naics3, a.wage_pred AS wage_pred_a, b.wage_pred AS wage_pred_b,
       b.wage_pred_se AS wage_pred_b_se
FROM ip p
JOIN (SELECT * FROM pred WHERE source = 'a') a ON p.job_id = a.job_id
JOIN (SELECT * FROM pred WHERE source = 'b') b ON p.job_id = b.job_id"""
)
SKILL_WAGE_MEANS = _q(
    """
SELECT b.t, b.s, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT b.job_id) AS BIGINT) AS postings,
       avg(a.wage_a) AS wage_a_mean, stddev_samp(a.wage_a) AS wage_a_std, avg(a.wage_h) AS wage_h_mean
FROM adv a JOIN brd b ON a.t = b.t AND a.m = b.m AND a.job_id = b.job_id
GROUP BY b.t, b.s"""
)
PREDICTED_VS_ADVERTISED_WAGES = _q(
    """
SELECT replace(p.soc, '-', '') AS soc6, p.t, CAST(count(*) AS BIGINT) AS n_rows,
       avg(coalesce((p.min_salary + p.max_salary) / 2, p.min_salary, p.max_salary)) AS wage_a_mean,
       avg(a.wage_pred) AS pred_a_mean, avg(b.wage_pred) AS pred_b_mean
FROM ip p
JOIN (SELECT * FROM pred WHERE source = 'a') a ON p.job_id = a.job_id
JOIN (SELECT * FROM pred WHERE source = 'b') b ON p.job_id = b.job_id
WHERE p.soc IS NOT NULL
GROUP BY replace(p.soc, '-', ''), p.t"""
)
OES_VS_ADVERTISED_WAGES = _q(
    """
SELECT a.soc, a.t, a.postings, a.wage_a_mean, o.a_mean, a.wage_a_mean / o.a_mean AS ratio
FROM (SELECT soc, t, CAST(count(*) AS BIGINT) AS postings, avg(wage_a) AS wage_a_mean
      FROM adv WHERE soc IS NOT NULL GROUP BY soc, t) a
JOIN (SELECT occ_code, year, avg(a_mean) AS a_mean FROM oes_r GROUP BY occ_code, year) o
  ON a.soc = o.occ_code AND a.t = o.year"""
)

# ----------------------------------------------------------------- moments

_WAGE_ROWS = "SELECT *, substr(soc, 1, 2) AS soc2 FROM adv WHERE soc IS NOT NULL"
GROUP_MOMENTS = _q(
    f"""
SELECT soc2, t, CAST(count(wage_a) AS BIGINT) AS n, avg(wage_a) AS mean, var_pop(wage_a) * count(wage_a) AS m2
FROM ({_WAGE_ROWS}) GROUP BY soc2, t"""
)
MERGE_MOMENTS = GROUP_MOMENTS
STREAMING_WAGE_MOMENTS = GROUP_MOMENTS
FINALIZE_MOMENTS = _q(
    f"""
SELECT soc2, t, n, CASE WHEN n > 0 THEN mean END AS mean,
       CASE WHEN n = 1 THEN 0.0 WHEN n > 1 THEN sqrt(m2 / n) END AS std_pop,
       CASE WHEN n = 1 THEN 0.0 WHEN n > 1 THEN sqrt(m2 / (n - 1)) END AS std_samp
FROM (SELECT soc2, t, CAST(count(wage_a) AS BIGINT) AS n, avg(wage_a) AS mean,
             var_pop(wage_a) * count(wage_a) AS m2
      FROM ({_WAGE_ROWS}) GROUP BY soc2, t)"""
)
RUNNING_MOMENTS = _q(
    f"""
SELECT soc2, t, m, job_id, wage_a,
       CAST(count(wage_a) OVER w AS BIGINT) AS n, avg(wage_a) OVER w AS mean,
       var_pop(wage_a) OVER w * count(wage_a) OVER w AS m2
FROM ({_WAGE_ROWS})
WINDOW w AS (PARTITION BY soc2 ORDER BY t, m, job_id, wage_a ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
)

# ---------------------------------------------------------------- analyses

SKILL_SHARE_BY_OCCUPATION = _q(
    """
SELECT a.soc2, a.t, a.scf, a.postings, c.cell_postings, a.postings / c.cell_postings AS share
FROM (SELECT soc2, t, scf, CAST(count(DISTINCT job_id) AS BIGINT) AS postings FROM fact
      WHERE scf IS NOT NULL GROUP BY soc2, t, scf) a
JOIN (SELECT soc2, t, CAST(count(DISTINCT job_id) AS BIGINT) AS cell_postings FROM fact GROUP BY soc2, t) c
  ON a.soc2 = c.soc2 AND a.t = c.t"""
)
SKILL_GROWTH_YOY = _q(
    """
SELECT w.t, w.s, w.weight, p.weight AS prev_weight, w.weight / p.weight - 1 AS growth
FROM (SELECT t, s, sum(1.0 / s_n) AS weight FROM fact GROUP BY t, s) w
LEFT JOIN (SELECT t, s, sum(1.0 / s_n) AS weight FROM fact GROUP BY t, s) p ON p.t = w.t - 1 AND p.s = w.s"""
)
CLUSTER_GROWTH_YOY = _q(
    """
SELECT w.level, w.item, w.t, w.weight, p.weight AS prev_weight, w.weight / p.weight - 1 AS growth
FROM (SELECT 'sc' AS level, sc AS item, t, sum(1.0 / sc_n) AS weight FROM fact WHERE sc IS NOT NULL GROUP BY sc, t
      UNION ALL
      SELECT 'scf', scf, t, sum(1.0 / scf_n) FROM fact WHERE scf IS NOT NULL GROUP BY scf, t) w
LEFT JOIN (SELECT 'sc' AS level, sc AS item, t, sum(1.0 / sc_n) AS weight FROM fact WHERE sc IS NOT NULL GROUP BY sc, t
           UNION ALL
           SELECT 'scf', scf, t, sum(1.0 / scf_n) FROM fact WHERE scf IS NOT NULL GROUP BY scf, t) p
  ON p.level = w.level AND p.item = w.item AND p.t = w.t - 1"""
)
OCCUPATION_SKILL_TFIDF = _q(
    """
SELECT soc6, s, n, tf, idf, tf * idf AS tfidf FROM (
  SELECT x.soc6, x.s, x.n, x.n / o.no AS tf,
         ln((SELECT count(DISTINCT soc6) FROM fact) / d.ds) AS idf
  FROM (SELECT soc6, s, CAST(count(*) AS BIGINT) AS n FROM fact GROUP BY soc6, s) x
  JOIN (SELECT soc6, count(*) AS no FROM fact GROUP BY soc6) o ON x.soc6 = o.soc6
  JOIN (SELECT s, count(DISTINCT soc6) AS ds FROM fact GROUP BY s) d ON x.s = d.s
)"""
)

EMPLOYER_SKILL_CONCENTRATION = _q(
    f"""
SELECT t, s, CAST(sum(n) AS BIGINT) AS mentions, CAST(count(*) AS BIGINT) AS employers,
       CAST(sum(n) FILTER (WHERE place <= 5) AS BIGINT) AS top_mentions,
       sum(n) FILTER (WHERE place <= 5) / sum(n) AS share
FROM (SELECT *, row_number() OVER (PARTITION BY t, s ORDER BY n DESC) AS place
      FROM ({NORMALIZED_EMPLOYER_SKILL_COUNTS}))
GROUP BY t, s""",
    "",
)
NORMALIZED_EMPLOYER_PANELS = _stacked(
    ["firm_norm"], _fact_from(f"SELECT *, {_NORM.replace('employer', 'firm')} AS firm_norm FROM ip WHERE firm IS NOT NULL")
)
SKILL_TYPE_DEMAND = _q(
    """
SELECT *, weight / sum(weight) OVER (PARTITION BY naics3, soc6, t) AS share FROM (
  SELECT naics3, soc6, t, coalesce(x.skill_type, 'unmatched') AS skill_type,
         CAST(count(DISTINCT job_id) AS BIGINT) AS postings, sum(1.0 / s_n) AS weight
  FROM fact f LEFT JOIN tax x ON f.s = x.skill GROUP BY ALL)"""
)
OCCUPATION_SKILL_CHANGE = _q(
    """,
w AS (SELECT soc6, t, s, sum(1.0 / s_n) AS w FROM fact GROUP BY ALL),
sh AS (SELECT soc6, t, s, w / sum(w) OVER (PARTITION BY soc6, t) AS share FROM w),
y AS (SELECT soc6, t, lag(t) OVER (PARTITION BY soc6 ORDER BY t) AS prev_t FROM (SELECT DISTINCT soc6, t FROM sh)),
cur AS (SELECT sh.*, prev_t FROM sh JOIN y USING (soc6, t) WHERE prev_t IS NOT NULL),
old AS (SELECT y.soc6, y.t, y.prev_t, sh.s, sh.share FROM y JOIN sh ON sh.soc6 = y.soc6 AND sh.t = y.prev_t)
SELECT soc6, t, prev_t, round(sum(abs(coalesce(cur.share, 0) - coalesce(old.share, 0))) / 2, 9) AS change,
       CAST(count(*) FILTER (WHERE old.share IS NULL) AS BIGINT) AS skills_gained,
       CAST(count(*) FILTER (WHERE cur.share IS NULL) AS BIGINT) AS skills_lost
FROM cur FULL JOIN old USING (soc6, t, prev_t, s) GROUP BY ALL"""
)
SKILL_WAGE_PREMIUM = _q(
    """,
p AS (SELECT row_number() OVER () AS id, t, m, job_id, soc, ln(wage_a) AS pay FROM adv WHERE soc IS NOT NULL AND wage_a > 0),
h AS (SELECT DISTINCT p.id, soc, p.t, k.s, pay FROM p JOIN isk k ON p.t = k.t AND p.m = k.m AND p.job_id = k.job_id),
c AS (SELECT DISTINCT soc, t, s FROM h),
g AS (SELECT c.soc, c.t, c.s, avg(p.pay) FILTER (WHERE h.id IS NOT NULL) - avg(p.pay) FILTER (WHERE h.id IS NULL) AS gap, count(h.id) AS n
      FROM c JOIN p ON p.soc = c.soc AND p.t = c.t LEFT JOIN h ON h.id = p.id AND h.s = c.s
      GROUP BY ALL HAVING count(*) > count(h.id))
SELECT s, round(sum(gap * n) / sum(n), 9) AS premium, CAST(sum(n) AS BIGINT) AS postings, CAST(count(*) AS BIGINT) AS cells
FROM g GROUP BY s"""
)
EMPLOYMENT_WEIGHTED_SKILL_DEMAND = _q(
    """,
e AS (SELECT occ_code, year, sum(emp_share) AS e FROM oes_r GROUP BY ALL HAVING sum(emp_share) > 0),
k AS (SELECT f.soc, f.t, f.s, f.job_id, e FROM fact f JOIN e ON f.soc = occ_code AND f.t = year),
o AS (SELECT soc, t, e, count(DISTINCT job_id) AS n FROM k GROUP BY ALL),
a AS (SELECT soc, t, s, count(DISTINCT job_id) AS n FROM k GROUP BY ALL)
SELECT a.t, a.s, sum(o.e * a.n / o.n) / (SELECT sum(e) FROM o x WHERE x.t = a.t) AS demand,
       (SELECT count(DISTINCT job_id) FROM k x WHERE x.t = a.t AND x.s = a.s)
         / (SELECT count(DISTINCT job_id) FROM k x WHERE x.t = a.t) AS raw_share
FROM a JOIN o ON a.soc = o.soc AND a.t = o.t GROUP BY a.t, a.s"""
)
RELATED_OCCUPATIONS = _q(
    f"""
WITH v AS MATERIALIZED ({OCCUPATION_SKILL_TFIDF}),
q AS (SELECT soc6, sum(tfidf * tfidf) AS q FROM v GROUP BY soc6),
r AS (SELECT a.soc6, b.soc6 AS related_soc6, round(sum(a.tfidf * b.tfidf) / sqrt(any_value(qa.q) * any_value(qb.q)), 9) AS similarity
      FROM v a JOIN v b ON a.s = b.s AND a.soc6 <> b.soc6 JOIN q qa ON qa.soc6 = a.soc6 JOIN q qb ON qb.soc6 = b.soc6
      WHERE qa.q > 0 AND qb.q > 0 GROUP BY ALL)
SELECT soc6, CAST(row_number() OVER (PARTITION BY soc6 ORDER BY similarity DESC, related_soc6) AS INTEGER) AS rank,
       related_soc6, similarity
FROM r WHERE similarity > 0 QUALIFY rank <= 5""",
    "",
)

SKILL_DEMAND_SHIFT_SHARE = _q(
    """,
w AS (SELECT t, soc6 AS o, s, sum(1.0 / s_n) AS w FROM fact GROUP BY ALL),
o AS (SELECT t, o, sum(w) AS wo, sum(w) / (SELECT sum(w) FROM w x WHERE x.t = w.t) AS e FROM w GROUP BY t, o),
y AS (SELECT t, lag(t) OVER (ORDER BY t) AS prev_t FROM (SELECT DISTINCT t FROM w)),
k AS (SELECT DISTINCT y.t, y.prev_t, w.o, w.s FROM y JOIN w ON w.t = y.t OR w.t = y.prev_t WHERE prev_t IS NOT NULL),
v AS (SELECT k.*, coalesce(a.e, 0) AS e1, coalesce(b.e, 0) AS e0,
        coalesce(wa.w, 0) / a.wo AS q1, coalesce(wb.w, 0) / b.wo AS q0
      FROM k LEFT JOIN o a ON a.t = k.t AND a.o = k.o LEFT JOIN o b ON b.t = k.prev_t AND b.o = k.o
      LEFT JOIN w wa ON wa.t = k.t AND wa.o = k.o AND wa.s = k.s
      LEFT JOIN w wb ON wb.t = k.prev_t AND wb.o = k.o AND wb.s = k.s),
p AS (SELECT *, coalesce(q1, q0) AS p1, coalesce(q0, q1) AS p0 FROM v)
SELECT t, s, prev_t, round(sum(p1 * e1) - sum(p0 * e0), 12) AS change,
       round(sum((p1 - p0) * (e1 + e0) / 2), 12) AS "within", round(sum((e1 - e0) * (p1 + p0) / 2), 12) AS "between"
FROM p GROUP BY t, s, prev_t"""
)
SKILL_TREND_BREAKS = _q(
    """,
y AS (SELECT t, sum(1.0 / s_n) AS w FROM fact GROUP BY t),
g AS (SELECT y.t, k.s, coalesce(w.w, 0) / y.w AS v FROM y CROSS JOIN (SELECT DISTINCT s FROM fact) k
      LEFT JOIN (SELECT t, s, sum(1.0 / s_n) AS w FROM fact GROUP BY ALL) w ON w.t = y.t AND w.s = k.s),
b AS (SELECT t AS b FROM y WHERE (SELECT count(*) FROM y x WHERE x.t < y.t) >= 3 AND (SELECT count(*) FROM y x WHERE x.t >= y.t) >= 3),
l AS (SELECT s, b, g.t >= b AS later, regr_slope(v, t) AS k, avg(v) AS mv, avg(t) AS mt FROM g CROSS JOIN b GROUP BY ALL),
e AS (SELECT s, b, sum(power(v - mv - k * (g.t - mt), 2)) AS two, max(k) FILTER (WHERE NOT later) AS k0, max(k) FILTER (WHERE later) AS k1
      FROM g JOIN l USING (s) WHERE later = (g.t >= b) GROUP BY s, b),
a AS (SELECT s, regr_slope(v, t) AS k, avg(v) AS mv, avg(t) AS mt FROM g GROUP BY s),
o AS (SELECT s, sum(power(v - mv - k * (t - mt), 2)) AS one FROM g JOIN a USING (s) GROUP BY s)
SELECT s, b AS break_year, round(k0, 12) AS slope_before, round(k1, 12) AS slope_after, round(1 - two / one, 9) AS gain
FROM e JOIN o USING (s) WHERE one >= 1e-24
QUALIFY row_number() OVER (PARTITION BY s ORDER BY round(two, 24), b) = 1"""
)
_MEANS = """
s{n} AS (SELECT s, avg(v) AS v FROM r JOIN o{n} USING (soc6) GROUP BY s),
o{m} AS (SELECT soc6, avg(v) AS v FROM r JOIN s{n} USING (s) GROUP BY soc6),"""
OCCUPATION_COMPLEXITY = _q(
    """,
c AS (SELECT soc6, s, count(*) AS n FROM fact GROUP BY ALL),
r AS MATERIALIZED (SELECT soc6, s FROM c WHERE n * (SELECT sum(n) FROM c) >= (SELECT sum(n) FROM c x WHERE x.soc6 = c.soc6) * (SELECT sum(n) FROM c x WHERE x.s = c.s)),
o0 AS (SELECT soc6, count(*) AS v FROM r GROUP BY soc6),"""
    + "".join(_MEANS.format(n=n, m=n + 1) for n in range(5))
    + """
f AS (SELECT 'occupation' AS kind, soc6 AS item, v FROM o5
      UNION ALL SELECT 'skill', s, avg(v) FROM r JOIN o5 USING (soc6) GROUP BY s)
SELECT kind, item, round(coalesce((v - avg(v) OVER k) / nullif(stddev_pop(v) OVER k, 0), 0), 6) AS score
FROM f WINDOW k AS (PARTITION BY kind)"""
)
VACANCY_SPELLS = _q(
    """,
l AS (SELECT DISTINCT job_id, t * 12 + m - 1 AS i FROM ip WHERE job_id IS NOT NULL),
g AS (SELECT *, CASE WHEN i - lag(i) OVER (PARTITION BY job_id ORDER BY i) <= 2 THEN 0 ELSE 1 END AS new FROM l),
n AS (SELECT *, sum(new) OVER (PARTITION BY job_id ORDER BY i) AS spell FROM g)
SELECT job_id, make_date(min(i) // 12, min(i) % 12 + 1, 1) AS first_month, make_date(max(i) // 12, max(i) % 12 + 1, 1) AS last_month,
       CAST(max(i) - min(i) + 1 AS INTEGER) AS months, max(i) = (SELECT max(i) FROM l) AS still_open
FROM n GROUP BY job_id, spell"""
)
LABOR_MARKET_CONCENTRATION = _q(
    f"""
SELECT soc6, msa, t, CAST(count(*) AS BIGINT) AS employers, CAST(sum(n) AS BIGINT) AS postings, sum(n * n) / (sum(n) * sum(n)) AS hhi
FROM (SELECT soc6, msa, t, {_NORM.replace('employer', 'firm')} AS firm_norm, count(DISTINCT job_id) AS n
      FROM mil_p WHERE job_id IS NOT NULL AND firm IS NOT NULL AND msa IS NOT NULL GROUP BY ALL)
GROUP BY soc6, msa, t"""
)
POSTINGS_WITH_LATEST_OES_WAGES = _q(
    """
SELECT p.job_id, p.t, p.m, p.soc, o.year AS survey_year, o.a_mean, o.h_mean, o.emp_share
FROM mil_p p JOIN oes_r o ON p.soc = o.occ_code
WHERE o.year = (SELECT max(year) FROM oes_r x WHERE x.occ_code = p.soc AND x.year <= p.t)"""
)
EMPLOYER_NAME_TYPOS = _q(
    f""",
n AS (SELECT {_NORM.replace('employer', 'firm')} AS a, CAST(count(*) AS BIGINT) AS n FROM ip WHERE firm IS NOT NULL GROUP BY ALL),
m AS (SELECT x.a, y.a AS b FROM n x JOIN n y ON y.n >= 10 * x.n AND length(x.a) >= 8 AND abs(length(x.a) - length(y.a)) <= 1
      WHERE damerau_levenshtein(x.a, y.a) <= 4  -- of bytes; characters have up to four
        AND len(list_filter(range(greatest(length(x.a), length(y.a))), lambda i: CASE length(x.a) - length(y.a)
          WHEN 1 THEN left(x.a, i) || substr(x.a, i + 2) = y.a
          WHEN -1 THEN left(y.a, i) || substr(y.a, i + 2) = x.a
          ELSE (left(x.a, i) = left(y.a, i) AND substr(x.a, i + 2) = substr(y.a, i + 2))
            OR left(x.a, i) || substr(x.a, i + 2, 1) || substr(x.a, i + 1, 1) || substr(x.a, i + 3) = y.a END)) > 0
      QUALIFY row_number() OVER (PARTITION BY x.a ORDER BY y.n DESC, y.a) = 1)
SELECT n.a AS firm_norm, coalesce(m4.b, m3.b, m2.b, m1.b, n.a) AS firm_group, n AS postings
FROM n LEFT JOIN m m1 ON m1.a = n.a LEFT JOIN m m2 ON m2.a = m1.b LEFT JOIN m m3 ON m3.a = m2.b LEFT JOIN m m4 ON m4.a = m3.b"""
)

# Streaming jobs end in the same tables as their batch counterparts.
STREAMING_POSTING_INGEST = INGEST_POSTINGS
STREAMING_SKILL_COUNTS = SKILL_COUNTS


def reference_sql() -> dict[str, str]:
    """All reference queries, keyed by job name."""
    return {
        name.lower(): value
        for name, value in globals().items()
        if name.isupper() and not name.startswith("_") and name != "PRELUDE" and isinstance(value, str)
    }

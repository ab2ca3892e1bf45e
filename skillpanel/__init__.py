"""Skill-demand panels from job-posting deliveries, built on Spark DataFrames.

The library turns monthly files of job postings and of the skills each posting
asks for into long-format panels of skill demand (counts, posting-weighted
counts and breadth statistics) by any combination of occupation, industry,
employer and location, per year or month. Side modules attach advertised,
predicted and survey (OES) wages, keep mergeable wage moments, and run the
same jobs incrementally on streams.

Layout:

* ``sources``   -- reading deliveries, landing conformed tables, panel files.
* ``functions`` -- column expressions (missing tokens, text cleaning, codes).
* ``operators`` -- DataFrame -> DataFrame steps: cleaning, joins, panels,
  wages, survey tables, moments, analyses, the wage model.
* ``plans``     -- composite jobs and one entry function per job taking
  ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming versions of ingest and aggregation.
"""

from skillpanel.spec import PanelSpec

__all__ = ["PanelSpec"]

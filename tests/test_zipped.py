"""Zipped Latin-1 monthly files: write real archives, read them back."""

import csv
import io
import os
import zipfile

from pyspark.sql import functions as F

from skillpanel.sources import catalog as cat
from skillpanel.sources.delivery import Delivery
from skillpanel.sources.postings import VENDOR_POSTING_COLUMNS, conform_postings
from skillpanel.sources.skills import VENDOR_SKILL_COLUMNS, conform_skills
from skillpanel.sources.zipped import read_zipped_lines
from tests.helpers import same_rows


def _text(v):
    if v is None:
        return ""
    if isinstance(v, float):
        return repr(v)
    return str(v)


def write_archive(path, header, rows):
    """One zip holding one Latin-1 tab-separated file with a header."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    buf = io.StringIO()
    writer = csv.writer(buf, delimiter="\t", quoting=csv.QUOTE_MINIMAL, lineterminator="\n")
    writer.writerow(header)
    for r in rows:
        writer.writerow([_text(v) for v in r])
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr(os.path.basename(path).replace(".zip", ".txt"), buf.getvalue().encode("latin-1"))


def test_zipped_delivery_round_trip(spark, small, scratch):
    delivery = Delivery(spark, small)
    chosen_all = cat.select_periods(cat.catalog_archives(delivery.archive_listing()), [2015], [1, 2])
    archives = [r.path for r in chosen_all.collect()]
    vendor_post = {v: k for k, v in VENDOR_POSTING_COLUMNS.items()}
    post_cols = [c for c in vendor_post if c in delivery.posting_lines().columns]
    # Reordered columns, as a later delivery might have them.
    post_cols = post_cols[::-1]
    for a in archives:
        if a.startswith("Main/"):
            rows = delivery.posting_lines().where(F.col("archive") == a).select(*post_cols).collect()
            # A made-up line with an accent, a quoted tab and a missing token.
            extra = {c: None for c in post_cols}
            extra.update(job_id=999000001, soc="11-1021", employer="Café\tGrün, Inc.", naics3="na")
            rows.append(tuple(extra[c] for c in post_cols))
            write_archive(f"{scratch}/{a}", [vendor_post[c] for c in post_cols], rows)
        else:
            lines = delivery.skill_lines().where(F.col("archive") == a)
            rows = lines.select("job_id", "skill", "skill_cluster", "skill_cluster_family").collect()
            write_archive(f"{scratch}/{a}", ["BGTJobId", "Skill", "SkillCluster", "SkillClusterFamily"], rows)
    # A checksum file beside the archives is not an archive.
    with open(f"{scratch}/Main/2015/postings_2015-01.zip.md5", "w") as f:
        f.write("0" * 32)

    found = cat.catalog_archives(cat.list_delivery_folder(spark, scratch))
    assert sorted(r.path for r in found.collect()) == sorted(archives)
    chosen = cat.select_periods(found, [2015], [1, 2])

    posting_lines = read_zipped_lines(cat.archives_of(chosen, "Main"), scratch, VENDOR_POSTING_COLUMNS)
    got = conform_postings(posting_lines, chosen)
    expected = conform_postings(delivery.posting_lines(), chosen)
    got_rows = [tuple(r) for r in got.collect()]
    assert same_rows([r for r in got_rows if r[0] != 999000001], [tuple(r) for r in expected.collect()])
    made_up = [r for r in got.where(F.col("job_id") == 999000001).collect()][0]
    assert made_up.firm == "Café\tGrün, Inc." and made_up.naics3 is None

    skill_lines = read_zipped_lines(cat.archives_of(chosen, "Skill"), scratch, VENDOR_SKILL_COLUMNS)
    assert same_rows(
        [tuple(r) for r in conform_skills(skill_lines, chosen).collect()],
        [tuple(r) for r in conform_skills(delivery.skill_lines(), chosen).collect()],
    )

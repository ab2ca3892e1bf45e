"""Studies without reference SQL, or with rare cases, on small made-up rows."""

import random
from itertools import combinations

from skillpanel.operators import bundles, employer_names, trends, vacancies


def test_bundles_are_those_of_all_sets(spark):
    rng = random.Random(6)
    baskets = {j: {s for s in "abcdef" if rng.random() < 0.4} | {"é"} for j in range(60)}
    rows = [(j, s) for j, skills in baskets.items() for s in skills] * 2  # every line twice
    found = bundles.skill_bundles(spark.createDataFrame(rows, "job_id long, s string"), one_in=20, min_confidence=0.5)
    wanted = {}
    for size in range(2, 8):
        for items in combinations("abcdefé", size):
            n = sum(set(items) <= b for b in baskets.values())
            for then in items:
                rest = [i for i in items if i != then]
                confidence = n / max(1, sum(set(rest) <= b for b in baskets.values()))
                if n >= 3 and confidence >= 0.5:
                    share = sum(then in b for b in baskets.values()) / len(baskets)
                    wanted[tuple(rest), then] = (n, round(confidence, 12), round(confidence / share, 12))
    got = {(tuple(r.if_skills), r.then_skill): (r.postings, round(r.confidence, 12), round(r.lift, 12)) for r in found.collect()}
    assert got == wanted and len(wanted) > 20


def test_bundles_of_nothing(spark):
    assert bundles.skill_bundles(spark.createDataFrame([], "job_id long, s string")).count() == 0


def test_misspelled_employers(spark):
    # Made-up names: a swap, a missing and a foreign letter, a chain, and names too short or too frequent.
    counts = {"Grand Hotel": 200, "Grnad Hotel": 20, "Grnad Hotl": 2, "Grand Hotél": 1, "Grand Motels": 1, "Hotel": 90, "Hotek": 1, "Grand Hostel": 50}
    rows = [(name,) for name, n in counts.items() for _ in range(n)] + [("GRAND HOTEL, Inc.",), (None,)]
    found = employer_names.employer_name_typos(spark.createDataFrame(rows, "firm string")).collect()
    assert {r.firm_norm: r.firm_group for r in found} == {
        "grand hotel": "grand hotel", "grnad hotel": "grand hotel", "grnad hotl": "grand hotel", "grand hotél": "grand hotel",
        "grand motels": "grand motels", "hotel": "hotel", "hotek": "hotek", "grand hostel": "grand hostel",
    }
    assert {r.firm_norm: r.postings for r in found}["grand hotel"] == 201


def test_spells_bridge_one_missing_month(spark):
    listed = [(1, 2015, 11), (1, 2016, 1), (1, 2016, 1), (1, 2016, 4), (2, 2016, 5), (None, 2017, 1)]
    found = vacancies.vacancy_spells(spark.createDataFrame(listed, "job_id long, t int, m int")).collect()
    assert sorted((r.job_id, str(r.first_month), str(r.last_month), r.months, r.still_open) for r in found) == [
        (1, "2015-11-01", "2016-01-01", 3, False), (1, "2016-04-01", "2016-04-01", 1, False), (2, "2016-05-01", "2016-05-01", 1, True),
    ]


def test_trends_need_six_years(spark):
    rows = [(t, "11", "SQL", 1) for t in range(2010, 2015)]
    schema = "t int, soc6 string, s string, s_n long"
    assert trends.skill_trend_breaks(spark.createDataFrame(rows, schema)).count() == 0
    rows = [(t, "11", s, 1) for t in range(2010, 2016) for s in ["SQL"] * (1 if t < 2013 else 3) + ["C"]]
    found = {r.s: r for r in trends.skill_trend_breaks(spark.createDataFrame(rows, schema)).collect()}
    assert found["SQL"].break_year == 2013 and found["SQL"].gain == 1.0 and found["SQL"].slope_after == 0.0

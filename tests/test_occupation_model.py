"""Predicting occupations from a small made-up model."""

import math
import re

from skillpanel.operators import occupation_model


def test_candidates_stay_in_the_task_of_their_posting(spark):
    postings = spark.createDataFrame(
        [(1, 2015, 1, "Nurse"), (2, 2015, 1, "nurse"), (3, 2015, 1, None), (4, 2015, 1, "Pilot"), (5, 2015, 1, "Nurse"), (5, 2015, 1, "Nurse")],
        "job_id long, t int, m int, title string",
    )
    skills = spark.createDataFrame([(1, 2015, 1, "care"), (2, 2015, 1, "code"), (2, 2015, 1, "new")], "job_id long, t int, m int, s string")
    names = spark.createDataFrame(
        [("title Nurse", "29", 0.5), ("title Nurse", "15", 0.5), ("word nurse", "29", 0.5), ("word nurse", "15", 0.5), (None, "41", 0.9), (None, "29", 0.1)],
        "name string, soc string, share double",
    )
    weights = spark.createDataFrame(
        [("29", "care", 1.0), ("15", "code", 2.0), ("29", None, -1.0), ("15", None, -1.0), ("41", None, -1.0)], "soc string, s string, weight double"
    )
    found = occupation_model.predict_occupations(postings, skills, names, weights)
    assert {r.job_id: r.soc_pred for r in found.collect()} == {1: "29", 2: "15", 3: "41", 4: "41", 5: "15"}
    assert found.count() == 5
    # Rows are dealt out by posting, and the model's by skill; never by posting and occupation.
    dealt = re.findall(r"hashpartitioning\((.*?), \d+\)", found._jdf.queryExecution().executedPlan().toString())
    assert {re.sub(r"#\d+L?", "", keys) for keys in dealt} <= {"t, m, job_id", "s"}


def test_weights_stand_at_the_places_of_their_codes(spark):
    codes = spark.createDataFrame([(0, "15"), (1, "29")], "place int, soc string")
    weights = spark.createDataFrame([("29", "care", math.pi), ("29", None, -1.0)], "soc string, s string, weight double")
    assert [tuple(r) for r in occupation_model.weights_by_skill(weights, codes).collect()] == [("care", [None, math.pi])]

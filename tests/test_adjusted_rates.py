"""Adjusted favourable rates against a plain search over all values at once."""

import random
from collections import defaultdict

import numpy as np
import pytest

from survey_mart.plans.adjusted import adjusted_favorable_rates
from survey_mart.settings import LoadSettings

SCHEMA = ("participant_id string, pulse_window_end_date string, pulse_respondent_type string, id string, "
          "responses array<struct<question_id string, is_favorable string>>")


def made_up_rows():
    rng = random.Random(8)
    rows = []
    for k in range(60):
        # Later students get other questions, so that only some questions tie the groups together.
        asked = range(0, 5) if k < 30 else range(4, 9)
        for month in ("2023-05-01", "2023-09-01")[:1 + k % 2]:
            answers = [(str(q), rng.choice(["true", "TRUE", "false"]) if k % 9 else "true") for q in asked if rng.random() < 0.8]
            rows.append((f"p{k % 50}", f"{month} 00:00:00", "Students ", f"{k}-{month}", answers))
    rows += [rows[3], rows[3][:4] + ([(q, "true") for q, _ in rows[3][4]],)]  # landed again, now all favourable
    rows += [(None, *rows[0][1:]), ("x", None, *rows[0][2:]), ("x", *rows[0][1:3], None, rows[0][4]),
             ("x", rows[0][1], "staff", "s", rows[0][4]), ("x", *rows[0][1:4], [(None, "true"), ("1", None), ("1", "no")]),
             ("x", *rows[0][1:4], None)]
    return rows


def by_hand(rows):
    """Newton steps over the values of all students and questions."""
    answers = defaultdict(bool)
    for person, ended, kind, key, given in rows:
        for question, said in given or []:
            if None not in (person, ended, key, question, said) and kind != "staff" and said.lower() in ("true", "false"):
                year = int(ended[:4]) + (ended[5:7] >= "07")
                answers[person, year, key, int(question)] |= said.lower() == "true"
    people, questions = sorted({k[:2] for k in answers}), sorted({k[3] for k in answers})
    who = np.array([people.index(k[:2]) for k in answers])
    what = np.array([len(people) + questions.index(k[3]) for k in answers])
    yes = np.array([*answers.values()], float)
    x = np.zeros(len(people) + len(questions))
    for _ in range(30):
        p = 1 / (1 + np.exp(x[what] - x[who]))
        slope, curve = -x, np.eye(len(x))
        np.add.at(slope, who, yes - p)
        np.add.at(slope, what, p - yes)
        for a, b, sign in ((who, who, 1), (what, what, 1), (who, what, -1), (what, who, -1)):
            np.add.at(curve, (a, b), sign * p * (1 - p))
        x = x + np.linalg.solve(curve, slope)
    q = x[len(people):]
    return {key: (int((who == k).sum()), int(yes[who == k].sum()), float((1 / (1 + np.exp(q - x[k]))).mean()))
            for k, key in enumerate(people)}


def test_rates_equal_a_search_over_all_values(spark):
    rows = made_up_rows()
    found = adjusted_favorable_rates(spark.createDataFrame(rows, SCHEMA), LoadSettings()).collect()
    want = by_hand(rows)
    assert len(found) == len(want)
    for r in found:
        answers, favorable, rate = want[r.participant_id, r.school_year]
        assert (r.answers, r.favorable) == (answers, favorable) and r.adjusted_rate == pytest.approx(rate, abs=1e-8)


def test_no_answers(spark):
    assert adjusted_favorable_rates(spark.createDataFrame([], SCHEMA), LoadSettings()).count() == 0

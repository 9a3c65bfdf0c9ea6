"""Identity groups, surrogate-key laws, scale-type guesses and the help-request model."""

import random
from collections import Counter
from datetime import datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

import fixtures as fx
from survey_mart import jobs, schemas
from survey_mart.operators.flatten import flatten_submissions
from survey_mart.plans import identity, inference
from survey_mart.settings import LoadSettings
from survey_mart.sources import tables
from survey_mart.sources.tables import TableFolder


def union_find(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for pid, number, email in rows:
        if pid is None:
            continue
        find(pid)
        keys = []
        if number is not None and number.strip().lstrip("+-").isdigit():
            keys.append(("n", int(number.strip())))
        if email is not None and email.strip() != "":
            keys.append(("e", email.strip().lower()))
        for k in keys:
            if k in by_key:
                a, b = find(pid), find(by_key[k])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                by_key[k] = pid
    groups = {}
    for p in parent:
        groups.setdefault(find(p), []).append(p)
    out = {}
    for members in groups.values():
        for p in members:
            out[p] = (min(members), len(members))
    return out


def test_identity_groups_match_union_find(spark):
    rng = random.Random(3)
    # Made-up participants chained through student numbers and e-mails, with odd values.
    rows = []
    for i in range(300):
        pid = f"p{rng.randint(0, 180):03d}"
        number = rng.choice([None, "", "n/a", f" {rng.randint(1, 60):04d} ", str(rng.randint(1, 60))])
        email = rng.choice([None, "", "  ", f"U{rng.randint(1, 50)}@Example.org ",
                            f"u{rng.randint(1, 50)}@example.org"])
        rows.append((pid, number, email))
    rows.append((None, "7", "x@example.org"))
    subs = [fx.submission(f"s{i}", fx.WINTER, pid, number, "2024-01-29 09:00:00", [])
            for i, (pid, number, _) in enumerate(rows)]
    subs = [s[:8] + (email,) + s[9:] for s, (_, _, email) in zip(subs, rows)]
    landed = spark.createDataFrame(subs, schemas.LANDED_SUBMISSION)
    got = {r["participant_id"]: (r["group_id"], r["group_size"])
           for r in identity.respondent_identity_groups(landed).collect()}
    want = union_find(rows)
    assert got == want
    assert max(size for _, size in got.values()) > 2


def test_surrogate_keys_follow_their_laws(spark, odd):
    keys = jobs.surrogate_keys(spark, odd)
    rows = keys.collect()
    assert len(rows) > 0
    assert len({r["surrogate_key"] for r in rows}) == len(rows)
    t = TableFolder(spark, odd)
    existing = {r[0] for r in t.dim_survey.select("survey_key").collect()} | {
        r[0] for r in t.dim_question.select("question_key").collect()}
    assert not existing & {r["surrogate_key"] for r in rows}
    again = jobs.surrogate_keys(spark, odd)
    assert Counter(tuple(r) for r in again.repartition(3).collect()) == Counter(
        tuple(r) for r in rows)
    from survey_mart.functions.keys import content_key
    probe = spark.createDataFrame([("a", None), (None, "a"), ("", None), (None, "")],
                                  "x string, y string")
    assert probe.select(content_key("k_", "x", "y")).distinct().count() == 4


def test_new_label_on_agreement_questions_is_guessed_by_co_occurrence(spark):
    extra = fx.submission("r8", fx.WINTER, "zz9", "1001", "2024-01-29 10:00:00",
                          [fx.answer("101", ["Somewhat Agree"], "true")])
    landed = spark.createDataFrame(fx.submissions() + [extra], schemas.LANDED_SUBMISSION)
    items = fx.empty_model(spark)["dim_response_item"]
    got = {r["response_orig"]: r for r in inference.infer_response_types(
        flatten_submissions(landed), items, LoadSettings()).collect()}
    assert got["Somewhat Agree"]["response_type"] == "Likert-Agreement"
    assert got["Somewhat Agree"]["method"] == "co_occurrence"
    assert got["Art"]["method"] == "none"


def test_a_longer_history_is_learned_from_in_more_tasks(spark, small, monkeypatch):
    landed = TableFolder(spark, small).pulse_responses
    monkeypatch.setattr(tables, "SUBMISSIONS_PER_TASK", 20)
    assert inference.assistance_examples(landed).rdd.getNumPartitions() == landed.count() // 20 + 1


def test_needs_assistance_scores_rank_well(spark, medium):
    scores = jobs.predict_needs_assistance(spark, medium)
    examples = inference.assistance_examples(TableFolder(spark, medium).pulse_responses)
    scored = scores.join(examples.select("id", "label", "responded_at"), "id")
    assert scored.where(F.col("responded_at") < datetime(2025, 1, 1)).count() == 0
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert scores.count() == scores.select("id").distinct().count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(scored)
    assert auc >= 0.60
    tokens = examples.select(F.explode("tokens").alias("t")).where(
        F.col("t").contains("assist")).count()
    assert tokens == 0

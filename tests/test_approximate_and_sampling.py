"""Approximate reports stay within their error bounds; the sample is reproducible."""

import math

from pyspark.sql import functions as F

from survey_mart import jobs
from survey_mart.sources.tables import TableFolder


def test_approx_distinct_within_bound(spark, medium):
    exact = {r["pulse_window_id"]: r["participants"]
             for r in jobs.participation_by_window(spark, medium).collect()}
    approx = {r["pulse_window_id"]: r["approx_participants"]
              for r in jobs.approx_distinct_respondents(spark, medium).collect()}
    assert set(exact) == set(approx)
    for w, n in exact.items():
        allowed = 0.05 * n if n >= 1000 else max(0.05 * n, 3)
        assert abs(approx[w] - n) <= allowed, (w, n, approx[w])


def test_approx_quantiles_are_values_near_the_exact_rank(spark, medium):
    staging = jobs.flatten_responses(spark, medium).where(F.col("number").isNotNull())
    values = {}
    for r in staging.select("responses_question_id", "number").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_value_quantiles(spark, medium).collect():
        vals = sorted(values[r["question_id"]])
        n = len(vals)
        assert r["answers"] == n
        for q, got in ((0.5, r["median"]), (0.9, r["p90"])):
            assert got in vals
            lo = sum(v < got for v in vals)
            hi = sum(v <= got for v in vals)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_sample_is_reproducible_and_keeps_all_copies(spark, odd):
    a = jobs.stratified_sample_submissions(spark, odd)
    b = jobs.stratified_sample_submissions(spark, odd)
    ids_a = {r["id"] for r in a.select("id").collect()}
    assert ids_a == {r["id"] for r in b.select("id").collect()}
    landed = TableFolder(spark, odd).pulse_responses
    copies = landed.where(F.col("id").isin(list(ids_a))).count()
    assert a.count() == copies
    per_window = landed.groupBy("pulse_window_id").agg(F.countDistinct("id").alias("n"))
    kept = a.groupBy(F.col("pulse_window_id").alias("w")).agg(F.countDistinct("id").alias("k"))
    joined = per_window.join(kept, per_window["pulse_window_id"].eqNullSafe(kept["w"]), "left")
    windows = joined.collect()
    outside = [(r["pulse_window_id"], r["n"], r["k"] or 0) for r in windows
               if abs((r["k"] or 0) - 0.1 * r["n"]) > 3 * math.sqrt(0.09 * r["n"]) + 1]
    # Each id is drawn independently, so a three-sigma band per window is left by chance
    # in a few windows in a thousand; many more would mean the draw is biased.
    assert len(outside) <= max(2, 0.01 * len(windows)), outside
    other = jobs.stratified_sample_submissions(spark, odd, seed=8)
    assert {r["id"] for r in other.select("id").collect()} != ids_a

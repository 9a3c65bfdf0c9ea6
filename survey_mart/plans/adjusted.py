"""Favourable shares that can be compared although students were asked different questions.

Each student and school year has a value s, each question a value q, and an answer is
favourable with chance 1 / (1 + exp(q - s)). The values are those that make the answers
likeliest, less half the sum of their squares; the maximum is unique.

Only the questions' values are held by the driver. For given ones, each student's best value
depends on that student's answers alone, so a step of the search is one pass over the
students, which returns a sum for each question.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from survey_mart.functions.calendar import school_year
from survey_mart.functions.conversions import fold, text_to_long, text_to_timestamp
from survey_mart.plans.store import scratch_root
from survey_mart.settings import LoadSettings

REMEMBERED = 10  # earlier steps that shape the next one


def student_answers(landed: DataFrame, settings: LoadSettings) -> DataFrame:
    """``(participant_id, school_year, answers)``, with numbers of answers and favourable ones by question.

    Landed copies of an answer count once; it is favourable if any copy is.
    """
    ended = text_to_timestamp("pulse_window_end_date")
    rows = landed.where(fold("pulse_respondent_type") == "students").select(
        "participant_id", school_year(ended, settings.school_year_start_month).alias("school_year"), "id",
        F.explode("responses").alias("a"),
    ).select("participant_id", "school_year", "id", text_to_long("a.question_id").alias("question_id"),
             F.lower("a.is_favorable").alias("said")).where(F.col("said").isin("true", "false")).dropna()
    student = ["participant_id", "school_year"]
    once = rows.groupBy(*student, "id", "question_id").agg(F.max((F.col("said") == "true").cast("long")).alias("yes"))
    by_question = once.groupBy(*student, "question_id").agg(F.count(F.lit(1)).alias("n"), F.sum("yes").alias("yes"))
    return by_question.groupBy(*student).agg(
        F.array_sort(F.collect_list(F.struct("question_id", "n", "yes"))).alias("answers"))


def _answers(batch: pa.RecordBatch, questions: np.ndarray):
    """For every question that a student of the batch answered: student, question, answers, favourable ones."""
    column = batch.column("answers")
    student = np.repeat(np.arange(len(column)), column.value_lengths().to_numpy(zero_copy_only=False))
    ids, n, yes = (column.flatten().field(k).to_numpy(zero_copy_only=False) for k in range(3))
    return student, np.searchsorted(questions, ids), n.astype(float), yes.astype(float)


def _chance(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))  # 1 / (1 + exp(-x)) without overflow


def student_values(student, question, n, yes, q: np.ndarray) -> np.ndarray:
    """Each student's likeliest value for given question values: Newton steps, halving where they leave the range."""
    size = int(student.max()) + 1 if len(student) else 0
    high = np.bincount(student, n, size)
    low, s = -high, np.zeros(size)
    for _ in range(100):
        p = _chance(s[student] - q[question])
        slope = np.bincount(student, yes - n * p, size) - s
        low, high = np.where(slope >= 0, s, low), np.where(slope <= 0, s, high)
        new = s + slope / (1 + np.bincount(student, n * p * (1 - p), size))
        new = np.where((new < low) | (new > high), (low + high) / 2, new)
        moved = np.abs(new - s).max(initial=0)
        s = new
        if moved < 1e-13 * (1 + np.abs(s).max(initial=0)):
            break
    return s


def question_values(patterns: DataFrame, questions: np.ndarray) -> np.ndarray:
    """The likeliest values of ``questions`` by a limited-memory quasi-Newton search.

    ``patterns`` has distinct ``answers`` and the number of ``students`` who gave them.
    """
    size = len(questions)

    def measure(q: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Cost, its slopes and its curvature by question, with every student at their best value."""
        def run(batches):
            total = np.zeros(2 * size + 1)
            for batch in batches:
                student, question, n, yes = _answers(batch, questions)
                s = student_values(student, question, n, yes, q)
                people = batch.column("students").to_numpy().astype(float)
                x, many = s[student] - q[question], people[student]
                p = _chance(x)
                total[:size] += np.bincount(question, many * (yes - n * p), size)
                total[size:-1] += np.bincount(question, many * n * p * (1 - p), size)
                total[-1] += (many * (n * np.logaddexp(0, x) - yes * x)).sum() + (people * s * s).sum() / 2
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "part"])

        found = np.zeros(2 * size + 1)
        for at, part in patterns.mapInArrow(run, "at long, part double").groupBy("at").agg(F.sum("part")).collect():
            found[at] = part
        return found[-1] + q @ q / 2, found[:size] + q, found[size:-1] + 1

    q = np.zeros(size)
    cost, slope, curve = measure(q)
    # The cost curves by 1 at least in every direction, so no value is further off than the slopes' length.
    close = 1e-9 + 1e-13 * curve.sum()
    steps: list[tuple[np.ndarray, np.ndarray]] = []
    while np.linalg.norm(slope) > close:
        way, shares = slope.copy(), []
        for moved, bent in reversed(steps):
            shares.append(moved @ way / (moved @ bent))
            way -= shares[-1] * bent
        way /= curve
        for (moved, bent), share in zip(steps, reversed(shares)):
            way += moved * (share - bent @ way / (moved @ bent))
        length = 1.0
        while True:
            new = q - length * way
            new_cost, new_slope, new_curve = measure(new)
            if new_cost <= cost - 1e-4 * length * (slope @ way) or np.linalg.norm(new_slope) < np.linalg.norm(slope) / 2:
                break
            length /= 2
            if length < 1e-6:  # sums cannot be told apart any more
                return q
        if (new - q) @ (new_slope - slope) > 0:
            steps = [*steps, (new - q, new_slope - slope)][-REMEMBERED:]
        q, cost, slope, curve = new, new_cost, new_slope, new_curve
    return q


def adjusted_favorable_rates(landed: DataFrame, settings: LoadSettings) -> DataFrame:
    """Each student's expected favourable share in a school year, had they answered every question.

    ``answers`` and ``favorable`` count what the student did answer. Answers without a
    student, year, submission id or question are left out.
    """
    scratch_root(landed.sparkSession)
    students = student_answers(landed, settings).checkpoint()
    asked = students.select(F.explode("answers.question_id").alias("question_id")).distinct()
    questions = np.sort(asked.toArrow()["question_id"].to_numpy())
    # Students who answered alike have the same value, so each pattern is worked on once.
    patterns = students.groupBy("answers").agg(F.count(F.lit(1)).alias("students")).checkpoint()
    q = question_values(patterns, questions)

    def rate(batches):
        for batch in batches:
            student, question, n, yes = _answers(batch, questions)
            s = student_values(student, question, n, yes, q)
            whole = np.zeros(len(s))
            for value in q:
                whole += _chance(s - value)
            counts = [pa.array(np.bincount(student, x, len(s)).astype(np.int64)) for x in (n, yes)]
            yield pa.record_batch([batch.column("participant_id"), batch.column("school_year"), *counts,
                                   pa.array(whole / max(len(q), 1))],
                                  names=["participant_id", "school_year", "answers", "favorable", "adjusted_rate"])

    return students.mapInArrow(rate, "participant_id string, school_year int, answers long, favorable long, adjusted_rate double")

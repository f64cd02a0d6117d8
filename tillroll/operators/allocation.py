"""Seat allocation by priority and ranked preference (serial dictatorship), in parallel rounds.

Served one at a time in priority order, each applicant takes their best-ranked subject
with a seat left. Filling all first choices, then all second choices, is wrong: a strong
applicant's second choice must beat a weak applicant's first. With one priority order
shared by all subjects, deferred acceptance (Gale and Shapley, 1962) reaches the same
result in rounds that each process every applicant at once:

1. each applicant asks for their best preference;
2. a subject with more applicants than seats sets its cutoff to the priority of the last
   applicant it can seat;
3. those beyond the cutoff ask for their next preference whose cutoff they meet; repeat
   from 2 until no subject is over.

Only displaced applicants take part in later rounds. They bring the rest of their own
preferences along, so the table of preferences is read once. Cutoffs only tighten: whether an
applicant still has the seat they asked for follows from its cutoff, and nothing is taken back.
Between rounds there are counts of the seated applicants per subject and priority bucket, which
tell in which bucket a subject's last seat lies. Only the applicants tied in that bucket are ranked,
so a subject that a large share of applicants want is never sorted as a whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources import stored


# So many rounds of seatings are merged into one table, to keep plans short.
MERGED_ROUNDS = 16


class AllocationDidNotSettle(RuntimeError):
    """The rounds did not settle within the allowed number."""


def priority_key(gpa: str = "gpa", applicant: str = "student_id"):
    """Priority as an orderable struct: higher GPA first, missing GPA last, then applicant id."""
    return F.struct(F.col(gpa).isNull().alias("missing"), (-F.coalesce(F.col(gpa), F.lit(0.0))).alias("neg_gpa"),
                    F.col(applicant).alias("id"))


def priority_bucket(gpa: str = "gpa"):
    """The GPA part of ``priority_key``: applicants with equal GPA share a bucket."""
    return F.struct(F.col(gpa).isNull().alias("missing"), (-F.coalesce(F.col(gpa), F.lit(0.0))).alias("neg_gpa"))


def allocate(applicants: DataFrame, preferences: DataFrame, seats: DataFrame, max_rounds: int | None = None):
    """Allocate seats.

    ``applicants``: ``student_id``, ``prio`` (an orderable priority, smaller first) and
    ``bucket`` (a coarser orderable key that ``prio`` refines, such as the GPA alone).
    ``preferences``: ``student_id``, ``subject_id``, ``preference`` (smaller is better;
    ties go to the smaller subject_id). ``seats``: ``subject_id``, ``seats``.
    Returns (allotments [student_id, subject_id], unallotted [student_id],
    remaining [subject_id, seats_left]).

    Nothing is brought to the driver but whether a round displaced anybody.
    """
    open_seats = seats.filter(F.col("seats") > 0)
    limit = max_rounds if max_rounds is not None else open_seats.count() + 2
    kinds = {"bucket": applicants.schema["bucket"].dataType, "n": "long", "cutoff": applicants.schema["prio"].dataType}
    state = open_seats.select("subject_id", *(F.lit(None).cast(kind).alias(name) for name, kind in kinds.items())).limit(0)
    ranked = preferences.join(open_seats.select("subject_id"), "subject_id").groupBy("student_id").agg(
        F.transform(F.array_sort(F.collect_set(F.struct("preference", "subject_id"))), lambda c: c["subject_id"]).alias("choices"))
    asking = applicants.select("student_id", "prio", "bucket").join(ranked, "student_id").select(
        "student_id", "prio", "bucket", F.col("choices")[0].alias("subject_id"), _after("choices", F.lit(0)))
    seated, meets = [], "cutoff IS NULL OR prio <= cutoff"
    for _ in range(limit + 1):
        asked = stored(asking, "asking")
        seated.append(asked)
        holding = _with_cutoff(reduce(DataFrame.unionByName, seated), state).where(meets).drop("cutoff")
        if len(seated) == MERGED_ROUNDS:
            seated = [stored(holding, "seated")]
            holding = seated[0]
        state = stored(_seat(state, asked, holding, open_seats), "seats")
        full = state.where("is_new").select("subject_id", "cutoff")
        if full.isEmpty():
            allotments = stored(holding.select("student_id", "subject_id"), "allotments")
            unallotted = applicants.select("student_id").join(allotments, "student_id", "left_anti")
            used = state.groupBy("subject_id").agg(F.sum("n").alias("used"))
            remaining = seats.join(used, "subject_id", "left").select(
                "subject_id", (F.col("seats") - F.coalesce("used", F.lit(0))).cast("int").alias("seats_left"))
            return allotments, unallotted, remaining
        displaced = holding.join(full, "subject_id").where("prio > cutoff")
        options = displaced.select("student_id", "prio", "bucket", "choices", F.posexplode("choices").alias("at", "subject_id"))
        asking = _with_cutoff(options, state).where(meets).groupBy("student_id").agg(
            F.min_by(F.struct("prio", "bucket", "subject_id", _after("choices", F.col("at"))), "at").alias("next")).select(
            "student_id", "next.*")
    raise AllocationDidNotSettle(f"allocation did not settle within {limit} rounds")


def _after(choices: str, at: Column) -> Column:
    """The choices that follow the one at a place."""
    return F.slice(choices, at + 2, F.size(choices)).alias("choices")


def _with_cutoff(asked: DataFrame, state: DataFrame) -> DataFrame:
    """Applicants with the cutoff of the subject they ask for, null while it has seats for all."""
    return asked.join(state.where("cutoff IS NOT NULL").select("subject_id", "cutoff"), "subject_id", "left")


def _seat(state: DataFrame, asked: DataFrame, holding: DataFrame, seats: DataFrame) -> DataFrame:
    """Seat those who ``asked`` last beside the others, as far as the seats go.

    One row per subject and bucket: ``n`` applicants seated; ``cutoff``, the priority of a full
    subject's last one, in the bucket that holds it; ``is_new``, whether that was found just now.
    """
    subject = Window.partitionBy("subject_id")
    upto = subject.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    new = asked.groupBy("subject_id", "bucket").agg(F.count(F.lit(1)).alias("n"))
    counts = (state.select("subject_id", "bucket", "n", "cutoff").unionByName(new, allowMissingColumns=True)
              .groupBy("subject_id", "bucket").agg(F.sum("n").alias("n"), F.max("cutoff").alias("before"))
              .join(seats, "subject_id").withColumns({"upto": F.sum("n").over(upto), "total": F.sum("n").over(subject)}))
    free = F.col("seats") - (F.col("upto") - F.col("n"))
    is_last = (F.col("total") > F.col("seats")) & (F.col("upto") >= F.col("seats"))
    kept = counts.where(free > 0).select("subject_id", "bucket", F.least("n", free).alias("n"), "before", is_last.alias("is_new"))
    place = F.row_number().over(Window.partitionBy("subject_id").orderBy("prio"))
    last = holding.join(kept.where("is_new").select("subject_id", "bucket", "n"), ["subject_id", "bucket"]).withColumn(
        "place", place).where("place = n").select("subject_id", "bucket", F.col("prio").alias("found"))
    return kept.join(last, ["subject_id", "bucket"], "left").select(
        "subject_id", "bucket", "n", F.coalesce("found", "before").alias("cutoff"), "is_new")

"""Elective seat allocation and the allotment history."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import allocation, history
from tillroll.plans._common import tables
from tillroll.sources import commit_parquet, commit_parquet_set, read_committed


def allocation_result(spark, source):
    """Allocate elective seats; returns (allotments, unallotted, remaining seats)."""
    t = tables(spark, source)
    applicants = t.pupils.select("student_id", allocation.priority_key().alias("prio"),
                                 allocation.priority_bucket().alias("bucket"))
    prefs = t.choices.select("student_id", "subject_id", "preference")
    seats = t.electives.select("subject_id", F.col("remaining_seats").alias("seats"))
    return allocation.allocate(applicants, prefs, seats)


def allocate_by_priority(spark, source, output: str | None = None) -> DataFrame:
    """One row per pupil: the elective allotted, null when none was available.

    Pupils are served by GPA (highest first, missing last, then id); each takes their
    best-ranked subject (ties: smaller subject id) that still has a seat. With
    ``output``, allotments, unallotted pupils and remaining seats are committed together.
    """
    allotted, unallotted, remaining = allocation_result(spark, source)
    pupils = tables(spark, source).pupils.select("student_id")
    result = pupils.join(allotted, "student_id", "left").select("student_id", "subject_id")
    if output:
        run = commit_parquet_set({"allotments": allotted.select("subject_id", "student_id"),
                                  "unallotted": unallotted, "remaining_seats": remaining}, output)
        allotted = spark.read.parquet(os.path.join(run, "allotments"))
        result = pupils.join(allotted, "student_id", "left").select("student_id", "subject_id")
    return result


def allocation_remaining_seats(spark, source) -> DataFrame:
    """Seats left per elective after allotment (starting seats minus students allotted)."""
    return allocation_result(spark, source)[2]


def allocation_unallotted(spark, source) -> DataFrame:
    """Pupils who got no elective: none of their choices had a seat left, or they had none."""
    return allocation_result(spark, source)[1]


def apply_change_requests(spark, source, output: str | None = None) -> DataFrame:
    """The allotment history after applying every change request in request order.

    Requests count once per request_id; those without a subject are skipped. With
    ``output`` the new history is committed; repeating the last request changes nothing.
    """
    t = tables(spark, source)
    requests = t.allotment_requests.dropDuplicates(["request_id"])
    result = history.apply_change_requests(t.allotments, requests, "student_id", "subject_id", "is_valid",
                                           "request_id")
    if output:
        commit_parquet(result, output)
        return read_committed(spark, output)
    return result


APPLY_CHANGE_REQUESTS_SQL = """
WITH r AS (SELECT * FROM allotment_requests WHERE subject_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
cur AS (SELECT student_id, CASE WHEN count(DISTINCT subject_id) = 1 THEN min(subject_id) ELSE chr(0) END AS v
        FROM allotments WHERE is_valid GROUP BY 1),
s AS (SELECT r.student_id, r.subject_id, r.request_id,
             coalesce(lag(r.subject_id) OVER (PARTITION BY r.student_id ORDER BY r.request_id), cur.v) AS prev
      FROM r LEFT JOIN cur USING (student_id)),
kept AS (SELECT * FROM s WHERE prev IS NULL OR prev <> subject_id),
lastk AS (SELECT student_id, max(request_id) AS m FROM kept GROUP BY 1)
SELECT a.student_id, a.subject_id,
       CASE WHEN a.student_id IN (SELECT student_id FROM lastk) THEN false ELSE a.is_valid END AS is_valid
FROM allotments a
UNION ALL
SELECT k.student_id, k.subject_id, k.request_id = l.m FROM kept k JOIN lastk l USING (student_id)
"""

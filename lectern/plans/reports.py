"""Ready-to-run reports over a dataset folder.

Each function takes a session and the folder holding the tables and
returns the lazy report DataFrame with the platform's standard parameters:
course 1 (the welcome course), the search text 'PRÁTICO', and the
reporting date 2024-08-31, the last day of the dataset's regular activity.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lectern.operators import reports
from lectern.plans.folder import over_folder
from lectern.sources.tables import Tables

REPORT_DATE = dt.date(2024, 8, 31)
REPORT_COURSE = 1
REPORT_TITLE_SEARCH = "PRÁTICO"


# The standard parameters of each report (reports not listed take none).
STANDARD_PARAMETERS = {
    "course_roster": {"curso_id": REPORT_COURSE},
    "course_roster_by_title": {"titulo": REPORT_TITLE_SEARCH},
    "course_syllabus": {"curso_id": REPORT_COURSE},
    "course_report": {"curso_id": REPORT_COURSE},
    "top_revenue_courses": {"k": 5},
    "students_without_recent_completion": {"as_of": REPORT_DATE, "months": 6},
    "low_completion_courses": {"threshold": "0.30"},
    "top_rated_instructors": {"min_avg": "4.5"},
    "monthly_enrollments": {"as_of": REPORT_DATE},
}


def standard_report(name: str, db: Tables) -> DataFrame:
    """One of the eighteen reports over ``db`` with its standard parameters."""
    return reports.REPORTS[name](db, **STANDARD_PARAMETERS.get(name, {}))


def _standard(name: str) -> Callable[[SparkSession, str], DataFrame]:
    return over_folder(reports.REPORTS[name], **STANDARD_PARAMETERS.get(name, {}))


course_catalog = _standard("course_catalog")
course_roster = _standard("course_roster")
course_roster_by_title = _standard("course_roster_by_title")
course_syllabus = _standard("course_syllabus")
course_ratings = _standard("course_ratings")
students_per_course = _standard("students_per_course")
revenue_by_category = _standard("revenue_by_category")
most_active_course = _standard("most_active_course")
enrollment_completion = _standard("enrollment_completion")
course_report = _standard("course_report")
instructor_summary = _standard("instructor_summary")
top_revenue_courses = _standard("top_revenue_courses")
students_without_recent_completion = _standard("students_without_recent_completion")
dashboard = _standard("dashboard")
low_completion_courses = _standard("low_completion_courses")
top_rated_instructors = _standard("top_rated_instructors")
category_popularity = _standard("category_popularity")
monthly_enrollments = _standard("monthly_enrollments")
course_report_all = over_folder(reports.course_report_all)

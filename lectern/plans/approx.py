"""Ready-to-run approximate reports over a dataset folder."""

from __future__ import annotations

from lectern.operators import approx
from lectern.plans.folder import over_folder

students_per_course_approx = over_folder(approx.students_per_course_approx)
distinct_students_by_month_approx = over_folder(approx.distinct_students_by_month_approx)
lesson_watch_quantiles = over_folder(approx.lesson_watch_quantiles)

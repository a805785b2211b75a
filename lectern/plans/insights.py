"""Ready-to-run further reports and data-quality findings over a dataset folder."""

from __future__ import annotations

from lectern.operators import insights
from lectern.plans.folder import over_folder
from lectern.plans.reports import REPORT_DATE

student_transcript = over_folder(insights.student_transcript)
student_summary = over_folder(insights.student_summary)
cross_course_progress = over_folder(insights.cross_course_progress)
completion_over_full = over_folder(insights.completion_over_full)
lesson_completion_counts = over_folder(insights.lesson_completion_counts)
course_duration_summary = over_folder(insights.course_duration_summary)
monthly_revenue = over_folder(insights.monthly_revenue)
revenue_by_category_month = over_folder(insights.revenue_by_category_month)
category_overview = over_folder(insights.category_overview)
instructor_scorecard = over_folder(insights.instructor_scorecard)
course_health = over_folder(insights.course_health)
status_date_mismatch = over_folder(insights.status_date_mismatch)
payment_anomalies = over_folder(insights.payment_anomalies)
future_dated_rows = over_folder(insights.future_dated_rows, as_of=REPORT_DATE)
reviews_without_completion = over_folder(insights.reviews_without_completion)
email_duplicate_groups = over_folder(insights.email_duplicate_groups)
course_funnel = over_folder(insights.course_funnel)
cohort_completion = over_folder(insights.cohort_completion)
instructor_revenue_monthly = over_folder(insights.instructor_revenue_monthly)
lesson_dropoff = over_folder(insights.lesson_dropoff)
review_lag = over_folder(insights.review_lag)
category_mix_by_student = over_folder(insights.category_mix_by_student)
course_completion_time = over_folder(insights.course_completion_time)
monthly_active_students = over_folder(insights.monthly_active_students)
repeat_enrollments = over_folder(insights.repeat_enrollments)

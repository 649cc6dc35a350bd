"""growthlens: marketing and sales-funnel analytics as Spark DataFrame jobs.

Landed CRM, advertising, web-analytics and payment feeds are normalized into
current-state tables (``plans.loads``) and then queried by cohort, attribution,
KPI, funnel, staff and web jobs.  Every job is a function from DataFrames to a
DataFrame; the ``run_*`` helpers in each plan module read a folder of Parquet
feeds and apply default parameters.
"""

__all__ = ["session"]

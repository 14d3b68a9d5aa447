"""Batch jobs, one function ``(spark, tables_dir, **parameters) -> DataFrame``
per report or task, grouped by subject: detection rules, failure and
traffic reports, estimates, models, stored alerts, the alert and event
topics, the producer's schedule and traffic, and backfill."""

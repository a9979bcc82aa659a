"""Composed jobs: KPIs, alert rules, dashboards and batch jobs over a table folder."""

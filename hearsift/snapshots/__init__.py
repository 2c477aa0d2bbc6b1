"""Materialized reports: the weekly summary, spike alerts, BI extracts and dashboard data."""

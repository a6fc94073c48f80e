"""Reusable DataFrame operators: joins, grouping, windows and interval logic
used by the jobs in :mod:`cairn.plans`."""

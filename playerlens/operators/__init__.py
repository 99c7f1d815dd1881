"""Reusable DataFrame operators: rollups, cohorts, distinct counts,
derivations of seniority and play gaps, snapshots and de-duplication."""

"""The KPI catalog and the jobs built from it: profiles, time series,
reports and models."""

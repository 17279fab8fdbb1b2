"""Business metrics by month and cohort, and the extracts that feed the dashboards."""

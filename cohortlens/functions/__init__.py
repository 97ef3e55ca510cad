"""functions of cohortlens."""

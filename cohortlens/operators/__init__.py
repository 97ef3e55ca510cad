"""operators of cohortlens."""

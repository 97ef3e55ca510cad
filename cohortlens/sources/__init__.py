"""sources of cohortlens."""

"""plans of cohortlens."""

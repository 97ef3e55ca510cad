"""cohortlens: Spark jobs for cleaning published prevalence studies, fitting
robust trends over them, and monitoring batch-job runs and their alerts.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
column expressions, joins, aggregates and windows; ``cohortlens.plans`` wires
them into the jobs a data team runs.
"""

__version__ = "0.1.0"

"""carecohort: patient-population analytics on Spark.

Operators are plain functions ``DataFrame -> DataFrame`` that compose with
``DataFrame.transform``.  Jobs in :mod:`carecohort.plans` read the patient
tables from a folder and return one result DataFrame each.
"""

__version__ = "0.1.0"

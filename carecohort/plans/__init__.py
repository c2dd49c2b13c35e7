"""Jobs: each reads the patient tables from a data folder and returns one DataFrame.

Every job has the signature ``job(spark, data_dir) -> DataFrame`` and runs over
the whole tables.  Jobs that keep a table (the cleaned patients, current
fills, per-patient adherence) write it under the session's shared folder.
"""

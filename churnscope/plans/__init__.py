"""End-to-end jobs and reports over a data folder of customer, scoring and model tables.

Every public function here takes ``(spark, data_dir, ...)``, reads the tables
it needs from ``data_dir`` and returns a lazy DataFrame (jobs that must also
write files take an output folder).
"""

"""churnscope: churn analytics as Spark DataFrame jobs.

The package profiles a customer table, cleans it, derives features, selects
features, trains and calibrates binary classifiers with MLlib, evaluates them
with exact distributed metrics, analyses their errors, explains their
predictions, and scores new records in batch or with Structured Streaming.

Layout:
  sources/    readers and writers (tables, CSV, JSON payloads, splits, models)
  functions/  shared column expressions and exact distributed statistics
  operators/  DataFrame -> DataFrame operators and fitted stages
  plans/      end-to-end jobs and reports over the customer tables
  streaming/  the scoring service as a Structured Streaming job
"""

__version__ = "0.1.0"

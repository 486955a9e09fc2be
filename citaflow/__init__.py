"""citaflow: set-based Spark jobs for a chat-driven clinic booking service.

The package turns the per-request logic of a clinic scheduling back end
(booking ingestion, clinic onboarding from CRM sheets, clinic context for
an assistant, calendar availability, integrity rules, chat memory and
audio manifests) into DataFrame, Spark SQL and Structured Streaming jobs
over whole tables.

Layout:
  sources/    typed readers and writers for the store, logs and exports
  functions/  column expressions (phones, names, dates, JSON shapes, text)
  operators/  reusable DataFrame operators (intervals, ids, upserts, nesting)
  plans/      named jobs: a function of (spark, data_dir) per report or load
  streaming/  micro-batch jobs with checkpoints
"""

__version__ = "0.1.0"

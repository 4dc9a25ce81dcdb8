"""claimwright: claims scoring, triage and review analytics on Spark.

Subpackages:

- ``functions``: column expressions (rules, scores, documents, replies,
  conversion, ranking).
- ``operators``: DataFrame-to-DataFrame operators (scoring, backlog, merges,
  reports, queue, audit, review, uploads, profiling, monitoring, inference).
- ``sources``: typed reads, landed CSV files, committed and versioned writes.
- ``plans``: every query as a function of ``(spark, data_dir)``.
- ``streaming``: Structured Streaming jobs.
"""

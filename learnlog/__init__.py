"""learnlog: learning analytics over an exercise-answer log, written as Spark jobs.

The library turns a raw log of learners' answers into validated answer rows,
inactivity sessions, level and curriculum progress, rule mastery and a daily
learner report. Every step is a plain function from DataFrames to DataFrames,
built from Spark's own expressions, so the optimizer sees the whole plan and
the same code runs on a laptop or a cluster.

Packages:
    sources    readers for the answer log, the level catalog and accounts
    functions  column expressions: payload parsing, days, tenants, mastery
    operators  DataFrame transformations: ingest, sessions, progress, mastery
    sinks      table writers: partition replacement, upserts, JSON and CSV
    plans      end-to-end jobs that read a folder of tables and run a query
    streaming  Structured Streaming versions of ingest and the stateful jobs
"""

__version__ = "0.1.0"

"""jobsift: job-posting analytics and resume matching on Spark DataFrames.

The package turns raw job postings fetched from a job-search API into clean
postings, salary and location statistics, text vectors and explained
resume-to-posting matches.  Everything is a DataFrame -> DataFrame or
Column -> Column function, so Catalyst plans each job as a whole.

Layout:

* ``functions`` - Column expressions (text cleaning, salary and location
  text, vector similarity, URIs).
* ``operators`` - DataFrame operators (cleaning, statistics, search,
  explanations, vectors, resumes, catalog).
* ``sources`` - readers and writers (API replay and landing, landed file
  scans, snapshots, table loading).
* ``plans`` - the runnable jobs, each taking ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"

"""Runnable jobs.

Each job takes a Spark session and ``data`` (the input table directory or an ``inputs.Dataset``)
and returns a DataFrame. Jobs that persist tables also take ``out_dir`` and write under
``out_dir/<job>``; reusing it resumes or overwrites the previous run, as documented by each job.
Without ``out_dir``, they write to a temporary directory under ``spark.checkpoint.dir`` that is
deleted on application exit.
"""

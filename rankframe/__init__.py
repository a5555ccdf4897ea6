"""rankframe: learning-to-rank jobs on Spark DataFrames.

The package trains and evaluates linear ranking models over tables of judged
query-document feature rows. Every job is a DataFrame plan built from Spark's
built-in operators:

* ``sources``   -- readers and writers: judgments tables, LETOR text lines,
                   candidate lines, ranking lines and model text files.
* ``functions`` -- column expressions shared by the jobs (vector arithmetic,
                   number formatting, validation).
* ``operators`` -- feature statistics and scaling, per-query ranking,
                   softmax, listwise training, pointwise models and NDCG.
* ``plans``     -- end-to-end jobs that read tables and write results.
* ``streaming`` -- Structured Streaming ingest, counts and scoring.
"""

FEATURE_WIDTH = 136
SPLITS = ("train", "vali", "test")

__all__ = ["FEATURE_WIDTH", "SPLITS"]

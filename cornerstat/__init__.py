"""cornerstat: head-to-head contest analytics as Spark DataFrame jobs.

Sub-packages:

- ``sources``: reading and writing stored tables and crawled pages;
- ``functions``: shared column expressions;
- ``operators``: DataFrame-to-DataFrame building blocks (cleaning, reshaping,
  point-in-time history, profiling, preparation, evaluation, matchups);
- ``plans``: end-to-end jobs of ``(spark, root)`` over a folder of tables;
- ``streaming``: incremental versions of the extraction and history jobs.
"""

__version__ = "0.1.0"

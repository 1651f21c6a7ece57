"""revsense: product-review sentiment analytics on Spark.

The package prepares review dumps for training, builds TF-IDF features, trains
and evaluates three-class sentiment classifiers, scores review streams with
Structured Streaming, stores predictions and computes dashboard reports.
Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so batch and streaming inputs share the same code.

Layout:

* ``functions``  column expressions (text cleaning, labels, JSON messages, time)
* ``operators``  table-level operators (preparation, sampling, features,
  models, evaluation, reports, messages)
* ``sources``    table, file, message-folder and prediction-history I/O
* ``streaming``  long-running jobs that wire operators to sources and sinks
* ``plans``      named end-to-end jobs taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"

"""Preparing text corpora for language-model training, on Spark.

Each module holds one operator that takes and returns DataFrames, and a job
``(spark, folder)`` that applies it to the whole table it is meant for. The
other parts of the library do not depend on this package.
"""

"""Operators that prepare large text corpora for language-model training.

Every operator takes and returns DataFrames and leaves partitioning, shuffles
and recovery to Spark.  ``alertlens.llm.jobs`` applies each one to a folder of
stored tables with the parameters used in production.
"""

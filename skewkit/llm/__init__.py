"""Preparing text corpora for language-model training: one module per operation.

Every module holds a general operator on DataFrames and a job of ``(spark, data_dir)`` that
applies it to the corpus tables. Nothing else in the library imports this subpackage.
"""

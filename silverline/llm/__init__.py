"""Preparing text corpora for language-model training.

Each module holds one operator as functions on DataFrames, and the job that
applies it to the stored tables, a function of ``(spark, tables_dir)``.
"""

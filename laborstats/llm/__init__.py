"""Operators that prepare web and document corpora for language-model training.

Each module holds one operator with its own general interface and a
``*_job(spark, data_dir)`` that applies it to a whole table.
"""

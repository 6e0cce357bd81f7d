"""Operators that prepare text for training language models.

Each module holds one operator over any DataFrame of texts, and one job
``(spark, data_dir) -> DataFrame`` that applies it to the ``documents`` or
``conversations`` table. Nothing outside this package depends on it.
"""

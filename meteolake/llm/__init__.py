"""Operators for preparing language-model training text.

Each module holds one operator over a table of documents (doc_id, text, ...)
and a job function ``(spark, data_dir) -> DataFrame`` that applies it to the
whole table ``<data_dir>/documents.parquet``.
"""

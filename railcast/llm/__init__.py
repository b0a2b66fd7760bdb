"""Operators for building language-model training corpora with Spark.

Each module holds one operator over tables of documents, pages or sources;
``queries`` applies them to a folder of landed tables.  Nothing outside this
subpackage imports it.
"""

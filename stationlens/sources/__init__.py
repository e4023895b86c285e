"""Readers and parsers for the raw tables of a daily station archive.

Every parser works on a DataFrame of text lines (``line`` column) or on the
raw reading rows, so the same code serves plain files read with
``spark.read.text`` / ``spark.read.csv`` and tables already landed as Parquet.
Parsers that can meet malformed input return the accepted rows and the
rejected rows separately.
"""

"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general DataFrame interface and, at its
end, a job function of ``(spark, data_dir)`` that applies it to a whole table.
"""

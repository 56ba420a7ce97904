"""Preparing text corpora for language-model training, one module per operation.

Every operation takes and returns DataFrames of documents (``doc_id``,
``text`` and whatever else the table carries) and leaves partitioning and
shuffles to Spark; the Python that runs in tasks works on Arrow batches.
"""

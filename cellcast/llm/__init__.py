"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames of documents, pages or vectors, and the job that
applies it to a folder of tables. Operators keep intermediate tables in the shared folder that
``spark.checkpoint.dir`` names, so a lost executor costs only its own tasks.
"""

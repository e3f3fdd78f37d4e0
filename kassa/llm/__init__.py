"""Preparing text for training language models, as Spark jobs.

Each module is one operator on DataFrames; :mod:`kassa.llm.jobs` applies them
to a folder of tables (documents, benchmark, conversations, pages).
"""

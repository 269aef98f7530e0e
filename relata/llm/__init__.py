"""Preparing text corpora for training language models.

One module per operator; every operator takes DataFrames and parameters and
returns a DataFrame. ``relata.llm.jobs`` applies them to a folder of tables.
"""

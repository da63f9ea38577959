"""Preparing text corpora for language-model training, as Spark jobs.

Every operator takes DataFrames and returns a DataFrame; the work inside tasks
runs on Arrow batches with numpy, and nothing that grows with the corpus passes
through the Spark driver.
"""

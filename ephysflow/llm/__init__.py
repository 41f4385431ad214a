"""Text operators for preparing language-model training data.

Each module holds one operator, which takes and returns DataFrames, and the
job that applies it to a folder of tables.
"""

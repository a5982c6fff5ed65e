"""Operators for preparing language-model training data on Spark.

Nothing else in the library imports this package.  Each module holds one
operator with its own interface; ``queries`` binds the operators to table
folders.
"""

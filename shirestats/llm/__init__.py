"""Text corpus preprocessing for language model training.

Each operator is a function or fitted model that takes DataFrames and returns a DataFrame. It reads
only the columns listed in its docstring, so extra columns never collide with its internal ones.
``queries`` applies each operator to the tables in an input directory. Nothing else in the library
imports this package.
"""

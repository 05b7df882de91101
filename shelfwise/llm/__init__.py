"""Text corpus preprocessing for language model training.

Operators take and return DataFrames; ``queries`` applies them to a directory of tables. Each operator
reads only the columns it declares, so extra input columns never collide with its own. Nothing else in
shelfwise imports this package.
"""

"""Student-year features and the retention label, with one module per subject area.

Functions that take `(spark, folder)` are standalone queries over a folder of extracts. The rest are
transformations shared by those queries and the assembled feature table.
"""

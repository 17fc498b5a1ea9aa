"""Named jobs of ``(spark, folder)``: each reads the tables of a folder, runs the
operators and returns the result as a DataFrame.

Jobs that must leave a table behind write it under a fresh folder below the
session's checkpoint root and return the table as stored.
"""

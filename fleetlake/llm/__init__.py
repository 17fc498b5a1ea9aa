"""Operators that prepare text for training language models.

Each module holds one operator that takes DataFrames and parameters. ``jobs``
wires them to a folder of tables. Nothing else in the library imports this
package.
"""

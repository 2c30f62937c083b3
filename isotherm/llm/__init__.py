"""Operators for preparing language-model training data.

Every operator takes DataFrames and returns a DataFrame; :mod:`isotherm.llm.jobs`
applies them to the tables of a folder.
"""

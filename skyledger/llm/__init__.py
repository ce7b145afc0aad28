"""Preparation of text for training language models: cleaning, deduplication, scoring, mixing, token files.

Every operator takes and returns DataFrames. Columns that an operator adds
replace input columns of the same name, whatever their letter case; all other
columns pass through.
"""

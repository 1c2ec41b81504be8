"""Preparation of text corpora for language-model training.

Each module holds one step and works on any DataFrame with the columns it
names; `jobs` applies the steps to a folder of tables.
"""

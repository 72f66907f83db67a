"""Cleaning and packing text for language-model training.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to the tables of one data folder.  Nothing else in the library
depends on this subpackage.
"""

"""Preparation of training text: cleaning, deduplicating, mixing and packing.

Each module holds one operator over a table of documents (an id and a text
column); ``queries`` applies them to a folder of corpus tables.  Operators
read only the columns they are told to, so other columns of the input may
carry any name.
"""

"""Preparation of text and vectors for training language models.

Each module holds one operator, ``DataFrame -> DataFrame``; ``queries`` applies
them to the tables of a data folder.  Words are runs of characters other than
space and the control characters 9 to 13.
"""

"""Preparation of training text and vectors at cluster scale.

Each module holds one operator as functions on DataFrames; ``queries`` applies them to the
tables of a corpus folder.
"""

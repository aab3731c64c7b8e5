"""Operators that prepare a text corpus for training language models.

Every operator takes the id and text column names, processes texts without truncation and treats
null text as empty. Nothing else in Staycast depends on this package.
"""

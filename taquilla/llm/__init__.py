"""Preparing text corpora for training language models.

Each module holds one operator over DataFrames: URL filters, line and
near-duplicate removal, sequence packing, tool-call formatting, licence
scans, quality rules and scores, nearest neighbours and BPE encoding.
``queries`` applies them to the tables of a corpus folder.
"""

"""Preparation of text corpora for training language models.

Each module holds one operator over a table of texts: duplicate removal,
benchmark decontamination, language identification, quality scoring, license
detection, web page extraction, URL filtering, chat formatting, spelling
variants, hard negatives and mixing of sources.  ``queries`` applies them to a folder of Parquet tables.
"""

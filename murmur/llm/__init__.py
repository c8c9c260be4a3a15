"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface (`DataFrame -> DataFrame`);
`queries` applies them to the tables of a corpus folder. Nothing outside this package
imports it.
"""

"""Prepare text corpora for language-model training: extract, label, deduplicate, scan, format and mix.

The rest of the library never imports this package, so it can be left out of an installation.
"""

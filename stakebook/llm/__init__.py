"""Prepare a text corpus for training language models: filter, deduplicate, scan, search, tokenize and pack it.

The rest of the library never imports this package, so both it and its extra dependencies are optional.
"""

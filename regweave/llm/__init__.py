"""Prepare text corpora for language model training: filter, deduplicate, mix and tokenize.

This subpackage is optional. It uses the shared utilities, but the core library does not import it.
"""

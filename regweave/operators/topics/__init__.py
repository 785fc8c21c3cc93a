"""Accessibility topics: groups of co-accessible peaks, and each cell's topic mixture.

Topic weights come in two forms. The *long* form has a row per sample, ``axis`` (``peak`` or
``cell``), ``item`` and ``topic``. The *vector* form has a row per item with all its ``weights``.
"""

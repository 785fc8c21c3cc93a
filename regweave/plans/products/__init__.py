"""Intermediate results used by jobs, each defined as a function of the run.

Each function calls its upstream dependencies, so work executes in dependency order.
``@shared`` results are cached for one run; ``@product`` results are persisted across runs.
"""

"""Analyses and reports composed from operators, and one runnable job per report (``jobs``)."""

"""Reusable DataFrame operators: model builders, ranking, graph walks, checks, profiling."""

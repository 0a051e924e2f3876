"""Compositions of operators into the lake's tables and jobs."""

"""Fault model: keyed split, random forest, evaluation, logging and explanation."""

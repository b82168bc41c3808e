"""Generic DataFrame operators: keys, joins, sampling, profiling, checks and roll-ups.

They know nothing about retail; the plans in :mod:`lodestar.plans` compose them.
"""

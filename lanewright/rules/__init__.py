"""Sourcing rules: functions that take the input tables and return rows to insert or update.

A *route* lets ``source`` supply ``item`` to ``dest``. Plants issue ready items to customers,
customers return used items as collections, and sites relocate stock among themselves.
"""

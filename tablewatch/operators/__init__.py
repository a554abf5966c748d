"""Monitors, checks, data tests, probes, profiles, reports and alerts.

Each operator takes DataFrames and returns a lazy DataFrame; nothing here
runs an action except where a plan needs a table's column list.
"""

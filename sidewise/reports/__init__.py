"""User-facing reports: schedules, standings, leaderboards, chart series, catalogs and exports.

DataFrame row order is not guaranteed, so each ordered report stores its sort order in a ``position`` column.
"""

"""Spark jobs that load, rate and report on competitions played between alliances of teams."""

__version__ = "0.1.0"

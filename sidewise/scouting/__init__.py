"""Scouting reports for evaluating alliance partners and opponents."""

"""Least-squares estimates of each team's contribution to its alliance's results.

Only a side's combined score is observed, so each side yields one equation: its teams' ratings sum to
a target. Using the side's own score as the target gives the offensive power rating (``opr``), and
using the opponent's score gives the defensive power rating (``dpr``, lower is better). Their
difference is the calculated contribution to winning margin (``ccwm``).
"""

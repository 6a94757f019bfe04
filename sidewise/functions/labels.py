"""Display labels. A label is null if any of its parts is null, so missing data stays visible."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit

from sidewise.functions.times import date_text


def event_label() -> Column:
    """Build a label like '01/05/2024 Winter Open' from an event's ``start`` and ``name``."""
    return concat(date_text(col("start")), lit(" "), "name")


def team_label() -> Column:
    """Build a label like 'Nickname - Organization' from a team's ``team_name`` and ``organization``."""
    return concat("team_name", lit(" - "), "organization")

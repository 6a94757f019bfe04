"""Derive match columns from the alliance colours and slots upstream sends, and unpivot them back to rows."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote_to_bytes

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, inline

from sidewise.defaults import COLORS, SLOTS_PER_SIDE

_EMPTY_COLOR = "%"


@dataclass(frozen=True)
class MatchLayout:
    """The ``colors`` and ``slots`` that get columns when matches are flattened.

    None means the value is inferred from the loaded records, with slots counted separately per colour.
    """

    colors: Sequence[str] | None = COLORS
    slots: int | None = SLOTS_PER_SIDE

    @property
    def follows_records(self) -> bool:
        return self.colors is None or self.slots is None

    def settled(self, records: DataFrame) -> dict:
        """Resolve the colours and slots for flattening. ``records`` is scanned only if the layout is inferred."""
        if not self.follows_records:
            return {"colors": self.colors, "slots": self.slots}
        slots_by_color = count_slots_by_color(records, self.colors)
        return {
            "colors": list(slots_by_color),
            "slots": slots_by_color if self.slots is None else self.slots,
        }


STANDARD_SHAPE = MatchLayout()
ANY_SHAPE = MatchLayout(None, None)


def color_prefix(color: str) -> str:
    """Return the column name prefix for a colour.

    Column names are case-insensitive but colours are not, so everything outside ``[a-z0-9]`` is percent-encoded.
    """
    encoded = re.sub(
        rb"[^a-z0-9]", lambda match: b"%%%02x" % match[0][0], color.encode()
    )
    return encoded.decode() or _EMPTY_COLOR


def count_slots_by_color(
    records: DataFrame, colors: Sequence[str] | None = None
) -> dict[str, int]:
    """Return the number of slots each colour needs to fit its largest alliance in the match records.

    Without ``colors``, the standard colours come first, followed by any others in the records. Standard
    colours get at least the default slot count, and others at least one. A large alliance widens only its own colour.
    """
    alliances = records.select(inline("alliances"))
    color_filter = (
        col("color").isNotNull() if colors is None else col("color").isin(*colors)
    )
    max_sizes = dict(
        alliances.filter(color_filter)
        .groupBy("color")
        .agg(F.max(array_size("teams")))
        .collect()
    )
    return {
        color: max(max_sizes.get(color) or 0, SLOTS_PER_SIDE if color in COLORS else 1)
        for color in ([*COLORS, *sorted(max_sizes)] if colors is None else colors)
    }


def unpivot_match_slots(matches: DataFrame) -> DataFrame:
    """Unpivot flat matches of any width to one row per ``id``, ``color`` and ``slot`` that has a team.

    An alliance with a score but no first team keeps its row for slot 0, so that the score is not lost.
    """

    def build_slot_struct(prefix: str, slot: str) -> str:
        color = b"" if prefix == _EMPTY_COLOR else unquote_to_bytes(prefix)
        return f"""struct(
            string(X'{color.hex()}') AS color, {slot}L AS slot, event_id, `{prefix}_score` AS score,
            `{prefix}_{slot}_id` AS team_id, `{prefix}_{slot}_name` AS team_name
        )"""

    regex_matches = filter(
        None, (re.fullmatch(r"([^_]+)_(\d+)_id", name) for name in matches.columns)
    )
    slot_structs = ", ".join(
        build_slot_struct(*regex_match.groups()) for regex_match in regex_matches
    )
    is_populated = "seat.team_id IS NOT NULL OR seat.team_name IS NOT NULL OR seat.slot = 0 AND seat.score IS NOT NULL"
    return matches.selectExpr(
        "id", f"inline(filter(array({slot_structs}), seat -> {is_populated}))"
    )

"""Bit-pack the type, source and playback values of a valid event into one 64-bit integer.

Cleaning shuffles and sorts the entire log. Packing shrinks each row from 72 to 40 bytes and avoids
string comparisons. The encoding is lossless. Layout, from the least significant bit:

* 3 bits: the one-based event type code, which is 1 for a listen;
* 1 bit: the organic flag;
* 12 bits: the low bits of the track length;
* 31 bits: the played percentage;
* 16 bits: the high bits of the track length.

A typical event therefore uses only the lowest three bytes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunemart.functions.events import IS_LISTEN, EVENT_TYPES_ARRAY, EVENT_TYPE_CODE
from tunemart.schema import ACTION_TYPES

PACKED_COLUMNS = (
    "is_organic",
    "played_ratio_pct",
    "track_length_seconds",
    "event_type",
)

_TRACK_LENGTH = "bigint(coalesce(track_length_seconds, 0))"
_LOW_32_BITS_MASK = f"{2**32 - 1}L"

PACK_EXPR = f"""{EVENT_TYPE_CODE} | shiftleft(is_organic, 3) | shiftleft({_TRACK_LENGTH} & {2**12 - 1}, 4)
    | shiftleft(bigint(coalesce(played_ratio_pct, 0)), 16)
    | shiftleft(shiftright({_TRACK_LENGTH}, 12), 47) AS details"""

PACKED_TYPE_CODE = "int(details & 7)"

UNPACK_EXPRS = (
    "int(shiftright(details, 3) & 1) AS is_organic",
    f"if({PACKED_TYPE_CODE} = 1, int(shiftright(details, 16) & {2**31 - 1}), NULL)"
    " AS played_ratio_pct",
    f"if({PACKED_TYPE_CODE} = 1, (shiftright(details, 4) & {2**12 - 1})"
    " | shiftleft(shiftright(details, 47), 12), NULL) AS track_length_seconds",
    f"element_at({EVENT_TYPES_ARRAY}, {PACKED_TYPE_CODE}) AS event_type",
)

_IS_PACKABLE = f"""is_organic IN (0, 1) AND (
    {IS_LISTEN} AND played_ratio_pct BETWEEN 0 AND {2**31 - 1}
        AND track_length_seconds BETWEEN 0 AND {2**28 - 1}
    OR event_type IN {ACTION_TYPES} AND played_ratio_pct IS NULL AND track_length_seconds IS NULL)"""

# Variants for possibly invalid events. If the values cannot be packed, `details` is set to 0 and
# the originals are kept in the `unfit` struct.
PACK_WITH_FALLBACK = (
    f"if({_IS_PACKABLE}, {PACK_EXPR.removesuffix(' AS details')}, 0) AS details",
    f"if({_IS_PACKABLE}, NULL, struct({', '.join(PACKED_COLUMNS)})) AS unfit",
)
UNPACK_WITH_FALLBACK = {
    name: f"if(details = 0, unfit.{name}, {expr.removesuffix(f' AS {name}')})"
    for name, expr in zip(PACKED_COLUMNS, UNPACK_EXPRS)
}


def interleave_halves(id_column: str) -> dict[str, Column]:
    """Regroup the 32-bit halves of a 64-bit ID and ``details`` into ``upper`` and ``lower``.

    Separating high-entropy bytes from mostly constant ones improves shuffle compression. The
    unused top bit of ``details`` flags a null ID.
    """
    id_sql = f"coalesce({id_column}, 0)"
    null_flag = f"shiftleft(bigint({id_column} IS NULL), 63)"
    return {
        "upper": F.expr(
            f"shiftrightunsigned({id_sql}, 32) | (details & ~{_LOW_32_BITS_MASK}) | {null_flag}"
        ),
        "lower": F.expr(f"({id_sql} & {_LOW_32_BITS_MASK}) | shiftleft(details, 32)"),
    }


def deinterleave_halves(id_column: str) -> dict[str, Column]:
    """Restore the ID and ``details`` columns from the output of ``interleave_halves``."""
    upper_details = f"upper & {2**63 - 2**32}L"
    return {
        id_column: F.expr(
            f"if(upper < 0, NULL, shiftleft(upper, 32) | (lower & {_LOW_32_BITS_MASK}))"
        ),
        "details": F.expr(f"({upper_details}) | shiftrightunsigned(lower, 32)"),
    }

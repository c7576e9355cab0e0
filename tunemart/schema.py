"""Input schemas, keys and categorical values of the event log.

Every column is nullable, so that invalid rows can be loaded and reported instead of failing a read.
"""

from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

EVENT_SCHEMA = StructType(
    [
        StructField("uid", LongType()),
        StructField("timestamp", LongType()),
        StructField("item_id", LongType()),
        StructField("is_organic", IntegerType()),
        StructField("played_ratio_pct", IntegerType()),
        StructField("track_length_seconds", LongType()),
        StructField("event_type", StringType()),
    ]
)
EVENT_COLUMNS = tuple(EVENT_SCHEMA.names)
LISTEN_COLUMNS = tuple(name for name in EVENT_COLUMNS if name != "event_type")
LIKE_COLUMNS = ("uid", "item_id", "timestamp", "is_organic")
CORE_COLUMNS = (*LIKE_COLUMNS, "event_type")

LIKE_SCHEMA = StructType([EVENT_SCHEMA[name] for name in LIKE_COLUMNS])
CORE_SCHEMA = StructType([EVENT_SCHEMA[name] for name in CORE_COLUMNS])
DELIVERY_SCHEMA = StructType([StructField("delivery_day", LongType()), *EVENT_SCHEMA])
REQUEST_SCHEMA = StructType(
    [
        StructField(name, LongType())
        for name in ("request_id", "uid", "item_id", "as_of_day")
    ]
)

BIN_KEY = ("uid", "timestamp")
PAIR_KEY = ("uid", "item_id")
STATE_KEY = (*PAIR_KEY, "state_family")

EVENT_TYPES = ("listen", "like", "unlike", "dislike", "undislike")
ACTION_TYPES = EVENT_TYPES[1:]
# Maps each state family, named after the action that sets it, to the action that clears it.
REVERSALS = {"like": "unlike", "dislike": "undislike"}

# User segments and content tiers, in display order.
SEGMENTS = ("Cold", "Explorer", "Mixed", "Passive")
TIERS = ("Head", "Torso", "Tail")

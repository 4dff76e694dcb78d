"""The flow table's column catalogue and type-widening rules.

A flow record carries 8 collector identity columns, 77 flow statistics in a
fixed order and the raw ``label``. Twelve statistics are constant in the
source data and are removed before modelling, leaving 65 model features.
Everything here works from a DataFrame's schema (metadata only).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Collector identity columns that precede the flow statistics.
IDENTITY_COLUMNS = (
    "flow_uid", "source_file", "flow_id", "source_ip", "source_port",
    "destination_ip", "destination_port", "timestamp",
)
LABEL_COLUMN = "label"
TARGET_COLUMN = "Label_binary"
KEY_COLUMN = "flow_uid"

# The twelve statistics that are constant in the source data and removed
# before modelling (PSH/URG/FIN/ECE flag columns and the six bulk columns).
REMOVED_CONSTANT_FEATURES = (
    "bwd_psh_flags", "fwd_urg_flags", "bwd_urg_flags", "fin_flag_count",
    "psh_flag_count", "ece_flag_count", "fwd_avg_bytes_per_bulk",
    "fwd_avg_packets_per_bulk", "fwd_avg_bulk_rate", "bwd_avg_bytes_per_bulk",
    "bwd_avg_packets_per_bulk", "bwd_avg_bulk_rate",
)

# Statistics the model features must include; preprocessing fails without them.
REQUIRED_FEATURES = ("protocol",)

INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)
_INT_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}


def is_integer_type(dt: T.DataType) -> bool:
    return isinstance(dt, INTEGER_TYPES)


def is_float_type(dt: T.DataType) -> bool:
    return isinstance(dt, FLOAT_TYPES)


def is_numeric_type(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def flow_stat_columns(df: DataFrame) -> list[str]:
    """The flow statistics in table order: every column that is neither an
    identity column nor the label (``protocol`` .. ``idle_min``)."""
    skip = set(IDENTITY_COLUMNS) | {LABEL_COLUMN}
    return [f.name for f in df.schema.fields if f.name not in skip]


def model_features(df: DataFrame, removed=REMOVED_CONSTANT_FEATURES) -> list[str]:
    """The model features: numeric flow statistics minus the removed constants."""
    removed = set(removed)
    types = {f.name: f.dataType for f in df.schema.fields}
    return [c for c in flow_stat_columns(df) if c not in removed and is_numeric_type(types[c])]


def wider_type(a: T.DataType, b: T.DataType) -> T.DataType:
    """Smallest type both values fit in: int widths widen, float widens to
    double, integer mixed with floating point becomes double. Other
    differences, such as a number against text, are refused."""
    if a == b:
        return a
    if is_integer_type(a) and is_integer_type(b):
        return a if _INT_RANK[type(a)] >= _INT_RANK[type(b)] else b
    if is_numeric_type(a) and is_numeric_type(b):
        return T.DoubleType()
    raise TypeError(f"{a.simpleString()} and {b.simpleString()} have no common type")


def type_category(a: T.DataType, b: T.DataType) -> str:
    """Classify a type difference: integer_types, floating_point_types or other_types."""
    if is_integer_type(a) and is_integer_type(b):
        return "integer_types"
    if is_float_type(a) and is_float_type(b):
        return "floating_point_types"
    return "other_types"


def union_widened(frames: list[DataFrame]) -> DataFrame:
    """``unionByName`` of frames whose columns agree by name but whose numeric
    widths drift; each column is cast to the widest type seen. Column order
    follows the first frame; columns missing from a frame become null."""
    order: list[str] = []
    target: dict[str, T.DataType] = {}
    for df in frames:
        for f in df.schema.fields:
            if f.name not in target:
                order.append(f.name)
                target[f.name] = f.dataType
            else:
                try:
                    target[f.name] = wider_type(target[f.name], f.dataType)
                except TypeError as error:
                    raise TypeError(f"column {f.name}: {error}") from None
    aligned = []
    for df in frames:
        have = set(df.columns)
        aligned.append(df.select([
            (F.col(c).cast(target[c]) if c in have else F.lit(None).cast(target[c])).alias(c)
            for c in order
        ]))
    out = aligned[0]
    for df in aligned[1:]:
        out = out.unionByName(df)
    return out

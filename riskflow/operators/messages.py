"""Decoding, rejecting and encoding messages of the transaction topic.

The same functions serve a batch table of messages and a streaming
DataFrame: they are projections and filters only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.columns import FEATURES, MESSAGE_ID, WIRE_FIELDS
from riskflow.functions.codec import (
    encode_transaction,
    parse_payload,
    payload_fields,
    reject_reason,
    truncated_label,
)

REASON = "reason"
_TEXT = "__text"
_TYPED = "__typed"


def with_decoded(
    messages: DataFrame, value: str = "msg_value", fields: Sequence[str] = WIRE_FIELDS
) -> DataFrame:
    """Add ``reason`` (null for a usable payload), the decoded columns,
    ``class_value`` and ``label`` (``Class`` truncated toward zero).

    ``fields`` are the wire fields to decode and type-check: all 31 by
    default, ``riskflow.functions.codec.RULE_FIELDS`` (``Time``, ``Amount``, ``Class``) for rule
    scoring, where a wrongly typed ``V`` field does not matter.  Each step
    is its own projection so the payload is parsed once per row
    and the parsed struct is shared by every derived column.
    """
    staged = messages.withColumn(_TEXT, F.col(value).cast("string"))
    wire = list(fields) if "Class" in fields else [*fields, "Class"]
    staged = staged.withColumn(_TYPED, parse_payload(F.col(_TEXT), wire))
    staged = staged.withColumn(REASON, reject_reason(value, _TEXT, _TYPED, wire))
    keep = [f"`{c}`" for c in messages.columns] + [REASON]
    out = staged.selectExpr(*keep, *payload_fields(_TYPED, REASON, wire))
    return out.withColumn("label", truncated_label(F.col("class_value")))


def _keep_where(df: DataFrame, condition, columns: list[str]) -> DataFrame:
    """Rows meeting ``condition``, restricted to ``columns``.

    Written as ``inline`` of a one-element array rather than ``where``: the
    optimizer would push a filter below the decoding projections and inline
    the JSON parse into it once per use, while a generator evaluates
    its input once per row.
    """
    packed = F.when(condition, F.array(F.struct(*[F.col(c) for c in columns])))
    return df.select(F.inline(packed))


def accepted(decoded: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Usable messages (``reason`` is null), with ``columns`` (default: all but reason)."""
    cols = columns or [c for c in decoded.columns if c != REASON]
    return _keep_where(decoded, F.col(REASON).isNull(), cols)


def rejected(decoded: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Messages that cannot be used, with ``columns`` (default: all)."""
    return _keep_where(decoded, F.col(REASON).isNotNull(), columns or decoded.columns)


def decode_messages(messages: DataFrame, id_columns: list[str] = MESSAGE_ID) -> DataFrame:
    """Typed transaction rows of the usable messages.

    Columns: the message id, ``time_s``, ``v1``..``v28``, ``amount`` (null when
    absent or null; NaN and infinities kept) and ``label``, ``Class`` truncated
    toward zero (null when absent, null or non-finite).  Retried duplicates
    stay separate rows.
    """
    return accepted(with_decoded(messages), [*id_columns, *FEATURES, "label"])


def malformed_messages(messages: DataFrame, id_columns: list[str] = MESSAGE_ID) -> DataFrame:
    """Messages that cannot be decoded: id, raw ``msg_value`` and ``reason``."""
    return rejected(with_decoded(messages), [*id_columns, "msg_value", REASON])


def encode_messages(txns: DataFrame, key: str = "txn_id") -> DataFrame:
    """``key`` and ``value``, the JSON body of each transaction, label included."""
    return txns.select(key, encode_transaction().alias("value"))

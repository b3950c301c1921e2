"""Encode changes to a continuously updated result as changelog messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, struct, when


def to_retraction_messages(
    updates: DataFrame, value_col: str, old_value: Column
) -> DataFrame:
    """Convert each update into a retraction of ``old_value`` (if not null) and an add message for ``value_col``.

    The ``is_add`` flag gives the message type. Consumers can apply the messages without a key.
    """
    retraction = struct(lit(False).alias("is_add"), old_value.alias("value"))
    addition = struct(lit(True).alias("is_add"), col(value_col).alias("value"))
    messages = updates.withColumn("_message", explode(array(retraction, addition)))
    messages = messages.filter("_message.is_add OR _message.value IS NOT NULL")
    return messages.withColumns(
        {"is_add": col("_message.is_add"), value_col: col("_message.value")}
    ).drop("_message")


def to_upsert_messages(
    updates: DataFrame, value_col: str, new_value: Column, old_value: Column
) -> DataFrame:
    """Convert each update of a keyed result into at most one message. A null value means the key is absent.

    ``change_type`` is ``upsert`` with the new value in ``value_col``, or ``delete`` with null.
    No-op updates are dropped.
    """
    change_type = when(new_value.isNull(), "delete").otherwise("upsert")
    return updates.filter(~new_value.eqNullSafe(old_value)).withColumns(
        {"change_type": change_type, value_col: new_value}
    )

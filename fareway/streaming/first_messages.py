"""Which message for a trip came first, kept up to date while messages stream in.

A trip can be sent more than once, and its messages can be read in any order.  Results
that count each trip once must count its earliest message, and take back what they
counted when an earlier one turns up.  The state is kept for blocks of trip numbers, so
that a micro-batch compares all its messages of a block with those known at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: Trip numbers whose first messages are kept together.
BLOCK_TRIPS = 4096
ORDER = ["sent", "offset", "partition"]
CHANGE = "first"


def _as_bytes(rows: pd.DataFrame) -> bytes:
    table = pa.Table.from_pandas(rows, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _from_bytes(data: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(data).read_pandas()


def first_changes(known: pd.DataFrame | None, arrived: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """The first message of every trip now, and `arrived` with what changed.

    `first` is 1 for a message that now counts for its trip and 0 for any other; a known
    message that no longer counts is added with -1.
    """
    both = pd.concat([arrived if known is None else known, arrived.iloc[:0] if known is None else arrived], ignore_index=True)
    n_known = 0 if known is None else len(known)
    both["at"] = range(len(both))  # a message that is read again doesn't replace itself
    winners = both[both["_named"]].sort_values(["trip_id", *ORDER, "at"]).drop_duplicates("trip_id")
    counts = both["at"].isin(winners["at"])
    both[CHANGE] = counts.astype("int64") - (both["at"] < n_known)
    changes = both[(both["at"] >= n_known) | (both[CHANGE] < 0)]
    return winners.drop(columns="at"), changes.drop(columns="at")


def with_first(messages: DataFrame) -> DataFrame:
    """Every message of a stream with `first`, and again with -1 once it no longer counts.

    `messages` has the columns `trip_id`, `sent`, `offset` and `partition` as whole numbers,
    and any others that the caller needs back.  Null is allowed in `trip_id` alone;
    messages without one never count.  The sum of `first` over all rows is the number of
    different trips, whatever the order in which messages arrive and however often.
    """
    named = messages.withColumns({"_named": F.col("trip_id").isNotNull(), "trip_id": F.coalesce("trip_id", F.lit(0))})
    result = T.StructType([*named.schema.fields, T.StructField(CHANGE, T.LongType())])
    columns = result.fieldNames()

    def update(_, arrived: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = _from_bytes(state.get[0]) if state.exists else None
        first, changes = first_changes(known, pd.concat(arrived, ignore_index=True))
        if len(first):
            state.update((_as_bytes(first),))
        yield changes[columns]

    # Messages without a trip have no state; they are spread by offset.
    block = F.when(F.col("_named"), F.floor(F.col("trip_id") / F.lit(BLOCK_TRIPS))).otherwise(F.pmod("offset", F.lit(64)))
    grouped = named.withColumn("_block", block).groupBy("_named", "_block")
    changes = grouped.applyInPandasWithState(update, result, "messages binary", "append", GroupStateTimeout.NoTimeout)
    return changes.withColumn("trip_id", F.when(F.col("_named"), F.col("trip_id"))).drop("_named")

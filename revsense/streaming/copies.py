"""Leave out archive copies of messages, however late they come, at a few bits of state per message.

``dropDuplicates`` on the message key remembers every key for good. Offsets of
a topic partition are dense numbers, so here one bit stands for each: the state
holds one bitmap per topic partition and block of offsets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Offsets per bitmap, which takes an eighth of that in bytes.
BLOCK = 1 << 15


def unseen(offsets: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Which of the offsets of one block come for the first time; marks them in the bitmap ``seen``."""
    place = offsets % BLOCK
    byte, bit = place >> 3, np.left_shift(1, place & 7).astype(np.uint8)
    new = (seen[byte] & bit) == 0
    _, first = np.unique(place, return_index=True)
    once = np.zeros(len(place), bool)
    once[first] = True
    new &= once
    np.bitwise_or.at(seen, byte[new], bit[new])
    return new


def _keep_unseen(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    seen = np.frombuffer(state.get[0], np.uint8).copy() if state.exists else np.zeros(BLOCK // 8, np.uint8)
    for some in rows:
        yield some[unseen(some["offset"].to_numpy(np.int64), seen)].drop(columns="block")
    state.update((seen.tobytes(),))


def drop_copies(stream: DataFrame) -> DataFrame:
    """The rows of a stream of messages without copies of the same topic, partition and offset.

    The bitmaps are part of the checkpoint, so a restart forgets nothing. A
    group is one block of offsets of one partition, at most ``BLOCK``
    messages and their copies.
    """
    block = F.floor(F.col("offset") / F.lit(BLOCK))
    groups = stream.withColumn("block", block).groupBy("topic", "partition", "block")
    return groups.applyInPandasWithState(
        _keep_unseen, stream.schema, "seen binary", "append", GroupStateTimeout.NoTimeout
    )

"""SHA-256 digests over many rows in order, without holding the rows of one digest together."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def joined_sha256(
    rows: DataFrame, key: list[str], order: list[str], piece: str, separator: str
) -> DataFrame:
    """``key`` and ``sha256`` of each key's ``piece`` values, joined in ``order``.

    The rows of a key stream through one task, because every digest depends on the text before it;
    only the running digest stays in memory. Null pieces count as empty.
    """
    names = [*key, piece]
    gap = separator.encode()
    schema = T.StructType([*[rows.schema[k] for k in key], T.StructField("sha256", T.StringType())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running, types = None, None, []

        def finished(done: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*done))
            return pa.RecordBatch.from_arrays(
                [*[pa.array(c, t) for c, t in zip(columns, types)], pa.array(columns[-1])],
                names=[*key, "sha256"])

        for batch in batches:
            types, done = [batch.column(i).type for i in range(len(key))], []
            for *mine, text in zip(*[column.to_pylist() for column in batch.columns]):
                if running is None or mine != current:
                    if running is not None:
                        done.append((*current, running.hexdigest()))
                    current, running = mine, hashlib.sha256()
                else:
                    running.update(gap)
                running.update((text or "").encode("utf-8", "replace"))
            if done:
                yield finished(done)
        if running is not None:
            yield finished([(*current, running.hexdigest())])

    return rows.repartition(*key).sortWithinPartitions(*key, *order).select(*names).mapInArrow(
        digest, schema)

"""Lookup tables from n-gram to numeric value, hash-partitioned so each partition fits one task.

N-grams are the rows of a matrix of word ids. All have the same width; shorter ones are left-padded
with ``NOTHING``. They are compared id by id, so hash collisions cannot cause false matches.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from hoplake.llm import messages
from hoplake.llm.arrays import (
    GOLDEN_RATIO,
    distinct_rows,
    factorize_rows,
    run_offsets,
    splitmix64_mix,
)
from hoplake.llm.vocabulary import NOTHING

_NGRAMS_PER_ROW = 2**12


def ngram_orders(ngrams: np.ndarray) -> np.ndarray:
    return sum(column != NOTHING for column in ngrams.T)


def ngram_contexts(ngrams: np.ndarray) -> np.ndarray:
    """Return the n-grams without their last word."""
    return np.insert(ngrams[:, :-1], 0, NOTHING, axis=1)


def ngram_suffixes(ngrams: np.ndarray) -> np.ndarray:
    """Return the n-grams without their first word."""
    return np.where(ngram_contexts(ngrams) == NOTHING, NOTHING, ngrams)


def ngram_partition_ids(ngrams: np.ndarray, n_partitions: int) -> np.ndarray:
    """Return each n-gram's partition id, hashing all its words to avoid skew from common words."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes = hashes * GOLDEN_RATIO + column.view(np.uint64)
    return (splitmix64_mix(hashes) % np.uint64(n_partitions)).view(np.int64)


def pack_ngram_rows(
    partition_id: int, ngrams: np.ndarray, values: np.ndarray, **labels: np.ndarray
) -> pa.Table:
    """Pack a partition into rows of ``size`` n-gram ``ids`` and ``values`` that share labels."""
    offsets = run_offsets(np.arange(len(ngrams)) // _NGRAMS_PER_ROW, *labels.values())
    columns = {
        "part": np.full(len(offsets) - 1, partition_id),
        "size": np.diff(offsets),
        "ids": messages.pack(ngrams, offsets),
        "values": messages.pack(values, offsets),
    }
    return pa.table(
        columns | {name: label[offsets[:-1]] for name, label in labels.items()}
    )


@dataclass(frozen=True)
class NgramTable:
    """Stored ``pack_ngram_rows`` output for n-grams of one ``width``, in ``n_parts`` partitions."""

    rows: DataFrame
    width: int
    n_parts: int

    def consult(
        self,
        df: DataFrame,
        extract_ngrams: Callable[[pa.Table], np.ndarray],
        build_result: Callable[[int, pa.Table, np.ndarray, np.ndarray], pa.Table],
        schema: str,
        n_tasks: int,
    ) -> DataFrame:
        """Look up the n-grams requested by each partition of ``df``. Missing n-grams map to 0.

        ``build_result`` receives the partition id, its rows sorted by ``ids``, the requested
        n-grams and their values. A table with fewer than ``n_tasks`` partitions is replicated to
        distribute the requests across that many tasks.
        """
        width, n_partitions = self.width, self.n_parts
        n_replicas = messages.required_partitions(n_tasks, n_partitions)
        has_int_values = self.rows.schema["values"].dataType.elementType == LongType()

        def route_ngrams(sender: int, ngrams: np.ndarray) -> np.ndarray:
            return (
                ngram_partition_ids(ngrams, n_partitions) * n_replicas
                + sender % n_replicas
            )

        def send_requests(sender: int, rows: pa.Table) -> pa.Table:
            ngrams, _ = distinct_rows(extract_ngrams(rows.sort_by("ids")))
            return messages.scatter(sender, route_ngrams(sender, ngrams), ids=ngrams)

        def handle_requests(
            partition_id: int, stored: pa.Table, requests: pa.Table
        ) -> pa.Table:
            values = messages.unpack(stored["values"])
            combined_ids = pa.chunked_array(
                stored["ids"].chunks + requests["ids"].chunks, pa.binary()
            )
            # The stored n-grams are distinct and come first, so their codes are their positions.
            codes, _ = factorize_rows(messages.unpack(combined_ids).reshape(-1, width))
            results = np.append(values, 0).take(codes[len(values) :], mode="clip")
            return messages.build_replies(
                partition_id, requests, results[:, None] if has_int_values else results
            )

        def handle_replies(sender: int, rows: pa.Table, replies: pa.Table) -> pa.Table:
            rows = rows.sort_by("ids")
            ngrams = extract_ngrams(rows)
            unique_ngrams, codes = distinct_rows(ngrams)
            values = messages.gather_replies(
                route_ngrams(sender, unique_ngrams), replies
            )[codes]
            return build_result(sender, rows, ngrams, values)

        first_replica = F.col("part") * n_replicas
        stored = self.rows.select(
            F.explode(F.sequence(first_replica, first_replica + n_replicas - 1)).alias(
                "part"
            ),
            "ids",
            "values",
        )
        requests = messages.apply_per_partition(
            df, send_requests, f"{messages.HEADER_SCHEMA}, ids binary"
        )
        reply_schema = f"{messages.HEADER_SCHEMA}, answers {'binary' if has_int_values else 'array<double>'}"
        replies = messages.cogroup_per_partition(
            stored, requests, handle_requests, reply_schema
        )
        return messages.cogroup_per_partition(df, replies, handle_replies, schema)

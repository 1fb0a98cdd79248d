"""Sums over item pairs that co-occur in a row, computed without exploding the pairs into rows.

The sums are entries of a matrix product. Each task multiplies a few thousand rows at a time and
emits one partial sum per item pair, so neither memory nor shuffle size grows with the pairs per row.
This suits catalogues of up to a few thousand items, regardless of the row count.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TILE_ROWS = 4096
TILE_ITEMS = 512
ONE = "1"

Products = Mapping[str, tuple[str, str]]


def collect_basket(item: str, **values: Column) -> Column:
    """Collect a group's items (distinct integers) and their numeric fields into a basket for ``pair_sums``."""
    numeric_fields = (
        value.cast("double").alias(name) for name, value in values.items()
    )
    return F.collect_list(
        F.struct(F.col(item).cast("long").alias("item"), *numeric_fields)
    )


def pair_sums(
    df: DataFrame, left: str, right: str, **products: tuple[str, str]
) -> DataFrame:
    """Compute the co-occurrence count (``rows``) and sums of products per ``left_item`` and ``right_item``.

    Each product names a numeric field of the left item and one of the right item; ``ONE`` is the constant 1.
    """
    products = {"rows": (ONE, ONE), **products}
    schema = ", ".join(
        ["left_item long", "right_item long", *(f"{name} double" for name in products)]
    )
    return (
        df.select(*dict.fromkeys([left, right]))
        .mapInArrow(partial(_multiply_batches, products), schema)
        .groupBy("left_item", "right_item")
        .agg(*(F.sum(name).alias(name) for name in products))
        .withColumn("rows", F.col("rows").cast("long"))
    )


def _multiply_batches(
    products: Products, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_offset in range(0, batch.num_rows, TILE_ROWS):
            baskets = batch.slice(row_offset, TILE_ROWS).columns
            for left_items, left in _iter_dense_tiles(baskets[0]):
                for right_items, right in _iter_dense_tiles(baskets[-1]):
                    sums = {
                        name: left[a].T @ right[b] for name, (a, b) in products.items()
                    }
                    i, j = np.nonzero(sums["rows"])
                    pairs = {"left_item": left_items[i], "right_item": right_items[j]}
                    yield pa.record_batch(
                        pairs | {name: sums[name][i, j] for name in products}
                    )


def _iter_dense_tiles(
    baskets: pa.ListArray,
) -> Iterator[tuple[np.ndarray, dict[str, np.ndarray]]]:
    """Yield tiles of the distinct items, each with a dense rows-by-items matrix per numeric field."""
    entries = baskets.flatten()
    row_indices = np.repeat(np.arange(len(baskets)), baskets.value_lengths().to_numpy())
    field_values = {
        field.name: entries.field(field.name).to_numpy() for field in entries.type
    }
    items, col_indices = np.unique(field_values.pop("item"), return_inverse=True)
    field_values[ONE] = np.ones(len(entries))
    for offset in range(0, len(items), TILE_ITEMS):
        tile_items = items[offset : offset + TILE_ITEMS]
        in_tile = (col_indices >= offset) & (col_indices < offset + TILE_ITEMS)
        matrices = {
            name: np.zeros((len(baskets), len(tile_items))) for name in field_values
        }
        for name, matrix in matrices.items():
            matrix[row_indices[in_tile], col_indices[in_tile] - offset] = field_values[
                name
            ][in_tile]
        yield tile_items, matrices

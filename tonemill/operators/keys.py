"""Look up keys in a large table without shuffling the whole table.

The key range is pushed down to the scan to skip row groups. Spark broadcasts small key sets. For larger ones it
builds a runtime Bloom filter, which drops most non-matching rows before the join's shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tonemill.operators.rows import literal
from tonemill.session import preferring

MAX_FILTER_BITS = 1 << 28

# Ten bits per key give a 1% false positive rate; below two, the rate is too high for the filter to be worthwhile.
_BITS_PER_KEY = 10
_LEAST_BITS_PER_KEY = 2


def _bloom_filter_settings(num_keys: int) -> dict[str, object]:
    """Return Bloom filter overrides. By default, Spark only builds one for under 10 MB of keys and estimates its size."""
    if not 0 < num_keys * _LEAST_BITS_PER_KEY <= MAX_FILTER_BITS:
        return {}
    num_bits = min(num_keys * _BITS_PER_KEY, MAX_FILTER_BITS)
    settings = {
        "creationSideThreshold": "1t",
        "applicationSideScanSizeThreshold": 0,
        "expectedNumItems": num_keys,
        "maxNumItems": num_keys,
        "numBits": num_bits,
        "maxNumBits": num_bits,
    }
    return {
        f"spark.sql.optimizer.runtime.bloomFilter.{name}": value
        for name, value in settings.items()
    }


@contextmanager
def key_lookup(keys: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that semi-joins a DataFrame to `keys` on all key columns. Run actions inside the `with` block.

    `keys` is read several times, so it should be materialized. The range filter uses its first column.
    """
    first_column = col(keys.columns[0])
    num_keys, min_key, max_key = keys.agg(
        count(first_column), F.min(first_column), F.max(first_column)
    ).first()
    in_range = first_column.between(literal(min_key), literal(max_key))
    with preferring(keys.sparkSession, _bloom_filter_settings(num_keys)):
        # Spark only builds a Bloom filter if the creation side has its own predicate.
        yield lambda rows: rows.filter(in_range).join(
            keys.filter(in_range), keys.columns, "left_semi"
        )

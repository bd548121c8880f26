"""Python functions on many small groups of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def apply_to_groups(rows: DataFrame, keys: list[str], function: Callable[[list[pd.DataFrame]], Iterable[list[list]]], fields: str) -> DataFrame:
    """``keys`` and ``fields`` of the rows that ``function`` makes of each group, for groups that are small and many.

    ``groupBy(keys).applyInPandas`` calls Python once for each group, which takes longer than the work on a small one.
    Here ``function`` gets a list of groups and returns a list of rows for each. A task holds one batch and one group.
    """
    schema = T.StructType([*(rows.schema[k] for k in keys), *T._parse_datatype_string(fields).fields])

    def results(batch: pd.DataFrame, bounds: np.ndarray) -> Iterator[pd.DataFrame]:
        groups = [batch.iloc[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        if groups:
            names = batch[keys].iloc[bounds[:-1]].itertuples(index=False, name=None)
            found = [[*name, *row] for name, made in zip(names, function(groups)) for row in made]
            yield pd.DataFrame(found, columns=schema.names, dtype=object)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            if held is not None:
                batch = pd.concat([held, batch], ignore_index=True)
            if len(batch):
                number = batch.groupby(keys, sort=False, dropna=False).ngroup().to_numpy()
                starts = np.flatnonzero(np.diff(number, prepend=-1))
                yield from results(batch, starts)
                held = batch.iloc[starts[-1] :].copy()  # the next batch may have more of it
        if held is not None:
            yield from results(held, np.array([0, len(held)]))

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(run, schema)

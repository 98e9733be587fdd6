"""Iterative proportional fitting of cells to two sets of totals."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from shirestats.functions.arithmetic import safe_divide
from shirestats.functions.expressions import named_columns
from shirestats.operators.joins import salted_join
from shirestats.operators.sizes import MAX_ROWS_PER_TASK, split_skewed_groups
from shirestats.storage.workspace import checkpoint

_CELLS_PER_BUNDLE = 100_000


@dataclass(frozen=True)
class Margin:
    """Groups of cells (``keys``) and the column with the total that each should add up to."""

    keys: Sequence[str]
    target: str


def rake(
    cells: DataFrame,
    seed: str,
    wide: Margin,
    narrow: Margin,
    sweeps: int,
    limit: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Add ``estimate``: the seeds scaled to the wide and then the narrow totals, ``sweeps`` times.

    Seeds must be positive and targets not negative. A group stays unchanged if its target is
    null or its estimates add up to zero. Wide groups may have any size; narrow ones are small.

    The keys that both margins share divide the cells into independent blocks. Blocks of up to
    ``limit`` cells do all their sweeps inside one task. Larger ones sweep across the cluster.
    """
    if sweeps < 1:
        raise ValueError("sweeps must be at least 1")
    block = [key for key in wide.keys if key in narrow.keys]
    small, large = split_skewed_groups(checkpoint(cells), block, limit)
    raked = _rake_in_memory(small, block, seed, [wide, narrow], sweeps)
    if large is None:
        return raked
    return raked.unionByName(_rake_distributed(large, seed, wide, narrow, sweeps))


def _rake_in_memory(
    cells: DataFrame,
    block: Sequence[str],
    seed: str,
    margins: Sequence[Margin],
    sweeps: int,
) -> DataFrame:
    """Bundle whole blocks, so that NumPy works on long arrays and not on many tiny groups."""
    layout = [(list(margin.keys), margin.target) for margin in margins]

    def rake_bundle(bundle: pd.DataFrame) -> pd.DataFrame:
        estimate = bundle[seed].to_numpy(dtype=float, copy=True)
        steps = [
            (
                bundle.groupby(keys, sort=False).ngroup().to_numpy(),
                bundle[target].to_numpy(float),
            )
            for keys, target in layout
        ]
        for group, target in steps * sweeps:
            total = np.bincount(group, weights=estimate)[group]
            scalable = (total != 0) & ~np.isnan(target)
            estimate[scalable] *= target[scalable] / total[scalable]
        return bundle.drop(columns="_bundle").assign(estimate=estimate)

    n_cores = cells.sparkSession.sparkContext.defaultParallelism
    n_bundles = max(cells.count() // _CELLS_PER_BUNDLE, n_cores)
    bundled = cells.select(
        "*", *named_columns(_bundle=f"pmod(xxhash64({', '.join(block)}), {n_bundles})")
    )
    schema = StructType([*cells.schema, StructField("estimate", DoubleType())])
    return bundled.groupBy("_bundle").applyInPandas(rake_bundle, schema)


def _rake_distributed(
    cells: DataFrame, seed: str, wide: Margin, narrow: Margin, sweeps: int
) -> DataFrame:
    """Sum wide groups by partial aggregation and narrow ones in a window.

    Scaling a narrow group undoes its previous scaling, so all that one sweep hands to the next
    is one factor per wide group, and the plan grows only linearly with the sweeps.
    """
    pinned = checkpoint(cells)
    weight = f"{seed} * _factor"
    narrow_sum = f"sum({weight}) OVER (PARTITION BY {', '.join(narrow.keys)})"
    estimate = f"{weight} * coalesce({safe_divide(narrow.target, narrow_sum)}, 1D)"
    factor = f"max(_factor) * coalesce({safe_divide(f'max({wide.target})', 'sum(estimate)')}, 1D)"

    scaled = pinned.select("*", *named_columns(_factor="1D", estimate=seed))
    for _ in range(sweeps):
        factors = scaled.groupBy(*wide.keys).agg(*named_columns(_factor=factor))
        weighted = salted_join(pinned, factors, wide.keys, spread_by=narrow.keys)
        scaled = weighted.select("*", *named_columns(estimate=estimate))
    return scaled.drop("_factor")

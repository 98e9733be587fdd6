"""Detection of conflicting values for one figure and fetch time, during an existing load log scan.

Such a figure has no well-defined latest value, so a pivot would pick one nondeterministically.
"""

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation

from shirestats.functions.expressions import named_columns
from shirestats.operators.figures import get_latest_fetch
from shirestats.operators.gathering import repartition_skew_aware


class ConflictError(ValueError):
    """A load log contains conflicting values. Nothing built from it has been published."""


class ConflictObserver:
    """Counts conflicts as observed metrics of a single write, avoiding an extra scan.

    Every returned DataFrame must feed into that write. Call :meth:`verify` afterwards.
    """

    def __init__(self) -> None:
        self._watched: list[tuple[str, Observation, DataFrame]] = []

    def distinct_fetches(
        self, table: str, log: DataFrame, figure: Sequence[str], values: Sequence[str]
    ) -> DataFrame:
        """Return one row per figure and ``fetched_at``, checking ``values[0]`` for conflicts.

        A null conflicts with any number. Duplicates are combined map-side, before the shuffle.
        """
        fetch_keys = [*figure, "fetched_at"]
        fetches_df = _flag_conflicting_fetches(log, fetch_keys, values)
        return self._observed(table, fetches_df, fetch_keys, fetches_df)

    def latest_fetches(
        self, table: str, log: DataFrame, figure: Sequence[str], values: Sequence[str]
    ) -> DataFrame:
        """Return the same rows as :func:`get_latest_fetch`, checking all fetches for conflicts.

        For a large log, :func:`repartition_skew_aware` partitions by area or series, falling back
        to the full figure key, so one sort serves both the conflict check and the deduplication.
        A log with a skewed figure key is aggregated instead.
        """
        partitioned_df = repartition_skew_aware(log, figure[:1], figure)
        if partitioned_df is log:
            return get_latest_fetch(
                self.distinct_fetches(table, log, figure, values), figure, values
            )
        fetch_keys = [*figure, "fetched_at"]
        value = values[0]
        window = f"OVER (PARTITION BY {', '.join(figure)} ORDER BY fetched_at, {', '.join(values)})"
        is_last = f"lead(false, 1, true) {window}"
        is_same_fetch = f"NOT {is_last} AND fetched_at <=> lead(fetched_at) {window}"
        has_conflict = f"{is_same_fetch} AND NOT {value} <=> lead({value}) {window}"
        flagged_df = partitioned_df.select(
            *fetch_keys,
            *values,
            *named_columns(_is_last=is_last, _differs=has_conflict),
        )
        value_exprs = {name: f"IF(fetched_at IS NULL, NULL, {name})" for name in values}
        fetches_df = _flag_conflicting_fetches(log, fetch_keys, values)
        latest_df = self._observed(table, flagged_df, fetch_keys, fetches_df).where(
            "_is_last"
        )
        return latest_df.select(*figure, *named_columns(**value_exprs), "fetched_at")

    def verify(self) -> None:
        """Raise :class:`ConflictError` listing every log that has conflicts, if any."""
        errors = []
        for table, observation, recount_df in self._watched:
            if _metrics_of(observation).get("n_conflicts") == 0:
                continue
            summary = recount_df.first()
            if summary["n_conflicts"]:
                errors.append(
                    f"{summary['n_conflicts']} in {table}, such as ({summary['example']})"
                )
        if errors:
            raise ConflictError(
                f"figures with two values at one fetch time: {'; '.join(errors)}"
            )

    def _observed(
        self,
        table: str,
        flagged_df: DataFrame,
        fetch_keys: Sequence[str],
        fetches_df: DataFrame,
    ) -> DataFrame:
        """Observe ``flagged_df`` to detect conflicts; keep ``fetches_df`` for an exact count."""
        metrics = named_columns(
            n_conflicts="count(IF(_differs, 1, NULL))",
            example=f"min(IF(_differs, concat_ws(', ', {', '.join(fetch_keys)}), NULL))",
        )
        observation = Observation()
        self._watched.append((table, observation, fetches_df.agg(*metrics)))
        return flagged_df.observe(observation, *metrics).drop("_differs")


def _flag_conflicting_fetches(
    log: DataFrame, fetch_keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return one row per fetch, with ``_differs`` true where its rows disagree on ``values[0]``."""
    value = values[0]
    has_conflict = f"min({value}) < max({value}) OR count({value}) NOT IN (0, count(1))"
    value_aggs = {name: f"max({name})" for name in values}
    return log.groupBy(*fetch_keys).agg(
        *named_columns(**value_aggs, _differs=has_conflict)
    )


def _metrics_of(observation: Observation) -> dict:
    """Return the observed metrics, or an empty dict if Spark pruned their plan branch as empty."""
    try:
        return observation.get
    except Py4JJavaError:
        return {}

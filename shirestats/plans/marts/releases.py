"""Publish the three marts together as numbered releases that can be rolled back.

A release is first *staged*: built, validated and recorded, but not served. It can then be diffed
against any other release, cell by cell, before a version switch makes it live.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from shirestats.functions.expressions import literal, named_columns
from shirestats.operators.differences import (
    to_double_array,
    find_changed_cells,
    values_differ,
)
from shirestats.operators.panels import union_by_name, union_with_tag
from shirestats.plans.marts.amendments import (
    apply_history_overrides,
    filter_fetches,
    recover_output_dir,
)
from shirestats.plans.marts.catalog import (
    AREA_EXPR_BY_LEVEL,
    MART_INPUTS,
    MARTS,
    STATE_EXPR_BY_LEVEL,
)
from shirestats.plans.marts.cut_offs import PointInTimeSnapshots
from shirestats.session import run_concurrently
from shirestats.settings import DEFAULT_SETTINGS, Settings
from shirestats.sources.inputs import Inputs
from shirestats.storage.journal import Journal
from shirestats.storage.publishing import PublicationError
from shirestats.storage.serving import (
    TableVersion,
    ServingLayer,
    VersionSwitch,
    parse_table_versions,
)
from shirestats.storage.tables import Table


@dataclass(frozen=True)
class Release:
    """The table versions of the three marts, built from data fetched ``before`` a shared cutoff."""

    number: int
    before: str | None
    editions: dict[str, TableVersion]


@dataclass(frozen=True)
class PublishStep:
    """A step that publishes the next release, from data fetched before a cutoff or from all data."""

    before: datetime | None = None


@dataclass(frozen=True)
class RollbackStep:
    """A step that rolls back to the release of the n-th publish step."""

    to: int


DEFAULT_CUTOFF = datetime(2026, 1, 1)
DEFAULT_STEPS = (
    PublishStep(datetime(2025, 1, 1)),
    PublishStep(DEFAULT_CUTOFF),
    RollbackStep(1),
    PublishStep(),
)
_ROW_KEYS = ["state_abbr", "geo_id", "date"]


class ReleaseManager:
    """Manages the releases in an output directory. Recovers the live tables on initialization."""

    def __init__(self, spark: SparkSession, output_dir: str | None) -> None:
        self.spark = spark
        self.output_dir = recover_output_dir(spark, output_dir)
        self.outlet = ServingLayer(spark, self.output_dir)
        self._journal = Journal(self.outlet.folder, "_releases")

    def kept(self) -> list[Release]:
        """Return the releases that have not expired, oldest first."""
        releases = (
            Release(**entry | {"editions": parse_table_versions(entry["editions"])})
            for entry in self._journal
        )
        return [release for release in releases if self._is_whole(release)]

    def publish(
        self,
        inputs: Inputs,
        fetched_before: datetime | None = None,
        settings: Settings = DEFAULT_SETTINGS,
        snapshots: PointInTimeSnapshots | None = None,
    ) -> VersionSwitch:
        """:meth:`stage` a release and make it live immediately."""
        return self.serve(
            self.stage(inputs, fetched_before, settings, snapshots).number
        )

    def stage(
        self,
        inputs: Inputs,
        fetched_before: datetime | None = None,
        settings: Settings = DEFAULT_SETTINGS,
        snapshots: PointInTimeSnapshots | None = None,
    ) -> Release:
        """Build the marts from data fetched before a cutoff (UTC), or from all data.

        Staging fails on a duplicate key, or if a record the marts read has conflicting values at
        the same fetch time. A retained release with the same inputs, such as one whose version
        switch failed, is returned without a rebuild. Releases given the same ``snapshots`` share
        one reduction of the load logs.
        """
        inputs.check(MART_INPUTS)
        resolved_inputs = apply_history_overrides(inputs, MART_INPUTS, self.output_dir)
        load_snapshot = snapshots and partial(
            snapshots.known_before,
            resolved_inputs,
            fetched_before,
            settings,
            files=resolved_inputs.fingerprint(MART_INPUTS),
        )
        if fetched_before:
            resolved_inputs = filter_fetches(
                resolved_inputs, f"fetched_at < TIMESTAMP_NTZ '{fetched_before}'"
            )
        return self.stage_from(resolved_inputs, settings, fetched_before, load_snapshot)

    def stage_from(
        self,
        inputs: Inputs,
        settings: Settings = DEFAULT_SETTINGS,
        fetched_before: datetime | None = None,
        load_snapshot: Callable[[bool], Inputs] | None = None,
    ) -> Release:
        """Like :meth:`stage`, but use the inputs as is. ``fetched_before`` is only recorded.

        ``load_snapshot`` returns equivalent inputs with fewer rows, and is called only if a build
        is needed. Its argument is whether the mart being built reads counties.
        """
        marts = {mart.publication.name: mart.direct() for mart in MARTS.values()}
        fingerprints = {
            name: mart.stamp(inputs, settings) for name, mart in marts.items()
        }
        for release in self.kept():
            if fingerprints == {
                name: version.stamp for name, version in release.editions.items()
            }:
                return release

        tasks = {}
        for name, mart in marts.items():
            mart_inputs = (
                load_snapshot("counties" in mart.tables) if load_snapshot else inputs
            )
            tasks[name] = partial(
                mart.draft, mart_inputs, self.output_dir, settings, fingerprints[name]
            )
        versions = run_concurrently(self.spark, tasks)
        release = Release(
            len(self._journal) + 1, fetched_before and str(fetched_before), versions
        )
        self._journal.write(release.number, asdict(release))
        return release

    def serve(
        self, release_number: int, max_loss: float | None = None
    ) -> VersionSwitch:
        """Make a staged release live.

        If ``max_loss`` is set, the release is rejected when any mart would lose more than that
        fraction of its live non-null metric values, as happens when a log is only partly delivered.
        """
        release = self._release(release_number)
        if max_loss is not None:
            self._check_losses(release, max_loss)
        return self.outlet.switch(release.editions, "publish", release_number)

    def roll_back(self, release_number: int) -> VersionSwitch:
        """Make a retained release live again. Its files are renamed, not rewritten."""
        return self.outlet.switch(
            self._release(release_number).editions, "roll back", release_number
        )

    def compare(self, new_number: int, old_number: int | None = None) -> DataFrame:
        """Return a cell-level diff of a retained release against another release or the live tables.

        The result has one row per ``mart``, ``state_abbr``, ``geo_id``, ``date`` and ``column_name``,
        with ``old_value``, ``new_value`` and the ``change`` type: added, removed or revised. Missing
        rows are treated as all null.
        """
        old_versions = (
            self.outlet.live()
            if old_number is None
            else self._release(old_number).editions
        )
        new_versions = self._release(new_number).editions
        diffs = {
            name: find_changed_cells(
                self._rows(name, old_versions),
                self._rows(name, new_versions),
                _ROW_KEYS,
                mart.publication.figures,
            )
            for name, mart in MARTS.items()
        }
        change_type_expr = """CASE WHEN old_value IS NULL THEN 'added'
                         WHEN new_value IS NULL THEN 'removed' ELSE 'revised' END"""
        return union_with_tag(diffs, "mart").select(
            "mart",
            *_ROW_KEYS,
            "column_name",
            "old_value",
            "new_value",
            *named_columns(change=change_type_expr),
        )

    def expire(self) -> list[str]:
        """Delete every version of the three marts that this run wrote and that is not live."""
        tables = (self.outlet.table(mart.publication.name) for mart in MARTS.values())
        return [path for table in tables for path in table.expire()]

    def changes(
        self, switches: Sequence[VersionSwitch], start: VersionSwitch | None = None
    ) -> DataFrame:
        """Summarize what each successive switch changed, per ``mart``, ``state_abbr`` and ``date``.

        ``switch_no`` numbers the given switches from 1. The first is compared with the tables live
        after ``start``, or with empty tables. Missing rows are treated as all null.
        """
        live_history = [
            start.live if start else {},
            *(switch.live for switch in switches),
        ]
        live_dfs = [union_by_name(self._cells(versions)) for versions in live_history]
        group_keys = ["mart", "state_abbr", "date"]
        changed_flags_expr = f"zip_with(nvl(old, array()), nvl(new, array()), (a, b) -> {values_differ('a', 'b')})"
        aggregations = named_columns(
            n_rows="count(new)",
            n_added="count_if(old IS NULL)",
            n_removed="count_if(new IS NULL)",
            n_changed_values=f"sum(size(filter({changed_flags_expr}, changed -> changed)))",
        )
        # switch_no is not part of the join key, so all joins on a release reuse the same shuffle.
        pairs = pairwise(live_dfs if switches else [live_dfs[0].limit(0)] * 2)
        joined_df = union_by_name(
            old_df.withColumnRenamed("cells", "old")
            .join(
                new_df.withColumnRenamed("cells", "new"), ["mart", *_ROW_KEYS], "full"
            )
            .selectExpr("*", f"{switch_no} AS switch_no")
            for switch_no, (old_df, new_df) in enumerate(pairs, 1)
        )
        return joined_df.groupBy("switch_no", *group_keys).agg(*aggregations)

    def _cells(self, versions: Mapping[str, TableVersion]) -> Iterator[DataFrame]:
        """Yield each mart's rows at the given version, with all metric values packed into one array."""
        for name, mart in MARTS.items():
            columns = named_columns(
                mart=literal(name), cells=to_double_array(mart.publication.figures)
            )
            yield self._rows(name, versions).select(*_ROW_KEYS, *columns)

    def _rows(self, mart_name: str, versions: Mapping[str, TableVersion]) -> DataFrame:
        """Read a mart's metrics with the key shared by all marts. Return no rows if it has no version."""
        publication = MARTS[mart_name].publication
        if version := versions.get(publication.name):
            df = (
                self.outlet.table(publication.name)
                .rows_of(version)
                .toDF(*version.columns)
            )
        else:
            null_exprs = {
                column: f"CAST(NULL AS {data_type})"
                for column, data_type in publication.columns.items()
            }
            df = self.spark.range(0).select(*named_columns(**null_exprs))
        geo_columns = named_columns(
            state_abbr=STATE_EXPR_BY_LEVEL[mart_name],
            geo_id=AREA_EXPR_BY_LEVEL[mart_name],
        )
        return df.select(*geo_columns, "date", *publication.figures)

    def _check_losses(self, release: Release, max_loss: float) -> None:
        if not 0 <= max_loss <= 1:
            raise ValueError(f"max_loss is a share from 0 to 1, not {max_loss}")
        removed_counts_df = (
            self.compare(release.number)
            .where("change = 'removed'")
            .groupBy("mart")
            .count()
        )
        live_versions, violations = self.outlet.live(), []
        for name, n_removed in sorted(removed_counts_df.collect()):
            non_null_count_expr = " + ".join(
                f"count({column})" for column in MARTS[name].publication.figures
            )
            n_live_values = (
                self._rows(name, live_versions)
                .selectExpr(non_null_count_expr)
                .first()[0]
            )
            if n_removed > max_loss * n_live_values:
                violations.append(
                    f"{n_removed} of the {n_live_values} figures of the {name} table"
                )
        if violations:
            raise PublicationError(
                f"release {release.number} would blank {'; '.join(violations)}"
            )

    def _release(self, release_number: int) -> Release:
        for release in self.kept():
            if release.number == release_number:
                return release
        raise ValueError(f"release {release_number} was never made or has expired")

    def _is_whole(self, release: Release) -> bool:
        versions = release.editions.items()
        return all(
            self.outlet.table(name).folder.exists(version.layers[0])
            for name, version in versions
        )


def dashboard_releases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    steps: Sequence[PublishStep | RollbackStep] = DEFAULT_STEPS,
) -> DataFrame:
    """Publish and roll back releases of the three marts, and report what each switch changed.

    The report numbers switches and releases relative to ``steps`` and starts from empty tables, so
    it does not depend on what was live before. It is persisted, and a completed sequence of steps
    is not rerun if the inputs are unchanged.
    """
    inputs = Inputs(spark, data_dir)
    release_manager = ReleaseManager(spark, output_dir)
    report_table = Table(spark, f"{release_manager.output_dir}/changes/releases")
    resolved_inputs = apply_history_overrides(
        inputs, MART_INPUTS, release_manager.output_dir
    )
    fingerprint = f"{resolved_inputs.fingerprint(MART_INPUTS)} {settings} {list(steps)}"
    if report_table.was_built_from(
        f"{fingerprint} up to switch {release_manager.outlet.n_switches()}"
    ):
        return report_table.read()

    switches = []
    published_numbers = []
    live_ordinals = []
    cutoffs = (step.before for step in steps if isinstance(step, PublishStep))
    with closing(
        PointInTimeSnapshots(spark, release_manager.output_dir, cutoffs)
    ) as snapshots:
        for step in steps:
            if isinstance(step, RollbackStep):
                switches.append(
                    release_manager.roll_back(published_numbers[step.to - 1])
                )
                live_ordinals.append(step.to)
            else:
                switches.append(
                    release_manager.publish(inputs, step.before, settings, snapshots)
                )
                published_numbers.append(switches[-1].release)
                live_ordinals.append(len(published_numbers))
    changes_df = release_manager.changes(switches)
    release_no = named_columns(
        release_no=f"element_at(array({', '.join(map(str, live_ordinals))}), switch_no)"
    )
    report_df = changes_df.select(
        *changes_df.columns[:4], *release_no, *changes_df.columns[4:]
    )
    return report_table.overwrite(
        report_df, f"{fingerprint} up to switch {switches[-1].number}"
    )


def release_differences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return every metric value in the three marts that was changed by data fetched since a cutoff.

    One release is staged from data fetched before the cutoff (UTC) and one from all data. Neither
    goes live, so the diff can be reviewed first. The diff is persisted, and a rerun rebuilds nothing.
    """
    inputs = Inputs(spark, data_dir)
    release_manager = ReleaseManager(spark, output_dir)
    old_number, new_number = (
        release_manager.stage(inputs, before, settings).number
        for before in (cutoff, None)
    )
    diff_table = Table(spark, f"{release_manager.output_dir}/changes/figures")
    fingerprint = f"{old_number} to {new_number}"
    if not diff_table.was_built_from(fingerprint):
        diff_table.overwrite(
            release_manager.compare(new_number, old_number), fingerprint
        )
    return diff_table.read()

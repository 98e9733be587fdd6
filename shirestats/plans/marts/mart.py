"""Shared logic for building, validating and refreshing the dashboard marts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from shirestats.operators.conflicts import ConflictObserver
from shirestats.plans.marts.amendments import apply_overrides, recover_output_dir
from shirestats.settings import Settings
from shirestats.sources.inputs import Inputs
from shirestats.storage.publishing import Publication
from shirestats.storage.serving import TableVersion, ServingLayer


@dataclass(frozen=True)
class Mart:
    """The definition of a dashboard mart and how it is built.

    Attributes:
        publication: The output schema and primary key.
        build: Builds the rows from inputs and settings, plus the persisted facts if there are any.
        tables: The input tables the mart reads.
        store_facts: Refreshes and returns the facts that are persisted between builds.
    """

    publication: Publication
    build: Callable[..., DataFrame]
    tables: Sequence[str]
    store_facts: Callable[[Inputs, str, Settings], DataFrame] | None = None

    def run(
        self, inputs: Inputs, output_dir: str | None, settings: Settings
    ) -> DataFrame:
        """Publish the mart in a single pass, applying any merged downloads and corrections."""
        output_dir = recover_output_dir(inputs.spark, output_dir)
        return self.direct().publish(
            apply_overrides(inputs, self.tables, output_dir), output_dir, settings
        )

    def direct(self) -> "Mart":
        """Return a copy that does not persist facts, for inputs that no later build will reuse."""
        return replace(self, store_facts=None)

    def with_facts(self, facts: DataFrame) -> "Mart":
        """Return a copy that uses already refreshed facts, so several marts can share them."""
        return replace(self, store_facts=lambda *_: facts)

    def draft(
        self,
        inputs: Inputs,
        output_dir: str,
        settings: Settings,
        fingerprint: str | None = None,
    ) -> TableVersion:
        """Stage a table version. Fail on duplicate keys or conflicts in the source values it reads."""
        observer = ConflictObserver()
        has_downloads = inputs.has_downloads(self.tables)
        facts = (
            [self.store_facts(inputs, output_dir, settings)] if self.store_facts else []
        )
        mart_df = self.build(inputs.watched_by(observer), settings, *facts)
        return self.publication.draft(
            mart_df, output_dir, fingerprint, has_downloads, observer.verify
        )

    def publish(
        self,
        inputs: Inputs,
        output_dir: str,
        settings: Settings,
        fingerprint: str | None = None,
    ) -> DataFrame:
        """Build a table version, make it live and return its rows as read back from storage."""
        version = self.draft(inputs, output_dir, settings, fingerprint)
        ServingLayer(inputs.spark, output_dir).switch({self.publication.name: version})
        return self.publication.read(inputs.spark, output_dir)

    def refresh(self, inputs: Inputs, output_dir: str, settings: Settings) -> None:
        """Publish the mart, unless it was already built from the same inputs and settings."""
        fingerprint = self.stamp(inputs, settings)
        if not self.publication.table(inputs.spark, output_dir).was_built_from(
            fingerprint
        ):
            self.publish(inputs, output_dir, settings, fingerprint)

    def is_current(self, inputs: Inputs, output_dir: str, settings: Settings) -> bool:
        """Return whether the published table was built from these inputs and settings."""
        table = self.publication.table(inputs.spark, output_dir)
        return table.exists() and table.was_built_from(self.stamp(inputs, settings))

    def current_rows(
        self, inputs: Inputs, output_dir: str, settings: Settings
    ) -> DataFrame:
        """Return the published rows if a refresh has left them up to date, otherwise recompute them."""
        if self.is_current(inputs, output_dir, settings):
            return self.publication.read(inputs.spark, output_dir)
        return self.build(inputs, settings)

    def stamp(self, inputs: Inputs, settings: Settings) -> str:
        return f"{inputs.fingerprint(self.tables)} {settings}"

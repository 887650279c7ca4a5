"""Run a warehouse load: execute steps against a draft, validate their output, and publish atomically."""

import logging
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.execution import checkpoint, run_concurrently, background_actions
from tallyhouse.functions.codes import map_column_values
from tallyhouse.functions.dates import utc_time
from tallyhouse.model import WAREHOUSE, Table
from tallyhouse.operators.integrity import (
    count_violations,
    key_profile,
    with_table_name,
    find_orphan_keys,
)
from tallyhouse.operators.relational import union_all
from tallyhouse.plans.load.errors import (
    ConstraintError,
    LoadError,
    log_exception,
    log_load_errors,
)
from tallyhouse.plans.load.facts import register_fact_view
from tallyhouse.plans.load.steps import (
    ALL_STEPS,
    STEP_NAME_BY_TABLE,
    Step,
    with_missing_dependencies,
)
from tallyhouse.sources import catalog, files
from tallyhouse.sources.store import Draft, Release, Store

log = logging.getLogger(__name__)

# Returns a source DataFrame by name; see the ``staged`` module.
SourceReader = Callable[[str], DataFrame | None]


@dataclass
class _StepWorkspace:
    """A per-step copy of the draft that isolates concurrent steps from each other."""

    draft: Draft
    found: dict[str, Any]
    set_aside: DataFrame | None = None

    def changes(self) -> dict[str, Any]:
        changed = {
            name: dataset
            for name, dataset in self.draft.datasets.items()
            if dataset != self.found.get(name)
        }
        return {"datasets": changed, "notes": self.draft.notes}


class Load:
    """A load in progress. Failures are logged to ``load_errors`` and raised as ``LoadError``.

    With a ``run_id``, each completed step is journaled in the store. A retry with the same id reuses those
    steps and the original load time, provided nothing has been published in between. Partial output from an
    interrupted step is not journaled, so it never becomes part of a release.
    """

    def __init__(
        self, store: Store, at: datetime | None = None, run_id: str | None = None
    ):
        self.store = store
        self.draft = store.draft()
        self.at = utc_time(at)
        self.attempt = 1
        self._finished: dict[Step, int] = {}
        self._journal = (
            f"{store.root}/runs/{self.draft.number:010d}-{run_id}" if run_id else None
        )
        if self._journal:
            self._resume()

    @contextmanager
    def logging_failures(self, step_name: str) -> Iterator[None]:
        """Log exceptions from the block under ``step_name`` and re-raise them as ``LoadError``."""
        try:
            yield
        except LoadError:
            raise
        except Exception as error:
            raise log_exception(self.store, step_name, error, self.at) from error

    def run(self, steps: Collection[Step], source_reader: SourceReader) -> "Load":
        """Run the pending steps, including upstream steps for any parent tables missing from the warehouse.

        A step starts as soon as its parent tables are written, concurrently with their validation and reporting.
        """
        pending = with_missing_dependencies(steps, self.draft) - set(self._finished)
        sources: dict[str, DataFrame | None] = {}
        write_futures: dict[Step, Future] = {}
        finish_futures: dict[Step, Future] = {}
        with background_actions(self.store.spark) as submit:
            for step in (step for step in ALL_STEPS if step in pending):
                if step.source not in sources:
                    with self.logging_failures(step.name):
                        sources[step.source] = _shared(
                            step.source, source_reader(step.source)
                        )
                parents = [parent for parent in step.after if parent in pending]
                write_futures[step] = submit(
                    self._write,
                    step,
                    sources[step.source],
                    [write_futures[parent] for parent in parents],
                )
                finish_futures[step] = submit(
                    self._finish,
                    step,
                    write_futures[step],
                    [finish_futures[parent] for parent in parents],
                )
        return self

    def publish(self, allow_empty: bool = False) -> Release:
        """Check unchanged child tables for orphaned keys, then publish and register the fact view.

        Emptying a populated table requires ``allow_empty``, so that a missing source cannot wipe the warehouse.
        """
        attempts = {
            name: attempt
            for step, attempt in self._finished.items()
            for name in step.tables
        }
        with self.logging_failures("publish"):
            previous = self.store.current()
            protected = (
                [] if allow_empty else [name for name in attempts if name in previous]
            )
            if emptied := [
                name
                for name in protected
                if self.draft.read(name).isEmpty() and previous.read(name).head()
            ]:
                raise ValueError(
                    f"the load would empty {', '.join(sorted(emptied))}; pass allow_empty to let it"
                )
            _report_orphans(self.draft, previous)
            self.draft.notes.update(load_time=self.at.isoformat(), attempts=attempts)
            release = catalog.publish(self.draft)
        register_fact_view(release)
        return release

    def refuse(self, violations: Collection[DataFrame]) -> None:
        """Log all violations and raise ``ConstraintError`` if any ``count_violations`` result is non-empty."""
        violations_df = union_all(violations)
        if violations_df.isEmpty():
            return
        failures = violations_df.groupBy(
            map_column_values("table_name", STEP_NAME_BY_TABLE).alias("progname"),
            "errcode",
        ).agg(
            F.sum("bad_rows").alias("bad_rows"),
            F.expr("concat_ws(' and ', sort_array(collect_set(table_name))) AS tables"),
        )
        message = F.format_string(
            "%d rows of %s break a %s constraint", "bad_rows", "tables", "errcode"
        )
        entries = log_load_errors(
            self.store, checkpoint(failures.withColumn("errmesg", message)), self.at
        )
        raise ConstraintError(
            "; ".join(sorted(entry.errmesg for entry in entries.collect())), entries
        )

    def _write(
        self, step: Step, source_df: DataFrame, parent_futures: list[Future]
    ) -> _StepWorkspace:
        for future in parent_futures:
            future.result()
        snapshot = dict(self.draft.datasets)
        workspace = _StepWorkspace(
            replace(self.draft, datasets=dict(snapshot), notes={}), snapshot
        )
        with self.logging_failures(step.name):
            workspace.set_aside = step.store(workspace.draft, source_df, self.at)
        self._adopt(workspace.changes())
        return workspace

    def _finish(
        self, step: Step, write_future: Future, parent_futures: list[Future]
    ) -> None:
        """Write a step's rejected rows, validate its output, and mark it complete once its parents are complete."""
        spark = self.store.spark
        workspace = write_future.result()
        with self.logging_failures(step.name), background_actions(spark) as submit:
            if workspace.set_aside is not None:
                submit(workspace.draft.report, step.set_aside, workspace.set_aside)
            if step.checked:
                checks = [
                    partial(_check_table_constraints, workspace.draft, WAREHOUSE[name])
                    for name in step.tables
                ]
                self.refuse(run_concurrently(spark, checks))
        if workspace.set_aside is not None:
            self.draft.datasets[step.set_aside] = workspace.draft.datasets[
                step.set_aside
            ]
        for future in parent_futures:
            future.result()
        if self._journal:
            files.create_json_atomically(
                spark,
                f"{self._journal}/{step.name}.json",
                {"attempt": self.attempt, **workspace.changes()},
            )
        self._finished[step] = self.attempt

    def _adopt(self, changes: dict[str, Any]) -> None:
        self.draft.datasets.update(changes["datasets"])
        self.draft.notes.update(changes["notes"])

    def _resume(self) -> None:
        spark = self.store.spark
        journal_files = files.list_names(spark, self._journal, "*.json")
        self.attempt += sum(name.startswith("attempt-") for name in journal_files)
        if self.attempt > 1:
            self.at = datetime.fromisoformat(
                files.read_json(spark, f"{self._journal}/attempt-1.json")["load_time"]
            )
        files.create_json_atomically(
            spark,
            f"{self._journal}/attempt-{self.attempt}.json",
            {"load_time": self.at.isoformat()},
        )
        for step in (
            step for step in ALL_STEPS if f"{step.name}.json" in journal_files
        ):
            entry = files.read_json(spark, f"{self._journal}/{step.name}.json")
            log.info("%s was finished by attempt %d", step.name, entry["attempt"])
            self._adopt(entry)
            self._finished[step] = entry["attempt"]


def _shared(source_name: str, df: DataFrame) -> DataFrame:
    """Deduplicate and checkpoint the hierarchy once for its four steps, none of which needs duplicate rows."""
    return checkpoint(df.distinct()) if source_name == "hierarchy" else df


def _check_table_constraints(release: Release, table: Table) -> DataFrame:
    profile = key_profile(with_table_name(release.read(table.name), table), table)
    parents = {parent.name: release.read(parent.name) for parent in table.parents}
    return checkpoint(count_violations(profile, table, parents))


def _report_orphans(draft: Draft, previous: Release) -> None:
    """Report keys in unchanged tables orphaned by this load. These are not errors, since areas can be retired."""
    unchanged = {
        name
        for name in WAREHOUSE
        if name in previous and draft.datasets[name] == previous.datasets[name]
    }
    orphans = [
        find_orphan_keys(
            with_table_name(draft.read(child.name), child),
            draft.read(parent.name),
            parent.key,
        ).withColumn("parent_table", F.lit(parent.name))
        for child in WAREHOUSE.values()
        for parent in child.parents
        if child.name in unchanged
        and parent.name in draft
        and parent.name not in unchanged
    ]
    draft.datasets.pop("orphaned_keys", None)
    if orphans:
        draft.report("orphaned_keys", union_all(orphans))

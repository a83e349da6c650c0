"""Versioned scenario store.

Documents are grouped by model, scenario and name. Set documents have a null scenario because all
scenarios of a model share them. Each write commits one revision, which contains new folders for the
replaced groups and a manifest with the current location of every group. Other groups are never
rewritten, and commits are atomic: an interrupted job applies either all of its change or none.

Each group has a dedicated folder, unless it was bulk-loaded with many other small groups. Those
share files, and the manifest records which groups in a shared file are still current.

The manifest also stores each group's counts and total. Queries about which models and sets exist,
their sizes and what a revision changed only need the manifest, so a write reads no pages other than
its own. A rollback only writes a new manifest that points to the earlier folders.

Writers use optimistic concurrency and take no locks. If a writer's revision number is already
taken, it reuses its pages and merges them into the newer manifest, so no commit is lost. If two
writers replace the same group, the last to commit wins.
"""

import logging
import uuid
from collections.abc import Callable, Iterable
from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    lit,
    md5,
    pmod,
    regexp_extract,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from gridloom.catalog import ACTIVITY_RATIOS, FUEL_SET_ALIAS
from gridloom.filesystem import batched_listing
from gridloom.functions.literals import constant_table
from gridloom.operators.joins import join_lookup
from gridloom.operators.relational import (
    filter_by_codes,
    get_latest_per_key,
    spread,
    union_all,
)
from gridloom.sinks.revisions import TASK_COMMIT_OPTIONS, Revisions
from gridloom.store.documents import (
    BUNDLE_SIZE,
    BUNDLES_PER_FILE,
    ENTRIES_TYPE,
    MEMBERS_TYPE,
    bundle_rows,
    bundle_yearly_rows,
    cut_into_pages,
    entries_total,
    paginate,
    unpack_entries,
)
from gridloom.workspace import materialize, delete_materialized, run_concurrently

log = logging.getLogger(__name__)

GROUP_KEY = ("model_name", "scenario", "doc_name")

_LOCATION_COLUMNS = ["revision", "folder"]

# If a load has more small groups than this, they are packed into shared files.
_MAX_DEDICATED_FOLDERS = 64
_SHARED_FOLDER_PREFIX = "shared-"

# A document can be too large for one row, so it is split into pages. ``first_item`` is the
# zero-based offset of a page's first item within its document.
_GROUP_FIELDS = "model_name string, scenario string, doc_name string"
_PAGE_HEADER_FIELDS = f"{_GROUP_FIELDS}, doc_id bigint, first_item bigint"
_PAGE_SCHEMA = f"{_PAGE_HEADER_FIELDS}, members {MEMBERS_TYPE}, entries {ENTRIES_TYPE}"
_STATS_FIELDS = "n_items bigint, total double"
_MANIFEST_SCHEMA = (
    f"{_GROUP_FIELDS}, folder string, revision int, n_files bigint, n_docs bigint, "
    f"newest_doc bigint, {_STATS_FIELDS}"
)
_ITEM_COUNT_SQL = (
    "bigint(coalesce(array_size(members), 0)) + coalesce(array_size(entries), 0)"
)


class UnknownModelError(LookupError):
    """Raised when the store has no documents for the model."""


class UnknownRevisionError(LookupError):
    """Raised when the requested revision does not exist."""


class ConflictError(RuntimeError):
    """Raised when another writer has modified a group since the write's base revision."""


def document_name(set_name: str) -> str:
    """Map a set name to its document name in the store."""
    return FUEL_SET_ALIAS if set_name == "FUEL" else set_name


def _group_id(key_columns: Iterable[Column | str] = GROUP_KEY) -> Column:
    return md5(to_json(array(*key_columns)))


def _to_storage_rows(pages: DataFrame) -> DataFrame:
    """Conform pages to the storage schema and add stats; ``folder`` defaults to the group ID."""
    schema = StructType.fromDDL(f"{_PAGE_SCHEMA}, folder string")
    input_types = {name.lower(): dtype for name, dtype in pages.dtypes}
    target_types = {field.name: field.dataType.simpleString() for field in schema}
    if all(
        input_types.get(name, dtype) == dtype for name, dtype in target_types.items()
    ):
        # Avoid to(), which rebuilds every array element even when the types already match.
        missing_columns = {
            name: lit(None).cast(dtype)
            for name, dtype in target_types.items()
            if name not in input_types
        }
        rows = pages.withColumns(missing_columns).select(*target_types)
    else:
        rows = pages.to(schema)
    if "folder" not in input_types:
        rows = rows.withColumn("folder", _group_id())
    return rows.withColumns(
        {"n_items": expr(_ITEM_COUNT_SQL), "total": entries_total()}
    )


def _source_folder() -> Column:
    """Extract the ``folder`` partition value from a stored page's file path."""
    return regexp_extract("_metadata.file_path", "folder=([^/]*)/[^/]*$", 1)


def _distinct_models(groups: DataFrame) -> DataFrame:
    return groups.select("model_name").distinct()


def _merge_manifest(
    manifest: DataFrame, changed_groups: DataFrame, revision: int
) -> DataFrame:
    """Upsert a revision's changed groups into the manifest, deleting those with a null folder."""
    versions = manifest.unionByName(
        changed_groups.withColumn("revision", lit(revision))
    )
    latest_versions = get_latest_per_key(
        versions, GROUP_KEY, struct("revision", isnotnull("folder"))
    )
    return latest_versions.filter("folder IS NOT NULL")


class ScenarioStore:
    """Versioned document store backed by a folder.

    A page holds at most ``bundle_size`` items, and a file holds about ``pages_per_file`` full
    pages of one group.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bundle_size: int = BUNDLE_SIZE,
        pages_per_file: int = BUNDLES_PER_FILE,
    ):
        self._spark = spark
        self._revisions = Revisions(spark, folder)
        self._bundle_size = bundle_size
        self._per_file = pages_per_file
        self._items_per_file = bundle_size * pages_per_file

    @property
    def revision(self) -> int:
        """The latest revision number, or 0 if nothing has been committed."""
        return self._revisions.next_number() - 1

    def groups(self, revision: int | None = None) -> DataFrame:
        """Return the latest manifest, or the one as of ``revision``.

        There is one row per group with at least one document. It has the group's location
        (``revision``, ``folder``), counts (``n_files``, ``n_docs``, ``n_items``), latest document
        ID (``newest_doc``) and sum of values (``total``).
        """
        commits = self._revisions.completed()
        visible_commits = [
            commit
            for commit in commits
            if revision is None or commit.number <= revision
        ]
        return self._read(
            _MANIFEST_SCHEMA,
            [f"{commit.path}/manifest" for commit in visible_commits[-1:]],
        )

    def has_model(self, model: str) -> bool:
        return not self.groups().filter(col("model_name") == model).isEmpty()

    def summary(self) -> DataFrame:
        """Return the document count, item count and sum of values for each group."""
        return self.groups().select(*GROUP_KEY, "n_docs", "n_items", "total")

    def changes(self, since: int) -> DataFrame:
        """Label each group ``inserted``, ``replaced``, ``emptied`` or ``kept`` since a revision.

        ``old_items`` is null for inserted groups and ``new_items`` is null for emptied groups.
        """
        snapshots = [
            self.groups(revision).select(
                *GROUP_KEY, struct("revision", "n_items").alias(name)
            )
            for name, revision in (("old", since), ("new", None))
        ]
        outcome_sql = """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'emptied'
                          WHEN old.revision = new.revision THEN 'kept' ELSE 'replaced' END"""
        return (
            union_all(snapshots)
            .groupBy(*GROUP_KEY)
            .agg(F.max("old").alias("old"), F.max("new").alias("new"))
            .selectExpr(
                *GROUP_KEY,
                f"{outcome_sql} AS outcome",
                "old.n_items old_items",
                "new.n_items new_items",
            )
        )

    def pages(
        self, group_filter: Column | str = "TRUE", revision: int | None = None
    ) -> DataFrame:
        """Return the pages of the groups matching the filter, scanning only their files."""
        return self._pages_of(self.groups(revision).filter(group_filter))

    def changed_pages(self, since: int) -> tuple[DataFrame, DataFrame]:
        """Return the pages removed and the pages added since a revision."""
        old_groups, new_groups = (
            self.groups(rev).withColumn("group_id", _group_id())
            for rev in (since, None)
        )
        join_keys = ["group_id", "revision"]
        removed = old_groups.join(new_groups, join_keys, "left_anti")
        added = new_groups.join(old_groups, join_keys, "left_anti")
        return self._pages_of(removed), self._pages_of(added)

    def changed_scenarios(self, since: int) -> DataFrame:
        """Return all pages of the scenarios whose export would have changed since a revision.

        This covers scenarios with a changed parameter and all scenarios of a model with a changed
        set. Their models' sets are included. A scenario with no remaining parameters has no pages.
        """
        changed_groups = self.changes(since).filter("outcome <> 'kept'")
        groups = self.groups()
        scenario_key = ["model_name", "scenario"]
        affected_groups = [
            groups.join(changed_groups.select(*scenario_key).distinct(), scenario_key),
            groups.join(
                _distinct_models(changed_groups.filter("scenario IS NULL")),
                "model_name",
            ),
            groups.filter("scenario IS NULL").join(
                _distinct_models(changed_groups), "model_name"
            ),
        ]
        return self._pages_of(
            union_all(affected_groups).select(*GROUP_KEY, *_LOCATION_COLUMNS).distinct()
        )

    def entries(
        self,
        group_filter: Column | str = "scenario IS NOT NULL",
        revision: int | None = None,
    ) -> DataFrame:
        """Return all parameter entries of the groups matching the filter."""
        return unpack_entries(self.pages(group_filter, revision)).drop(
            "doc_id", "place"
        )

    def set_members(self, model: str | None = None) -> DataFrame:
        """Return the numbered members of each set's latest document, for one model or all."""
        set_filter = isnull("scenario") & (model is None or col("model_name") == model)
        set_key = ["model_name", "doc_name"]
        latest_docs = (
            self.groups()
            .filter(set_filter)
            .selectExpr(*set_key, "newest_doc AS doc_id")
        )
        pages = self.pages(set_filter)
        return (
            join_lookup(
                pages, latest_docs, [*set_key, "doc_id"], ["first_item"], "left_semi"
            )
            .selectExpr(
                *set_key, "first_item", "posexplode(members) AS (place, member)"
            )
            .selectExpr(*set_key, "first_item + place + 1 AS member_no", "member.*")
        )

    def set_outcomes(self, model: str, set_names: Iterable[str]) -> dict[str, str]:
        """Return whether an upsert would mark each set ``inserted``, ``replaced`` or ``skipped``.

        A set is skipped as unknown if no model in the store has a set with that name.
        """
        doc_names = [document_name(name) for name in set_names]
        existing_sets = (
            filter_by_codes(
                self.groups().filter("scenario IS NULL"), "doc_name", doc_names
            )
            .groupBy("doc_name")
            .agg(bool_or(col("model_name") == model))
        )
        outcomes = dict.fromkeys(doc_names, "skipped")
        for name, exists_in_model in existing_sets.collect():
            outcomes[name] = "replaced" if exists_in_model else "inserted"
        return outcomes

    def load(self, documents: DataFrame) -> None:
        """Bulk-load whole documents, overwriting any existing documents in the same groups.

        Regardless of input partitioning, each group is compacted into as few files as its size
        allows, and a large group is distributed across that many tasks. When there are many small
        groups they share files, so the file count scales with data volume, not group count.
        """
        docs_with_folder = documents.withColumn("folder", _group_id())
        items_per_file = self._items_per_file
        weight = expr(f"sum(greatest({_ITEM_COUNT_SQL}, 1)) AS weight")
        group_sizes = materialize(docs_with_folder.groupBy("folder").agg(weight))
        is_large = col("weight") > items_per_file
        large_groups = group_sizes.filter(is_large).selectExpr(
            "folder", f"ceil(weight / {items_per_file}) AS n_files"
        )
        small_group_stats = group_sizes.filter(~is_large).selectExpr(
            "count(*)", f"ceil(sum(weight) / {items_per_file})"
        )
        n_small_groups, n_shared_folders = small_group_stats.first()
        page_key = ["doc_id", "first_item"]
        pages = cut_into_pages(docs_with_folder, self._bundle_size)
        file_no = pmod(F.hash(*page_key), coalesce("n_files", lit(1)))
        bucketed_pages = join_lookup(
            pages, large_groups, ["folder"], page_key, "left"
        ).withColumn("file_no", file_no)
        if n_small_groups > _MAX_DEDICATED_FOLDERS:
            shared_folder_sql = f"'{_SHARED_FOLDER_PREFIX}{uuid.uuid4().hex}-' || pmod(xxhash64(folder), {n_shared_folders})"
            bucketed_pages = bucketed_pages.withColumn(
                "folder", expr(f"IF(n_files IS NULL, {shared_folder_sql}, folder)")
            )
        self._write([spread(bucketed_pages, "folder", "file_no")])
        delete_materialized(group_sizes)

    def replace_parameter(
        self,
        model: str,
        scenario: str,
        name: str,
        rows: DataFrame,
        base_revision: int | None = None,
    ) -> None:
        """Overwrite a parameter in one scenario with ``rows``, ordered by ``position``.

        Empty input clears the parameter. For a read-modify-write, pass the revision that was read
        as ``base_revision``; :class:`ConflictError` is raised if the parameter has changed since.
        """
        param_rows = rows.withColumn("param", lit(name))
        bundles = bundle_rows(
            param_rows, ["position"], self._bundle_size, self._per_file
        )
        pages = _build_parameter_pages(model, scenario, bundles)
        self._write([pages], [(model, scenario, name)], base_revision)

    def upsert_sets(
        self, model: str, members: DataFrame, set_names: Iterable[str]
    ) -> dict[str, str]:
        """Upsert each set as the model's only document of that name; see :meth:`set_outcomes`."""
        outcomes = self.set_outcomes(model, set_names)
        self._write([self._set_pages(model, members, outcomes)])
        return outcomes

    def publish(
        self,
        model: str,
        scenario: str,
        members: DataFrame,
        set_names: Iterable[str],
        ratios: DataFrame,
    ) -> dict[str, str]:
        """Atomically upsert a model's sets and replace one scenario's activity ratios.

        Each row of ``ratios`` has a ``years`` array. Returns the same outcomes as
        :meth:`upsert_sets`.
        """
        if not self.has_model(model):
            raise UnknownModelError(f"the store has no model named {model!r}")
        outcomes = self.set_outcomes(model, set_names)
        folder = _group_id((lit(model), lit(scenario), "param"))
        set_pages, bundles = run_concurrently(
            self._spark,
            lambda: self._set_pages(model, members, outcomes),
            lambda: bundle_yearly_rows(
                ratios, self._bundle_size, self._per_file, folder
            ),
        )
        replaced_keys = [(model, scenario, name) for name in ACTIVITY_RATIOS]
        self._write(
            [set_pages, _build_parameter_pages(model, scenario, bundles)], replaced_keys
        )
        return outcomes

    def restore(self, revision: int, group_filter: Column | str = "TRUE") -> None:
        """Roll back to ``revision`` the groups whose model, scenario and name match the filter.

        Matching groups created later are emptied, and non-matching groups are unchanged. The
        rollback is a regular revision, so it can itself be undone. No pages are read or written.
        """
        self._require(revision)
        is_selected = (
            expr(group_filter) if isinstance(group_filter, str) else group_filter
        ).eqNullSafe(True)
        restored_groups = self.groups(revision).filter(is_selected)
        with self._revisions.files.temporary_folder(
            self._revisions.root
        ) as staging_dir:
            self._commit(
                staging_dir,
                lambda latest_revision: self.groups(latest_revision)
                .filter(~is_selected)
                .union(restored_groups),
            )

    def _pages_of(self, groups: DataFrame) -> DataFrame:
        revision_paths = {
            commit.number: commit.path for commit in self._revisions.completed()
        }
        # Spark needs the input paths up front to list files, so fetch the folders to the driver.
        dedicated_paths, shared_paths = [], []
        for revision, folder in (
            groups.select(*_LOCATION_COLUMNS).distinct().toLocalIterator()
        ):
            (
                shared_paths
                if folder.startswith(_SHARED_FOLDER_PREFIX)
                else dedicated_paths
            ).append(f"{revision_paths[revision]}/pages/folder={folder}")
        pages = self._read(_PAGE_SCHEMA, dedicated_paths)
        if not shared_paths:
            return pages
        shared_pages = self._read(_PAGE_SCHEMA, shared_paths).withColumn(
            "copy", concat(_source_folder(), _group_id())
        )
        selected_keys = groups.select(concat("folder", _group_id()).alias("copy"))
        selected_pages = join_lookup(
            shared_pages, selected_keys, ["copy"], ["doc_id", "first_item"], "left_semi"
        )
        return pages.unionByName(selected_pages.drop("copy"))

    def _read(self, schema: str, folders: list[str]) -> DataFrame:
        with batched_listing(self._spark):
            return self._spark.read.schema(schema).parquet(
                *folders, recursiveFileLookup=True
            )

    def _write(
        self,
        page_dfs: Iterable[DataFrame],
        replaced_keys: Iterable[tuple] = (),
        base_revision: int | None = None,
    ) -> None:
        """Overwrite the groups that have pages, and clear any others in ``replaced_keys``."""
        replaced_groups = constant_table(self._spark, replaced_keys, _GROUP_FIELDS)
        with self._revisions.files.temporary_folder(
            self._revisions.root
        ) as staging_dir:
            # Write separately: in a union, Spark loses track of which inputs are sorted by folder.
            for page_df in page_dfs:
                writer = _to_storage_rows(page_df).write.options(**TASK_COMMIT_OPTIONS)
                writer.parquet(
                    f"{staging_dir}/pages", mode="append", partitionBy="folder"
                )
            changed_groups = union_all(
                [self._describe(f"{staging_dir}/pages"), replaced_groups]
            )

            def build_manifest(latest_revision: int) -> DataFrame:
                if base_revision is not None:
                    self._refuse_if_changed(replaced_groups, base_revision)
                return _merge_manifest(
                    self.groups(latest_revision), changed_groups, latest_revision + 1
                )

            self._commit(staging_dir, build_manifest)

    def _commit(
        self, staging_dir: str, build_manifest: Callable[[int], DataFrame]
    ) -> None:
        """Commit a staging directory as the next revision, rebuilding the manifest on each retry.

        An attempt is retried only if another writer committed first, so the store as a whole
        always makes progress.
        """
        while True:
            latest_revision = self.revision
            build_manifest(latest_revision).write.parquet(
                f"{staging_dir}/manifest", mode="overwrite"
            )
            with suppress(FileExistsError):
                self._revisions.publish(staging_dir, "", latest_revision + 1)
                return

    def _refuse_if_changed(self, groups: DataFrame, since: int) -> None:
        self._require(since)
        conflicts = (
            self.changes(since)
            .filter("outcome <> 'kept'")
            .join(groups, list(GROUP_KEY))
        )
        if conflict := conflicts.first():
            raise ConflictError(
                f"{conflict.doc_name} was {conflict.outcome} after revision {since}"
            )

    def _require(self, revision: int) -> None:
        if not 0 <= revision <= self.revision:
            raise UnknownRevisionError(f"the store has no revision {revision}")

    def _describe(self, folder: str) -> DataFrame:
        """Build manifest rows for newly written pages without reading their array columns."""
        pages = self._read(f"{_PAGE_HEADER_FIELDS}, {_STATS_FIELDS}", [folder]).select(
            "*", _source_folder().alias("folder"), "_metadata.file_name"
        )
        return pages.groupBy(*GROUP_KEY, "folder").agg(
            count_distinct("file_name").alias("n_files"),
            count_distinct("doc_id").alias("n_docs"),
            F.max("doc_id").alias("newest_doc"),
            F.sum("n_items").alias("n_items"),
            F.sum("total").alias("total"),
        )

    def _set_pages(
        self, model: str, members: DataFrame, outcomes: dict[str, str]
    ) -> DataFrame:
        """Build pages for non-skipped sets, with a placeholder each so empty sets are stored."""
        doc_names = [name for name, outcome in outcomes.items() if outcome != "skipped"]
        if skipped := sorted(outcomes.keys() - doc_names):
            log.warning(
                "skipping sets that the store does not know: %s", ", ".join(skipped)
            )
        doc_members = members.withColumn(
            "doc_name", expr(f"IF(set_name = 'FUEL', '{FUEL_SET_ALIAS}', set_name)")
        )
        page_size = self._bundle_size
        member_struct = struct("code", "descr", "color")
        selected_members = filter_by_codes(doc_members, "doc_name", doc_names)
        pages = paginate(
            selected_members,
            "doc_name",
            ["position"],
            member_struct,
            page_size,
            self._per_file,
        )
        placeholder_rows = [(name, 0) for name in doc_names]
        placeholder_pages = constant_table(
            self._spark, placeholder_rows, "doc_name string, page_no bigint"
        )
        file_no = expr(f"page_no DIV {self._per_file}")
        bucketed_pages = union_all([pages, placeholder_pages]).withColumn(
            "file_no", file_no
        )
        return spread(bucketed_pages, "doc_name", "file_no").select(
            lit(model).alias("model_name"),
            "doc_name",
            expr("0L AS doc_id"),
            expr(f"page_no * {page_size} AS first_item"),
            col("items").alias("members"),
        )


def _build_parameter_pages(model: str, scenario: str, bundles: DataFrame) -> DataFrame:
    return bundles.withColumnsRenamed(
        {"param": "doc_name", "bundle_no": "doc_id"}
    ).withColumns(
        {"model_name": lit(model), "scenario": lit(scenario), "first_item": expr("0L")}
    )

"""Persisted corpora and indexes maintained from a change feed of document inserts, updates and deletes.

A feed has the columns ``change_id``, ``doc_id``, ``action``, ``changed_at`` and the new values of a
put. Each store tracks which change produced each row, so merges are idempotent: duplicate changes,
late-arriving changes and replayed feeds are safe. An interrupted update leaves the previous state readable.

Every update creates a version. ``expire`` removes old versions, as described in ``termloom.sources.versions``.
"""

from __future__ import annotations

import math
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.operators.changes import (
    VERSION_COLUMNS,
    as_initial_versions,
    latest_changes,
    merge_versions,
)
from termloom.operators.joins import estimate_size, prune_scan
from termloom.operators.tokens import pack_postings, unpack_postings
from termloom.operators.weights import document_norm, normalize, tfidf
from termloom.operators.word_lists import WordList, inline_if_small
from termloom.sources.filesystem import PathLike
from termloom.sources.index_files import cluster_by_term
from termloom.sources.pinning import record_or_validate_settings
from termloom.sources.versions import IncrementalTable, VersionedTable


class CorpusStore:
    """A table of documents with ``doc_id``, ``modified_at`` and any other columns.

    A merge writes only the documents that it changes.
    """

    def __init__(self, spark: SparkSession, root: PathLike):
        self._table = IncrementalTable(spark, root, merge_versions)

    def create(self, docs: DataFrame) -> None:
        """Write the initial snapshot of the corpus."""
        self._table.create(as_initial_versions(docs))

    def merge(self, changes: DataFrame) -> None:
        """Apply a change feed. A put's ``changed_at`` becomes its document's ``modified_at``."""
        versions = latest_changes(changes).withColumn(
            "modified_at", F.col("changed_at")
        )
        self._table.update(versions.select(self._table.read().columns))

    def read(self) -> DataFrame:
        """Return the current documents, excluding deleted ones."""
        return self._table.read().filter("NOT deleted").drop(*VERSION_COLUMNS)

    def expire(self, rewrite: bool = False) -> list[str]:
        """Expire all but the latest version; see ``IncrementalTable.expire``."""
        return self._table.expire(1, rewrite)


class PostingsStore:
    """The term counts and document list of a corpus. A merge tokenizes only the changed documents."""

    def __init__(
        self,
        spark: SparkSession,
        root: PathLike,
        stopwords: WordList | None,
        profile: str = "split",
    ):
        self._table = IncrementalTable(spark, root, merge_versions, lookup_key="doc_id")
        self._stopwords = inline_if_small(stopwords)
        self._profile = profile
        record_or_validate_settings(
            spark, root, stopwords=self._stopwords, profile=profile
        )

    def create(self, docs: DataFrame) -> None:
        """Compute and store the term counts of the initial ``(doc_id, text)`` rows."""
        self._table.create(self._pack(as_initial_versions(docs)))

    def merge(self, changes: DataFrame, version: int | None = None) -> DataFrame:
        """Apply a change feed as ``version`` (default: the next one) and return the rows stored for that update."""
        return self._table.update(self._pack(latest_changes(changes)), version)

    def documents(self, version: float = math.inf) -> DataFrame:
        """Return ``(doc_id, change_id, postings)`` at a version (default: latest), including documents with no terms."""
        return (
            self._table.read(version)
            .filter("NOT deleted")
            .select("doc_id", "change_id", "postings")
        )

    def weigh(self, version: float = math.inf, read_once: bool = False) -> DataFrame:
        """Compute ``(doc_id, term, tf, df, tfidf)`` at a version. See ``tfidf`` for ``read_once``."""
        documents = self.documents(version).drop("change_id")
        return tfidf(unpack_postings(documents), documents.count(), read_once)

    def norms(self, version: float = math.inf) -> DataFrame:
        """Return ``(doc_id, n_terms, norm)`` at a version; both values are 0 for documents with no terms."""
        norms = document_norm(self.weigh(version, read_once=True))
        return (
            self.documents(version)
            .select("doc_id")
            .join(norms, "doc_id", "left")
            .fillna(0, ["n_terms", "norm"])
        )

    def kept_versions(self) -> range:
        """Return the retained versions. Version 0 is the initial corpus, and each merge adds one."""
        return self._table.kept_numbers()

    def expire(self, versions_to_keep: int, rewrite: bool = False) -> list[str]:
        """See ``IncrementalTable.expire``. Tombstones are retained, so a late put cannot undo a delete."""
        return self._table.expire(versions_to_keep, rewrite)

    def versions_of(self, docs: DataFrame, up_to: float = math.inf) -> DataFrame:
        """Return the rows for the given documents as of version ``up_to``, including tombstones."""
        doc_ids = estimate_size(docs.select("doc_id"))

        def filter_by_doc_ids(df: DataFrame) -> DataFrame:
            return prune_scan(df, doc_ids, "doc_id").join(
                doc_ids.hinted, "doc_id", "left_semi"
            )

        return self._table.read(up_to, keep=filter_by_doc_ids)

    def _pack(self, versions: DataFrame) -> DataFrame:
        return pack_postings(
            versions.select("doc_id", *VERSION_COLUMNS, "text"),
            self._profile,
            self._stopwords,
        )


class IndexStore:
    """A searchable index on top of a ``PostingsStore``.

    A change to the corpus size or a document frequency also affects the weights of unchanged
    documents, so each update recomputes all weights from the stored counts. No stored text is read.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: PathLike,
        stopwords: WordList | None,
        profile: str = "split",
    ):
        self._counts = PostingsStore(spark, f"{root}/counts", stopwords, profile)
        self._index = VersionedTable(spark, f"{root}/index")

    def create(self, docs: DataFrame) -> None:
        """Index the initial ``(doc_id, text)`` rows."""
        self._counts.create(docs)
        self.reweigh()

    def update(self, changes: DataFrame) -> None:
        """Apply a change feed and publish the new index."""
        self._counts.merge(changes)
        self.reweigh()

    def reweigh(self) -> None:
        """Recompute the weights from the current term counts and publish a new index version."""
        self._index.write(cluster_by_term(normalize(self._counts.weigh())))

    def read(self) -> DataFrame:
        """Return ``(doc_id, term, tf, df, weight)`` from the latest committed index."""
        return self._index.read()

    def expire(self, versions_to_keep: int = 2, rewrite: bool = False) -> list[str]:
        """Expire all but the last ``versions_to_keep`` indexes and their counts. Keeping two protects in-flight searches."""
        expired_paths = self._counts.expire(versions_to_keep, rewrite)
        return expired_paths + self._index.discard_besides(
            list(islice(self._index.finished(), versions_to_keep))
        )

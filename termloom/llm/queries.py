"""Queries that run each operator with its production settings on the full tables in a data directory.

Each query is a function of ``(spark, data_dir)``. Large outputs are reported as SHA-256 digests, so
that two runs or two implementations can be compared row by row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from termloom.llm import chat_markup, toxicity
from termloom.llm.chat import format_chats
from termloom.llm.decontamination import find_contamination
from termloom.llm.encoding import encode_and_decode
from termloom.llm.exact_dedup import find_exact_duplicates
from termloom.llm.expressions import ascii_lower
from termloom.llm.html_extraction import extract_main_text, fit_block_labeller
from termloom.llm.licenses import scan_licenses
from termloom.llm.piece_model import PieceModel
from termloom.llm.simhash import find_near_duplicates
from termloom.llm.token_counts import length_histogram
from termloom.llm.url_filters import apply_url_rules
from termloom.llm.workers import slices
from termloom.sources.tables import read_table

SCHEMAS = {
    "documents": "doc_id bigint, text string",
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Deduplicate ignoring ASCII case, and keep the newest document (the largest id).
EXACT_DEDUP_OPTIONS = {"normalize": ascii_lower, "keep": "largest"}
# Hold out a third of the documents from training, to evaluate the toxicity model.
HOLDOUT_PREDICATE = (
    "coalesce(crc32(cast(cast(doc_id AS string) AS binary)) % 3 = 1, false)"
)
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

ASCII_LOWER_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, {ASCII_LOWER_SQL.format("coalesce(text, '')")} AS content FROM documents)
WINDOW copies AS (PARTITION BY content)"""

URL_VERDICTS_SQL = f"""
WITH rules(rule_host, rule_path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
located AS (
    SELECT row_number() OVER () AS serial, page_id,
           {ASCII_LOWER_SQL.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM located LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY serial ORDER BY length(rule) DESC) = 1"""

CHAT_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "rewrites_history": pa.bool_(),
    }
)


def table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read one of the tables defined in ``SCHEMAS``. See ``read_table`` for ``spread``."""
    return read_table(spark, data_dir, name, spread, SCHEMAS[name])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``(doc_id, item_id, containment)`` for each benchmark item found in a document."""
    return find_contamination(
        table(spark, data_dir, "documents", spread=True),
        table(spark, data_dir, "benchmark"),
    )


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and the digests of its token ids and decoded text."""
    return encode_with_digests(table(spark, data_dir, "documents", spread=True)).drop(
        "token_ids"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, adverts and comments."""
    labeller = fit_block_labeller(table(spark, data_dir, "pages"))
    extracted = extract_main_text(
        table(spark, data_dir, "pages", spread=True), labeller
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence mentions (the base matches) and the labels and spans of its licence texts."""
    mention_labels = F.col("mentions.label")
    span_labels = F.col("spans.label")
    return scan_licenses(table(spark, data_dir, "documents", spread=True)).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.first_word").alias("first_word"),
        F.array_max("mentions.first_word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(mention_labels)), ",").alias(
            "base_labels"
        ),
        F.array_join(
            F.sort_array(F.array_union(mention_labels, span_labels)), ","
        ).alias("labels"),
        "score",
        F.to_json("spans").alias("spans"),
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document count, corpus totals, quantile and tokens left after truncation for each token length."""
    return length_histogram(
        table(spark, data_dir, "documents", spread=True), PieceModel.load()
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which document in it is kept."""
    return find_exact_duplicates(
        table(spark, data_dir, "documents"), **EXACT_DEDUP_OPTIONS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, holdout flag, predicted label and offending sentences."""
    docs = table(spark, data_dir, "documents", spread=True)
    return toxicity.score_toxicity(docs, toxicity_model(spark, data_dir)).select(
        "doc_id",
        F.expr(HOLDOUT_PREDICATE).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        F.to_json("offending").alias("offending"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-matching rule in ``URL_RULES`` and its verdict for each page. Unmatched URLs are allowed."""
    rules = spark.createDataFrame(
        pa.table(dict(zip(("host", "path", "verdict"), zip(*URL_RULES))))
    )
    return apply_url_rules(
        table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and its connected component of near-duplicates."""
    near_duplicates = find_near_duplicates(
        table(spark, data_dir, "documents", spread=True)
    )
    return near_duplicates.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labels in ``data_dir``, excluding the holdout set."""
    labels = table(spark, data_dir, "labels").where(f"NOT {HOLDOUT_PREDICATE}")
    return toxicity.fit_toxicity(table(spark, data_dir, "documents"), labels)


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, n_tokens, ids_sha256, decoded_sha256, token_ids)``, hashing ids as comma-separated decimals."""
    return encode_and_decode(docs.select("doc_id", "text"), PieceModel.load()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss-mask text parsed back from the formatted output alone.

    Hashing is sequential, so one task processes a conversation's parts in order, holding one slice at a time.
    """
    return format_chats(turns, in_order=True).mapInArrow(
        _digest_conversations, from_arrow_schema(CHAT_DIGEST_SCHEMA)
    )


def _digest_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parts = (
        part
        for batch in batches
        for batch_slice in slices(batch)
        for part in batch_slice.to_pylist()
    )
    digests = (
        {"conv_id": conv_id, **_digest_conversation(group)}
        for conv_id, group in groupby(parts, itemgetter("conv_id"))
    )
    for rows in batched(digests, 10_000):
        yield pa.RecordBatch.from_pylist(list(rows), CHAT_DIGEST_SCHEMA)


def _digest_conversation(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = {
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "rewrites_history": False,
    }
    for part in parts:
        formatted = part["formatted"]
        for role, text in chat_markup.parse(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
        for span in filter(itemgetter("in_loss"), part["spans"]):
            loss_text = chat_markup.unescape_text(
                formatted[span["text_start"] : span["text_end"]]
            )
            loss_hash.update(loss_text.encode())
            totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(formatted)
        totals["rewrites_history"] |= part["rewritten_at"] is not None
    return {
        **totals,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }

"""Main text extraction from web pages using a recurrent block labeller (Leonhardt, Anand and Khosla, 2020).

A page is a sequence of text blocks. Each block is encoded as a feature vector of its tag path, its
hashed words and a few structural metrics. A bidirectional LSTM processes the whole sequence, so a
block's label can depend on any other block: the same paragraph is main text after a headline, but a
user comment after the end of the article.

No manual labels are needed. The labeller is trained on sampled pages whose markup identifies the
article, and on synthetic pages that reuse the sample's vocabulary in many other layouts.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.llm.html_blocks import (
    LANDMARK_MASK,
    N_FLAGS,
    FLAG_MASKS,
    Block,
    parse_blocks,
)
from termloom.llm.html_layouts import pad_vocabulary, generate_synthetic_page
from termloom.llm.lstm import Batch, BiLstm
from termloom.llm.words import ascii_words, word_hashes
from termloom.llm.workers import decode_utf8_array, map_texts

SAMPLE_PAGES = 300
MAX_SAMPLE_PAGE_BYTES = 128 << 10
SYNTHETIC_PAGES = 3_000
PAGES_PER_STEP = 24
TRAINING_STEPS = 800
LAYER_WIDTH = 32

N_WORD_BUCKETS = 256
FLAG_BYTES = (N_FLAGS + 7) // 8
N_TRAIT_SETS, N_MEASURES = 3, 16
N_INPUTS = N_TRAIT_SETS * 8 * FLAG_BYTES + N_WORD_BUCKETS + N_MEASURES
# Bound memory use by building the wide feature vectors for only this many blocks at a time.
BLOCKS_PER_CHUNK = 4_096

ARTICLE_MASK = FLAG_MASKS["article"] | FLAG_MASKS["main"] | FLAG_MASKS[".content"]
HEADER_MASK = FLAG_MASKS["header"] | FLAG_MASKS[".header"]

Page = list[Block]
Example = tuple[Page, list[bool]]


@dataclass(frozen=True)
class BlockLabeller:
    """A trained block classifier with a fixed size of about 40,000 weights."""

    network: BiLstm

    def labels(self, pages: Sequence[Page]) -> np.ndarray:
        """Predict whether each block is main text, returning one flat array for all pages."""
        chunks = batched(
            chain.from_iterable(map(_compute_block_metrics, pages)), BLOCKS_PER_CHUNK
        )
        embeddings = [
            self.network.embed(_scale_inputs(_vectorize_blocks(chunk)))
            for chunk in chunks
        ]
        if not embeddings:
            return np.zeros(0, bool)
        return (
            self.network.logits(
                np.concatenate(embeddings), np.array([len(page) for page in pages])
            )
            > 0
        )

    def extract(self, htmls: pa.StringArray) -> pa.StringArray:
        pages = [parse_blocks(html) for html in htmls.to_pylist()]
        labels = iter(self.labels(pages).tolist())
        main_blocks = (
            compress(page, list(islice(labels, len(page)))) for page in pages
        )
        return pa.array(
            ["\n".join(block.text for block in blocks) for blocks in main_blocks],
            pa.string(),
        )


def fit_block_labeller(
    pages: DataFrame, sample_pages: int = SAMPLE_PAGES, seed: int = 0
) -> BlockLabeller:
    """Train a labeller on a bounded sample of the ``html`` column.

    The sample is the ``sample_pages`` pages with the smallest hashes among those of at most 128 KiB.
    Training is deterministic for the same pages. If no page is usable, only synthetic pages are used.
    """
    htmls = pages.select(F.col("html").cast("binary").alias("html"))
    sample = (
        htmls.filter(F.length("html") <= MAX_SAMPLE_PAGE_BYTES)
        .orderBy(F.xxhash64("html"))
        .limit(sample_pages)
    )
    return train_labeller(
        decode_utf8_array(sample.toArrow()["html"].combine_chunks())
        .unique()
        .to_pylist(),
        seed,
    )


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Add ``text``: the main text blocks of ``html`` in document order, one per line.

    Character references are decoded, and whitespace within a block, including ``<br>``, is collapsed
    to a single space. Pages are never truncated. A null or empty page, or one with no main text
    block, gives an empty string. Rows are processed independently without a shuffle, so duplicate
    rows are preserved and empty input gives empty output.
    """
    return pages.withColumn(
        "text", map_texts(pages.sparkSession, labeller.extract, pa.string(), "html")
    )


def train_labeller(htmls: Sequence[str], seed: int = 0) -> BlockLabeller:
    """Train on the pages that can be labelled from their markup, plus synthetic pages using the input vocabulary."""
    rng = random.Random(seed)
    numpy_rng = np.random.default_rng(seed)
    pages = [parse_blocks(html) for html in htmls]
    labelled_pages = [
        (page, labels) for page in pages if any(labels := _labels_from_markup(page))
    ]
    words = sorted(
        {
            word
            for page in pages
            for block in page
            for word in block.text.split()
            if word.isalnum()
        }
    )

    sources = [*labelled_pages, *[None] * SYNTHETIC_PAGES]
    rng.shuffle(sources)
    vocabulary = pad_vocabulary(words, rng)
    examples = (
        example or generate_synthetic_page(vocabulary, rng) for example in sources
    )
    batches = [
        partial(_unpack_batch, *_pack_batch(batch))
        for batch in batched(examples, PAGES_PER_STEP)
    ]
    network = BiLstm(N_INPUTS, LAYER_WIDTH, numpy_rng)
    network.train(batches, TRAINING_STEPS, numpy_rng)
    return BlockLabeller(network)


def _labels_from_markup(page: Page) -> list[bool]:
    """Label the blocks inside ``article`` (falling back to ``main``) as main text.

    Blocks that are also inside another landmark are excluded, except for an ``h1`` inside a header.
    """
    root_mask = (
        FLAG_MASKS["article"]
        if any(block.path & FLAG_MASKS["article"] for block in page)
        else FLAG_MASKS["main"]
    )

    def is_main(block: Block) -> bool:
        allowed_mask = ARTICLE_MASK | (HEADER_MASK if block.element.tag == "h1" else 0)
        return (
            bool(block.path & root_mask)
            and not block.path & LANDMARK_MASK & ~allowed_mask
        )

    return [is_main(block) for block in page]


def _pack_batch(examples: Sequence[Example]) -> Batch:
    pages, labels = zip(*examples)
    vectors = _vectorize_blocks(
        list(chain.from_iterable(map(_compute_block_metrics, pages)))
    )
    return (
        vectors,
        np.array([len(page) for page in pages]),
        np.fromiter(chain.from_iterable(labels), bool),
    )


def _unpack_batch(
    vectors: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> Batch:
    return _scale_inputs(vectors), lengths, labels


def _scale_inputs(vectors: np.ndarray) -> np.ndarray:
    return vectors * np.float32(1 / 255)


def _compute_block_metrics(page: Page) -> Iterator[tuple[Block, tuple[float, ...]]]:
    """Yield each block with its ``N_MEASURES`` metrics: text statistics, depth changes and relative container sizes."""
    n_chars = 1 + sum(len(block.text) * (1 - block.link_share) for block in page)
    prev_depths = [0, *(block.element.depth for block in page)]
    next_common_depths = [*(block.common_depth for block in page[1:]), 0]
    for block, prev_depth, next_common_depth in zip(
        page, prev_depths, next_common_depths
    ):
        element, length = block.element, len(block.text)
        parent = element.container or element
        grandparent = parent.container or parent
        ascent = prev_depth - block.common_depth
        descent = element.depth - block.common_depth
        next_ascent = element.depth - next_common_depth
        text_metrics = (
            length.bit_length() / 10,
            length < 25,
            length > 200,
            block.text[-1] in ".!?",
            block.link_share,
        )
        depth_metrics = (
            ascent / 4,
            ascent > 1,
            descent / 4,
            descent > 1,
            next_ascent / 4,
            next_ascent > 1,
            element.depth / 12,
        )
        size_ratios = [
            container.n_chars / n_chars for container in (element, parent, grandparent)
        ]
        yield block, (
            *text_metrics,
            *depth_metrics,
            *size_ratios,
            parent.container is None,
        )


def _vectorize_blocks(
    block_metrics: Sequence[tuple[Block, tuple[float, ...]]],
) -> np.ndarray:
    """Return one row of ``N_INPUTS`` features per block, quantized to bytes so that 255 represents 1."""
    blocks, metrics = zip(*block_metrics)
    flag_sets = (
        (block.path, block.element.traits, block.element.landmark) for block in blocks
    )
    packed_flags = b"".join(
        [flags.to_bytes(FLAG_BYTES) for flags in chain.from_iterable(flag_sets)]
    )
    flag_features = np.unpackbits(np.frombuffer(packed_flags, np.uint8)).reshape(
        len(blocks), -1
    ) * np.uint8(255)

    # Hashed bag of words: each of a block's buckets gets the same weight, 1 / sqrt(word count).
    words = ascii_words(pa.array([block.text for block in blocks], pa.string()))
    weights = (255 / np.sqrt(np.diff(words.bounds).clip(min=1))).astype(np.uint8)
    block_indices = words.owners
    buckets = np.zeros((len(blocks), N_WORD_BUCKETS), np.uint8)
    buckets[block_indices, word_hashes(words.values) % N_WORD_BUCKETS] = weights[
        block_indices
    ]
    return np.hstack(
        [
            flag_features,
            buckets,
            (255 * np.array(metrics, np.float32).clip(0, 1)).astype(np.uint8),
        ]
    )

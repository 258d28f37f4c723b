"""Extract the main text of web pages with a bidirectional LSTM block classifier (after Leonhardt et al., 2020).

A page is represented as a sequence of leaf blocks. Each block's feature vector holds its tag path, hashed words
and a few text statistics. The model processes the whole sequence in both directions before classifying a block.

Training is weakly supervised: most pages mark their article and boilerplate in their own markup, so no manual
labels are needed. Data augmentation removes those markers from some pages and shuffles the blocks or text features
of others, so the model learns to use markup, text and context without overfitting to a single layout.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import Columns, add_derived_columns, offsets
from tallyhouse.llm.lstm import BidirectionalLstm
from tallyhouse.llm.markup import (
    ARTICLE,
    ARTICLE_NAME,
    FURNITURE,
    MARK_BITS,
    PATH_BITS,
    Block,
    parse_leaf_blocks,
)
from tallyhouse.llm.words import LOWER_ALPHANUMERIC, Words

TRAINING_PAGES = 512
TRAINING_BLOCKS = 128
TRAINING_STEPS = 300

# Multiplier for the prose length of a container that follows the title.
_TITLED_WEIGHT = 4
_PAGES_PER_STEP = 16
_TAG_SLOTS, _WORD_SLOTS, _MEASURES = 32, 64, 4

# Feature vector layout: path bits, the block's own tag, in-article indicator, hashed words, text statistics.
_TAG, _IN_ARTICLE, _WORDS, _MEASURE, _WIDTH = offsets(
    [PATH_BITS, _TAG_SLOTS, 1, _WORD_SLOTS, _MEASURES]
)[1:].tolist()
_BOILERPLATE_BIT_INDEX = FURNITURE.bit_length() - 1


def fit_block_labeller(
    pages: DataFrame,
    training_pages: int = TRAINING_PAGES,
    training_blocks: int = TRAINING_BLOCKS,
    steps: int = TRAINING_STEPS,
) -> BidirectionalLstm:
    """Train on up to ``training_blocks`` consecutive blocks from each of up to ``training_pages`` pages.

    Pages are deduplicated and sampled by the hash of their ``html``, so the model does not depend on row order.
    If no sampled page has any text, the model keeps every block.
    """

    def build_examples(htmls: pa.Array) -> Columns:
        sequences = []
        for html in htmls.to_pylist():
            blocks = parse_leaf_blocks(html)
            start = len(html) % max(len(blocks) - training_blocks + 1, 1)
            labelled = np.column_stack(
                [_vectorize_blocks([blocks]), infer_markup_labels(blocks)]
            )
            sequences.append(
                labelled[start : start + training_blocks].astype(np.float16).tobytes()
            )
        return [sequences]

    keyed = pages.select(F.xxhash64("html").alias("key"), "html").filter("html != ''")
    max_key = (
        keyed.select("key")
        .distinct()
        .orderBy("key")
        .limit(training_pages)
        .agg(F.max("key"))
        .first()[0]
    )
    sampled = keyed.filter(F.col("key") <= F.lit(max_key)).dropDuplicates(["key"])
    rows = sorted(
        add_derived_columns(
            sampled, "html", build_examples, "stretch binary", keep_input=False
        ).collect()
    )
    sequences = [
        np.frombuffer(row.stretch, np.float16).reshape(-1, _WIDTH + 1)
        for row in rows
        if row.stretch
    ]

    model = BidirectionalLstm(_WIDTH)
    if sequences:
        model.fit(_training_batches(sequences), steps)
    else:
        model.weights["judge"][:] = 0
    return model


def extract_main_text(pages: DataFrame, labeller: BidirectionalLstm) -> DataFrame:
    """Replace ``html`` with the ``text`` of the blocks classified as main text, plus ``n_blocks`` and ``n_kept``.

    HTML entities are decoded, whitespace is collapsed, and blocks are joined with a space in page order. Scripts,
    styles and comments are always excluded. A null or empty page yields an empty text, malformed markup is parsed
    on a best-effort basis, and there is no limit on page length. Rows are processed independently, so duplicates
    are allowed. Other columns are preserved unless their names collide with an output column.
    """

    def extract(htmls: pa.Array) -> Columns:
        blocks = [parse_leaf_blocks(html) for html in htmls.to_pylist()]
        lengths = np.array([len(page) for page in blocks])
        is_content = labeller.predict(_vectorize_blocks(blocks), lengths) >= 0.5
        content = [
            list(compress(page, is_content[start:end]))
            for page, (start, end) in zip(blocks, pairwise(offsets(lengths)))
        ]
        return [
            [" ".join(block.text for block in page) for page in content],
            lengths,
            [len(page) for page in content],
        ]

    return add_derived_columns(
        pages,
        "html",
        extract,
        "text string, n_blocks long, n_kept long",
        keep_input=False,
    )


def infer_markup_labels(blocks: Sequence[Block]) -> list[bool]:
    """Label a block as main text if the markup places it inside the article and outside any boilerplate.

    If the page has no article marker, fall back to the container with the most prose plus any title directly
    before it, excluding blocks that are mostly links.
    """
    if marker := _detect_article_marker(blocks):
        return [
            bool(block.path & marker) and not block.path & FURNITURE for block in blocks
        ]
    candidates = [
        i
        for i, block in enumerate(blocks)
        if not block.path & FURNITURE and 2 * block.link_chars <= len(block.text)
    ]
    prose_chars = _prose_by_container(blocks[i] for i in candidates)
    titles = {
        blocks[j].container: i for i, j in pairwise(candidates) if blocks[i].tag == "h1"
    }
    main_container = max(
        prose_chars,
        key=lambda container: prose_chars[container]
        * (_TITLED_WEIGHT if container in titles else 1),
        default=None,
    )
    main_indices = [
        i
        for i in candidates
        if blocks[i].container == main_container or i == titles.get(main_container)
    ]
    selected = {i for i in candidates if main_indices[0] <= i <= main_indices[-1]}
    return [i in selected for i in range(len(blocks))]


def _prose_by_container(blocks: Iterable[Block]) -> Counter[int]:
    prose_chars: Counter[int] = Counter()
    for block in blocks:
        prose_chars[block.container] += len(block.text) - block.link_chars
    return prose_chars


def _detect_article_marker(blocks: Sequence[Block]) -> int:
    """Return the flag that marks the page's article: ``ARTICLE``, else the weaker ``ARTICLE_NAME``, else 0."""
    paths = [block.path for block in blocks if not block.path & FURNITURE]
    return next(
        (
            marker
            for marker in (ARTICLE, ARTICLE_NAME)
            if any(path & marker for path in paths)
        ),
        0,
    )


def _vectorize_blocks(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Build a feature matrix with one row per block across all pages."""
    blocks = [block for page in pages for block in page]
    features = np.zeros((len(blocks), _WIDTH), np.float32)
    rows = np.arange(len(blocks))
    paths = np.frombuffer(
        b"".join(block.path.to_bytes(PATH_BITS // 8, "little") for block in blocks),
        np.uint8,
    )
    features[:, :PATH_BITS] = np.unpackbits(paths, bitorder="little").reshape(
        -1, PATH_BITS
    )
    features[
        rows, [_TAG + zlib.crc32(block.tag.encode()) % _TAG_SLOTS for block in blocks]
    ] = 1

    words = Words(
        pa.array([block.text for block in blocks], pa.string()), LOWER_ALPHANUMERIC
    )
    slots = words.owners() * _WORD_SLOTS + (words.hashes() % _WORD_SLOTS).view(np.int64)
    counts = np.bincount(slots, minlength=len(blocks) * _WORD_SLOTS).reshape(
        -1, _WORD_SLOTS
    )
    features[:, _WORDS:_MEASURE] = counts / np.maximum(words.counts, 1)[:, None]
    features[:, _MEASURE] = np.tanh(np.log1p(words.counts) / 4)

    block_stats = []
    for page in pages:
        marker = _detect_article_marker(page)
        prose_chars = _prose_by_container(page)
        max_prose_chars = max([1, *prose_chars.values()])
        for block in page:
            in_article = (1 if block.path & marker else -1) if marker else 0
            link_density = block.link_chars / len(block.text)
            ends_sentence = block.text[-1] in ".!?"
            block_stats.append(
                (
                    in_article,
                    link_density,
                    ends_sentence,
                    prose_chars[block.container] / max_prose_chars,
                )
            )
    features[:, [_IN_ARTICLE, *range(_MEASURE + 1, _WIDTH)]] = np.reshape(
        block_stats, (-1, _MEASURES)
    )
    return features


def _training_batches(
    sequences: list[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield augmented batches indefinitely, grouping sequences by length so that few timesteps are underfilled."""
    rng, sequences = np.random.default_rng(0), sorted(sequences, key=len)
    while True:
        center = rng.integers(len(sequences))
        indices = center + rng.integers(
            -2 * _PAGES_PER_STEP, 2 * _PAGES_PER_STEP, _PAGES_PER_STEP
        )
        augmented = [
            _augment_page(sequences[i].astype(np.float32), rng)
            for i in indices % len(sequences)
        ]
        rows = np.vstack(augmented)
        yield rows[:, :-1], np.array([len(sequence) for sequence in augmented]), rows[
            :, -1
        ]


def _augment_page(rows: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Randomly perturb a page's labelled blocks to simulate a different layout."""
    draw = rng.random()
    if draw < 0.25:
        # Mask all markup features, leaving only the text and its context.
        rows[:, :_WORDS] = 0
    elif draw < 0.35:
        # Keep the boilerplate flag, but mask the article markers and other markup features.
        rows[:, _BOILERPLATE_BIT_INDEX + 1 : _WORDS] = 0
    elif draw < 0.95 and rows[0, _IN_ARTICLE]:
        # Shuffle markup, text and block order. Flag some blocks as boilerplate and unflag some outside the article.
        for start, end in ((_BOILERPLATE_BIT_INDEX + 1, _IN_ARTICLE), (_WORDS, _WIDTH)):
            rows[:, start:end] = rng.permutation(rows[:, start:end])
        rows[rng.random(len(rows)) < 0.15, _BOILERPLATE_BIT_INDEX] = 1
        rows[
            (rng.random(len(rows)) < 0.3) & (rows[:, _IN_ARTICLE] < 0),
            _BOILERPLATE_BIT_INDEX,
        ] = 0
        rows[:, -1] *= 1 - rows[:, _BOILERPLATE_BIT_INDEX]
        rows = (
            rng.permutation(rows)
            if draw < 0.65
            else np.roll(rows, rng.integers(len(rows)), axis=0)
        )
        rows = rows[: rng.integers(len(rows)) + 1]
    # Simulate unseen tag and class names by setting random bits, both page-wide and per block.
    name_bits = rows[:, MARK_BITS:_IN_ARTICLE]
    name_bits[
        (rng.random(name_bits.shape[1]) < 0.1 * rng.random())
        | (rng.random(name_bits.shape, np.float32) < 0.02)
    ] = 1
    return rows

"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Texts are ASCII-lowercased, split on whitespace and terminated with an end-of-text token. That token
also serves as the context of a text's first token.

The tree is built level by level. A context is a candidate if it is frequent enough, and is retained
if its next-token distribution diverges from that of its parent, the context without its oldest
token. Each token is scored using the longest retained context that precedes it.

The tree's nodes and the next-token counts both grow with the corpus, so they stay distributed:
each block of texts only receives statistics for the contexts it contains. Tokens and contexts are
identified by 64-bit hashes.

A larger corpus has more candidate contexts, so each block sends more requests, up to one per token
and level. To reduce disk usage, context requests use truncated keys and reduced precision wherever
that is enough to decide the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    run_start_mask,
    distinct,
    mix64,
    concat_ranges,
)
from triplake.llm.blocks import (
    BLOCK_BYTES,
    BlockStore,
    BlockData,
    BlockResponses,
    total_per_key,
)
from triplake.llm.documents import doc_id_column
from triplake.llm.packing import pack, unpack
from triplake.llm.texts import TextBatch

# Reserved hashes, which are also the first two indices of every block's sorted vocabulary.
_EMPTY_CONTEXT, _END = 0, 1

# An n-gram response packs the count above two flag bits. _REPORTS selects the one block that counts
# the n-gram as a distinct follower. _AMBIGUOUS marks frequent n-grams whose hashes collide in the
# upper 32 bits.
_REPORTS, _AMBIGUOUS = 1, 2
_FLAG_BITS = 2
_UPPER_32_BITS_MASK = np.uint64(0xFFFFFFFF << 32)

# Outcomes of screening a context's divergence with low-precision partial sums.
_ALIKE, _DIVERGES, _TOO_CLOSE = 0, 1, 2

_SCORES_SCHEMA = (
    "doc_id bigint, trained_on boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "unigram_score double, score double, mean_depth double"
)
_NODES_SCHEMA = (
    "context bigint, parent bigint, depth bigint, count bigint, followers bigint, "
    "retained boolean, part double"
)


@dataclass(frozen=True)
class SuffixTreeConfig:
    """Tree construction and smoothing parameters.

    A context of up to ``max_depth`` tokens is a candidate if it precedes at least ``min_count``
    training tokens. It is retained if it diverges from its parent by more than ``min_divergence``
    nats per token, or if it is a suffix of a context that does. ``discount`` is subtracted from
    each count and redistributed according to the parent's distribution.
    """

    max_depth: int = 3
    min_count: int = 20
    min_divergence: float = 0.01
    discount: float = 0.75

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.min_count > 1):
            raise ValueError("need 0 < discount < 1 and min_count > 1")


@dataclass(frozen=True)
class ScoredCorpus:
    """The tree's candidate ``nodes`` (one row per context hash) and per-document ``scores``."""

    nodes: DataFrame
    scores: DataFrame


@dataclass(frozen=True)
class _Level:
    """The ``positions`` of a block's tokens that follow a candidate context of a given length.

    ``context_of`` and ``gram_of`` map these positions to indices into the distinct ``contexts`` and
    ``grams`` (n-grams of a context and its next token). Like the hashes, ``keys`` identify contexts
    consistently across blocks, but usually need only half the bits.
    """

    positions: np.ndarray
    contexts: np.ndarray
    keys: np.ndarray
    context_counts: np.ndarray
    context_of: np.ndarray
    grams: np.ndarray
    gram_of: np.ndarray


class _Subtree:
    """The sorted ``keys`` of a block's candidate contexts, with their exchange responses.

    The per-level n-gram counts are followed by four responses: each context's number of followers
    (distinct next tokens), its divergence screening result, the full-precision result for
    borderline contexts, and whether each undecided context is a suffix of a diverging one.
    """

    def __init__(
        self, settings: SuffixTreeConfig, block: BlockData, responses: BlockResponses
    ) -> None:
        self._settings = settings
        self._training = _training(block)
        self._levels = list(_levels(settings, block, responses))
        self._grams, self._facts = (
            responses[: len(self._levels)],
            responses[len(self._levels) :],
        )
        self.counts = [response >> _FLAG_BITS for response in self._grams]
        self.tokens = self._levels[0].gram_of
        keys_by_level = [level.keys for level in self._levels]
        self.keys, nodes = distinct(np.concatenate(keys_by_level))
        self._nodes = np.split(
            nodes, counts_to_offsets([len(keys) for keys in keys_by_level])[1:-1]
        )

    @property
    def followers(self) -> np.ndarray:
        return self._facts[0]

    @property
    def too_close(self) -> np.ndarray:
        return self._facts[1] == _TOO_CLOSE

    @property
    def diverges(self) -> np.ndarray:
        diverges = self._facts[1] == _DIVERGES
        diverges[self.too_close] = self._facts[2] > 0
        return diverges

    @property
    def undecided(self) -> np.ndarray:
        """Mask of contexts that are retained only if a longer context diverges."""
        is_internal = np.zeros(len(self.keys), bool)
        for nodes in self._nodes[1:-1]:
            is_internal[nodes] = True
        return is_internal & ~self.diverges

    @property
    def retained(self) -> np.ndarray:
        retained = self.diverges
        retained[self.undecided] = self._facts[3] > 0
        retained[_EMPTY_CONTEXT] = True
        return retained

    def walk(self) -> Iterator[tuple[int, _Level, np.ndarray]]:
        """Yield the depth, level and per-position indices into ``keys``, from the root down."""
        for depth, level in enumerate(self._levels):
            yield depth, level, self._nodes[depth][level.context_of]

    def follower_parts(self) -> np.ndarray:
        """Return this block's partial count of distinct followers for each context."""
        partial_counts = np.zeros(len(self.keys), np.int64)
        for level, nodes, response in zip(self._levels, self._nodes, self._grams):
            gram_to_context = np.full(len(level.grams), -1, np.int32)
            gram_to_context[level.gram_of] = level.context_of
            reported = gram_to_context.compress(response & _REPORTS > 0)
            partial_counts[nodes] += np.bincount(
                reported[reported >= 0], minlength=len(nodes)
            )
        return partial_counts

    def divergence_parts(self, context_mask: np.ndarray | None = None) -> np.ndarray:
        """Return this block's partial KL divergence for all contexts, or those in ``context_mask``.

        Each training token is predicted from leave-one-out counts. Otherwise every sparse context
        would appear to diverge simply by overfitting its few followers.
        """
        token_mask = (
            self._training
            if context_mask is None
            else self._training & self._after(context_mask)
        )
        partial_sums = np.zeros(len(self.keys))
        probs = np.ones(len(token_mask))
        for depth, level in enumerate(self._levels):
            selected_idx = np.flatnonzero(token_mask[level.positions])
            positions = level.positions[selected_idx]
            context_idx = level.context_of[selected_idx]
            node_idx = self._nodes[depth][context_idx]
            context_counts = level.context_counts[context_idx]
            gram_counts = self.counts[depth][level.gram_of[selected_idx]] - 1
            parent_probs = probs[positions]
            follower_counts = self.followers[node_idx] - (gram_counts == 0)
            level_probs = _smooth_probabilities(
                self._settings,
                depth,
                gram_counts,
                context_counts - 1,
                follower_counts,
                parent_probs,
            )
            probs[positions] = level_probs
            if depth > 0:
                partial_sums += np.bincount(
                    node_idx,
                    np.log(level_probs / parent_probs) / context_counts,
                    len(partial_sums),
                )
        return partial_sums if context_mask is None else partial_sums[context_mask]

    def suffixes_of(self, context_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the non-root proper suffixes of the contexts in ``context_mask``."""
        is_suffix = np.zeros(len(self.keys), bool)
        has_deeper_match = np.zeros(len(self.tokens), bool)
        for level, nodes in zip(self._levels[:0:-1], self._nodes[:0:-1]):
            is_suffix[
                nodes[level.context_of.compress(has_deeper_match[level.positions])]
            ] = True
            has_deeper_match[
                level.positions.compress(context_mask[nodes][level.context_of])
            ] = True
        return is_suffix

    def _after(self, context_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the tokens that follow a context in ``context_mask``."""
        token_mask = np.zeros(len(self.tokens), bool)
        for level, nodes in zip(self._levels, self._nodes):
            token_mask[level.positions[context_mask[nodes][level.context_of]]] = True
        return token_mask


def score_by_suffix_tree(
    docs: DataFrame,
    train_on: Column | None = None,
    settings: SuffixTreeConfig = SuffixTreeConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> ScoredCorpus:
    """Train a tree on the rows where ``train_on`` is true (all by default) and score every row.

    ``score`` is the text's log10 probability. ``unigram_score`` uses only the root, with add-one
    smoothing and one extra count shared by all out-of-vocabulary words. ``n_known`` counts the
    tokens seen in training, and ``mean_depth`` is the mean length of the contexts used.

    A null or empty text consists of just the end-of-text token. Duplicate rows are trained on and
    scored once per occurrence. With no training rows, every token is out of vocabulary and every
    score is 0.
    """
    is_train = F.lit(True) if train_on is None else F.coalesce(train_on, F.lit(False))
    blocks = BlockStore(
        docs.select(doc_id_column(docs), "text", is_train.alias("train")),
        _encode_block,
        block_bytes,
    )
    exchange = partial(blocks.exchange, blocks_per_range=4)
    request_counts = partial(_request_gram_counts, settings)
    count_grams = partial(_count_grams, settings)
    for depth in range(settings.max_depth + 1):
        # Bigrams need the most requests: unigrams repeat often, and fewer long contexts qualify.
        exchange(request_counts, count_grams, np.int32, waves=2 if depth == 1 else 1)
    exchange(partial(_request_follower_counts, settings), total_per_key, np.int32)
    exchange(
        partial(_request_divergence_screen, settings),
        partial(_screen_divergence, settings),
        np.float16,
    )
    exchange(
        partial(_request_borderline_divergence, settings),
        partial(_test_divergence, settings),
        np.float64,
    )
    exchange(partial(_request_suffix_flags, settings), total_per_key, np.int8)

    partial_nodes = blocks.map(partial(_describe_contexts, settings), _NODES_SCHEMA)
    nodes = partial_nodes.groupBy(*partial_nodes.columns[:-1]).agg(
        F.sum("part").alias("divergence")
    )
    return ScoredCorpus(
        nodes, blocks.map(partial(_score_block, settings), _SCORES_SCHEMA)
    )


def _encode_block(rows: pa.RecordBatch, texts: TextBatch) -> BlockData:
    """Dictionary-encode the block's words.

    In ``repeats``, 0 introduces the next dictionary entry and n refers back to the n-th entry.
    """
    texts = texts.lower()
    words = texts.words()
    word_ids = pd.factorize(texts.hashes(words))[0] + 1
    is_new = run_start_mask(np.maximum.accumulate(word_ids))
    sizes = (words.ends - words.starts)[is_new]
    return {
        "doc_ids": rows["doc_id"].to_pylist(),
        "train": rows["train"].to_numpy(zero_copy_only=False),
        "lengths": words.counts + 1,
        "spellings": pack(texts.data[concat_ranges(words.starts[is_new], sizes)]),
        "sizes": pack(sizes.astype(np.int32)),
        "repeats": pack(np.where(is_new, 0, word_ids).astype(np.int32)),
    }


def _decode_tokens(block: BlockData) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's vocabulary as sorted hashes, and each token's index into it."""
    bounds = counts_to_offsets(unpack(block["sizes"], np.int32))
    dictionary = TextBatch(
        unpack(block["spellings"], np.uint8).tobytes(), bounds[[0, -1]]
    )
    hashes = dictionary.hashes(dictionary.pieces(bounds[:-1], bounds[1:]))
    vocabulary, vocab_idx = distinct(
        np.append(hashes, np.array([_EMPTY_CONTEXT, _END], np.uint64))
    )
    word_ids = unpack(block["repeats"], np.int32) - 1
    word_ids[np.flatnonzero(word_ids < 0)] = np.arange(len(hashes))
    return vocabulary, np.insert(
        vocab_idx[word_ids], np.cumsum(block["lengths"] - 1), _END
    )


def _training(block: BlockData) -> np.ndarray:
    return np.repeat(block["train"], block["lengths"])


def _levels(
    settings: SuffixTreeConfig, block: BlockData, responses: BlockResponses
) -> Iterator[_Level]:
    """Yield levels from the root down, building each from the previous level's n-gram counts."""
    vocabulary, tokens = _decode_tokens(block)
    total = (
        responses[0][[_EMPTY_CONTEXT]] >> _FLAG_BITS
        if responses
        else np.zeros(1, np.int64)
    )
    all_positions = np.arange(len(tokens))
    root = vocabulary[[_EMPTY_CONTEXT]]
    level = _Level(
        all_positions,
        root,
        root,
        total,
        np.zeros_like(all_positions),
        vocabulary,
        tokens,
    )
    yield level
    token_hashes = vocabulary[tokens]
    is_word = tokens != _END
    for depth, response in enumerate(responses[: settings.max_depth], 1):
        is_frequent = response >= settings.min_count << _FLAG_BITS
        extend_idx = np.flatnonzero(is_frequent[level.gram_of])
        if depth > 1:
            extend_idx = extend_idx[is_word[level.positions[extend_idx]]]
        # The block's last end-of-text token wraps around to be the context of its first token.
        positions = level.positions[extend_idx] + 1
        positions[positions == len(tokens)] = 0
        frequent_idx = np.flatnonzero(is_frequent)
        gram_to_context = np.empty(len(is_frequent), np.int64)
        gram_to_context[frequent_idx] = np.arange(len(frequent_idx))
        context_idx = gram_to_context[level.gram_of[extend_idx]]
        contexts = level.grams[frequent_idx]
        response = response[frequent_idx]
        keys = np.where(
            response & _AMBIGUOUS,
            contexts,
            contexts & _UPPER_32_BITS_MASK | np.uint64(depth),
        )
        hashes = (contexts * GOLDEN_GAMMA)[context_idx]
        hashes += token_hashes[positions]
        grams, gram_idx = distinct(mix64(hashes))
        level = _Level(
            positions,
            contexts,
            keys,
            response >> _FLAG_BITS,
            context_idx,
            grams,
            gram_idx,
        )
        yield level


def _request_gram_counts(
    settings: SuffixTreeConfig, block: BlockData, responses: BlockResponses
) -> tuple[np.ndarray, np.ndarray]:
    """Return the next level's n-grams and their training counts within this block.

    The empty context's entry holds the total number of training tokens.
    """
    *_, level = _levels(settings, block, responses)
    train_gram_idx = level.gram_of[_training(block)[level.positions]]
    partial_counts = np.bincount(train_gram_idx, minlength=len(level.grams))
    if not responses:
        partial_counts[_EMPTY_CONTEXT] = len(train_gram_idx)
    return level.grams, partial_counts


def _count_grams(
    settings: SuffixTreeConfig, keys: np.ndarray, own: np.ndarray
) -> np.ndarray:
    grams, gram_idx = distinct(keys)
    counts = np.bincount(gram_idx, own).astype(np.int64)
    frequent_idx = np.flatnonzero(counts >= settings.min_count)
    _, prefix_idx = distinct(grams[frequent_idx] & _UPPER_32_BITS_MASK)
    packed_counts = counts << _FLAG_BITS
    packed_counts[frequent_idx[np.bincount(prefix_idx)[prefix_idx] > 1]] |= _AMBIGUOUS
    responses = packed_counts[gram_idx]
    first_request_idx = np.full(len(grams), len(keys))
    np.minimum.at(first_request_idx, gram_idx, np.arange(len(keys)))
    responses[first_request_idx.compress(counts > 0)] |= _REPORTS
    return responses


def _request_follower_counts(
    settings: SuffixTreeConfig, block: BlockData, responses: BlockResponses
) -> tuple[np.ndarray, np.ndarray]:
    tree = _Subtree(settings, block, responses)
    return tree.keys, tree.follower_parts()


def _request_divergence_screen(
    settings: SuffixTreeConfig, block: BlockData, responses: BlockResponses
) -> tuple[np.ndarray, np.ndarray]:
    tree = _Subtree(settings, block, responses)
    return tree.keys, tree.divergence_parts()


def _screen_divergence(
    settings: SuffixTreeConfig, keys: np.ndarray, parts: np.ndarray
) -> np.ndarray:
    """Classify contexts by divergence, deferring those within rounding error of the threshold."""
    _, group_idx = distinct(keys)
    precision = np.finfo(parts.dtype)
    parts = parts.astype(np.float64)
    margin = np.bincount(group_idx, parts) - settings.min_divergence
    error_bound = np.bincount(
        group_idx, np.abs(parts) * precision.eps + precision.smallest_subnormal
    )
    return np.select(
        [margin > error_bound, margin < -error_bound], [_DIVERGES, _ALIKE], _TOO_CLOSE
    )[group_idx]


def _request_borderline_divergence(
    settings: SuffixTreeConfig, block: BlockData, responses: BlockResponses
) -> tuple[np.ndarray, np.ndarray]:
    tree = _Subtree(settings, block, responses)
    return tree.keys[tree.too_close], tree.divergence_parts(tree.too_close)


def _test_divergence(
    settings: SuffixTreeConfig, keys: np.ndarray, parts: np.ndarray
) -> np.ndarray:
    _, group_idx = distinct(keys)
    return np.bincount(group_idx, parts)[group_idx] > settings.min_divergence


def _request_suffix_flags(
    settings: SuffixTreeConfig, block: BlockData, responses: BlockResponses
) -> tuple[np.ndarray, np.ndarray]:
    """Flag the undecided contexts that are a suffix of a diverging context in this block.

    A block that contains a context also contains its suffixes, so one exchange covers every level.
    """
    tree = _Subtree(settings, block, responses)
    undecided = tree.undecided
    return tree.keys[undecided], tree.suffixes_of(tree.diverges)[undecided]


def _describe_contexts(
    settings: SuffixTreeConfig, block: BlockData, responses: BlockResponses
) -> pa.RecordBatch:
    tree = _Subtree(settings, block, responses)
    contexts, parents, depths, counts = np.zeros((4, len(tree.keys)), np.int64)
    is_used = np.zeros(len(tree.keys), bool)
    parent_by_token = np.full(len(tree.tokens), _EMPTY_CONTEXT)
    for depth, level, node_idx in tree.walk():
        contexts[node_idx] = level.contexts.view(np.int64)[level.context_of]
        parents[node_idx], is_used[node_idx] = parent_by_token[level.positions], True
        depths[node_idx], counts[node_idx] = (
            depth,
            level.context_counts[level.context_of],
        )
        parent_by_token[level.positions] = contexts[node_idx]
    columns = {
        "context": contexts,
        "parent": parents,
        "depth": depths,
        "count": counts,
        "followers": tree.followers,
        "retained": tree.retained,
        "part": tree.divergence_parts(),
    }
    return pa.record_batch(columns).filter(is_used)


def _score_block(
    settings: SuffixTreeConfig, block: BlockData, responses: BlockResponses
) -> pa.RecordBatch:
    tree = _Subtree(settings, block, responses)
    lengths = block["lengths"]
    tokens = tree.tokens
    counts = tree.counts
    probs = np.ones(len(tokens))
    depths = np.zeros(len(tokens))
    sum_per_text = partial(np.add.reduceat, indices=np.cumsum(lengths) - lengths)
    retained_nodes = tree.retained
    for depth, level, node_idx in tree.walk():
        gram_counts = counts[depth][level.gram_of]
        context_counts = level.context_counts[level.context_of]
        follower_counts = tree.followers[node_idx]
        parent_probs = probs[level.positions]
        level_probs = _smooth_probabilities(
            settings, depth, gram_counts, context_counts, follower_counts, parent_probs
        )
        is_retained = retained_nodes[node_idx]
        probs[level.positions] = np.where(is_retained, level_probs, parent_probs)
        depths[level.positions[is_retained]] = depth
        if depth == 0:
            unigram_score = sum_per_text(np.log10(level_probs))
    return pa.record_batch(
        {
            "doc_id": pa.array(block["doc_ids"], pa.int64()),
            "trained_on": block["train"],
            "n_tokens": lengths,
            "n_known": sum_per_text(counts[0][tokens] > 0, dtype=np.int64),
            "train_tokens": np.full(len(lengths), counts[0][_EMPTY_CONTEXT]),
            "unigram_score": unigram_score,
            "score": sum_per_text(np.log10(probs)),
            "mean_depth": sum_per_text(depths) / lengths,
        }
    )


def _smooth_probabilities(
    settings: SuffixTreeConfig,
    depth: int,
    gram_counts: np.ndarray,
    context_counts: np.ndarray,
    follower_counts: np.ndarray,
    parent_probs: np.ndarray,
) -> np.ndarray:
    """Apply add-one smoothing at the root and interpolated absolute discounting below it."""
    if depth == 0:
        return (gram_counts + 1) / (context_counts + follower_counts + 1)
    discounted_counts = np.maximum(gram_counts - settings.discount, 0)
    return (
        discounted_counts + settings.discount * follower_counts * parent_probs
    ) / context_counts

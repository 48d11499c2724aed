"""Filter out documents that are too short, too repetitive or mostly boilerplate.

A conditional random field (CRF) labels each line as content or boilerplate, and documents are
filtered on the fraction of their characters in content lines. No manual annotation is needed:
heuristics label the unambiguous lines, and the CRF learns from them how to weight a line's features
and its neighbours. A short line is therefore content within prose, but boilerplate within a menu.

Evaluation takes one pass over the texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.llm.arrays import counts_to_offsets, mix64, concat_ranges, duplicate_mask
from triplake.llm.documents import doc_id_column
from triplake.llm.line_crf import BOILERPLATE, CONTENT, UNLABELLED, LineCRF
from triplake.llm.text_statistics import TokenizedTexts
from triplake.llm.texts import (
    ByteRanges,
    TextBatch,
    list_array,
    slice_batches,
    struct_array,
    make_text_udf,
)

# Words that are typical of navigation, consent notices and legal footers.
CUE_WORDS = (
    "advertisement contact cookie cookies copyright © home license licensed login menu newsletter "
    "policy privacy register reserved. rights share sitemap subscribe terms"
)

_SENTENCE_ENDS = b".!?\"')"
_FEATURE_COUNT = 12
_LINES_PER_CHAIN = 16
_VERDICT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, content_share double, "
    "boilerplate_lines array<bigint>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_content_share: float = 0.5


def evaluate_quality(
    docs: DataFrame, model: LineCRF | None = None, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row per document with its ``doc_id``, its statistics and the ``kept`` flag.

    Words are split on whitespace. ``word_chars`` counts their characters, ``n_symbols`` the
    characters in ``#*$%&|<>``, ``n_dup_lines`` the lines that duplicate an earlier one, and
    ``n_repeat_words`` the words in repeated 5-grams. ``base_failed`` flags text that is too short
    or too repetitive. ``boilerplate_lines`` holds the zero-based indices of boilerplate lines.

    If ``model`` is omitted, one is fitted to ``docs``. Null or blank text has all counts 0 and
    fails. Thresholds are inclusive.
    """
    verdict = _verdict_column(docs, model, rules).alias("verdict")
    return docs.select(doc_id_column(docs), verdict).select("doc_id", "verdict.*")


def filter_by_quality(
    docs: DataFrame, model: LineCRF | None = None, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving duplicates and all columns."""
    return docs.filter(_verdict_column(docs, model, rules)["kept"])


def fit_line_model(docs: DataFrame, max_chains: int = 2000) -> LineCRF:
    """Fit the CRF on at most ``max_chains`` chains of up to 16 lines each, sampled by hash."""
    sample_fraction = max_chains / max(docs.count(), 1)
    sample_key = F.pmod(F.xxhash64(docs["doc_id"], docs["text"]), F.lit(1 << 52)) / (
        1 << 52
    )
    sample = docs.filter(sample_key < sample_fraction).select("text")
    chains = sample.mapInArrow(
        _build_line_chains, "draw bigint, features array<double>, labels array<bigint>"
    )
    sampled_chains = chains.orderBy("draw").limit(max_chains).collect()
    features = np.array([value for chain in sampled_chains for value in chain.features])
    labels = np.array([label for chain in sampled_chains for label in chain.labels])
    lengths = np.array([len(chain.labels) for chain in sampled_chains], int)
    return LineCRF.fit(features.reshape(-1, _FEATURE_COUNT), labels, lengths)


@dataclass(frozen=True)
class _LineFeatures:
    """Features of the non-blank lines. All fields except the first four are ratios or flags."""

    pieces: ByteRanges
    numbers: np.ndarray
    words: np.ndarray
    visible: np.ndarray
    symbols: np.ndarray
    exclamations: np.ndarray
    capitals: np.ndarray
    non_letters: np.ndarray
    reused_words: np.ndarray
    stutters: np.ndarray
    cues: np.ndarray
    duplicate: np.ndarray
    ends_sentence: np.ndarray

    @classmethod
    def of(
        cls, tokenized: TokenizedTexts, char_counts: dict[str, np.ndarray]
    ) -> _LineFeatures:
        texts = tokenized.texts
        lines = tokenized.lines
        line_words = tokenized.words_by_line
        nonblank = np.flatnonzero(line_words.counts)
        word_counts = line_words.counts[nonblank]
        visible_chars = char_counts["visible"][nonblank]
        letter_counts = (char_counts["lower"] + char_counts["upper"])[nonblank]
        last_bytes = texts.data[
            line_words.ends[line_words.bounds[nonblank + 1] - 1] - 1
        ]
        return cls(
            pieces=texts.pieces(lines.starts[nonblank], lines.ends[nonblank]),
            numbers=concat_ranges(0, lines.counts)[nonblank],
            words=word_counts,
            visible=visible_chars,
            symbols=char_counts["symbol"][nonblank] / visible_chars,
            exclamations=char_counts["exclamation"][nonblank] / (visible_chars + 10),
            capitals=char_counts["upper"][nonblank] / (letter_counts + 4),
            non_letters=(visible_chars - letter_counts) / (visible_chars + 4),
            reused_words=line_words.totals(
                duplicate_mask(tokenized.word_hashes, line_words.owners)
            )[nonblank]
            / word_counts,
            stutters=line_words.totals(tokenized.stutters())[nonblank]
            / (word_counts + 1),
            cues=line_words.totals(_is_cue(tokenized.word_hashes))[nonblank]
            / word_counts,
            duplicate=tokenized.duplicate_lines()[nonblank],
            ends_sentence=np.isin(last_bytes, list(_SENTENCE_ENDS)),
        )

    def features(self) -> np.ndarray:
        """Return one feature vector per line, scaled so that a strong signal is about 1."""
        return np.column_stack(
            [
                np.ones(len(self.words)),
                np.log(np.minimum(self.visible, 200)) / 2 - 2,
                self.words <= 3,
                self.ends_sentence,
                self.duplicate,
                np.minimum(10 * self.symbols, 2),
                np.minimum(10 * self.exclamations, 2),
                np.minimum(10 * self.cues, 2),
                2 * self.capitals,
                2 * self.non_letters,
                2 * self.stutters,
                self.reused_words**4,
            ]
        )

    def rule_labels(self) -> np.ndarray:
        """Label lines that are clearly content or boilerplate, leaving the rest unlabelled."""
        is_noisy = (
            (self.symbols > 0.08) | (self.exclamations > 0.1) | (self.non_letters > 0.5)
        )
        is_repetitive = (self.stutters > 0.4) | (self.duplicate & (self.words >= 3))
        is_menu_item = (self.words <= 3) & (self.visible <= 30) & ~self.ends_sentence
        is_boilerplate = (
            is_noisy
            | is_repetitive
            | is_menu_item
            | (self.capitals > 0.6)
            | (self.cues > 0.1)
        )
        is_prose = ((self.words >= 5) & self.ends_sentence) | (self.visible >= 60)
        return np.select([is_boilerplate, is_prose], [BOILERPLATE, CONTENT], UNLABELLED)


def _is_cue(word_hashes: np.ndarray) -> np.ndarray:
    cues = TextBatch.of(pa.array([CUE_WORDS, CUE_WORDS.title(), CUE_WORDS.upper()]))
    cue_mask = pc.is_in(word_hashes, value_set=pa.array(cues.hashes(cues.words())))
    return cue_mask.to_numpy(zero_copy_only=False)


def _build_line_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in slice_batches(batches):
        tokenized = TokenizedTexts.of(texts)
        lines = _LineFeatures.of(
            tokenized, tokenized.characters(tokenized.lines.starts)
        )
        chain_starts = np.flatnonzero(
            concat_ranges(0, lines.pieces.counts) % _LINES_PER_CHAIN == 0
        )
        offsets = np.append(chain_starts, len(lines.words))
        features = lines.features()
        # The sample key hashes the chain's full contents, so chains with equal keys are identical.
        position_keys = (
            concat_ranges(0, np.diff(offsets)) + _LINES_PER_CHAIN * lines.duplicate
        )
        sample_keys = np.add.reduceat(
            mix64(texts.hashes(lines.pieces) + mix64(position_keys)), chain_starts
        )
        yield pa.record_batch(
            {
                "draw": sample_keys.view(np.int64),
                "features": list_array(offsets * _FEATURE_COUNT, features.ravel()),
                "labels": list_array(offsets, lines.rule_labels()),
            }
        )


def _verdict_column(
    docs: DataFrame, model: LineCRF | None, rules: QualityRules
) -> Column:
    evaluate_batch = partial(_evaluate_texts, model or fit_line_model(docs), rules)
    return make_text_udf(evaluate_batch, _VERDICT_SCHEMA)(docs["text"])


def _evaluate_texts(
    model: LineCRF, rules: QualityRules, texts: TextBatch
) -> pa.StructArray:
    tokenized = TokenizedTexts.of(texts)
    char_counts = tokenized.characters(tokenized.lines.starts)
    lines = _LineFeatures.of(tokenized, char_counts)
    is_content = model.decode(lines.features(), lines.pieces.bounds)
    n_words = tokenized.words.counts
    n_repeats = tokenized.repeated_word_counts()
    word_chars = lines.pieces.totals(lines.visible)
    content_ratio = lines.pieces.totals(lines.visible * is_content) / np.maximum(
        word_chars, 1
    )
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeats > rules.max_repeat_percent * n_words
    )
    boilerplate_offsets = counts_to_offsets(lines.pieces.totals(~is_content))
    return struct_array(
        n_words=n_words,
        word_chars=word_chars,
        n_symbols=tokenized.lines.totals(char_counts["symbol"]),
        n_dup_lines=lines.pieces.totals(lines.duplicate),
        n_repeat_words=n_repeats,
        base_failed=base_failed,
        kept=~base_failed & (content_ratio >= rules.min_content_share),
        content_share=content_ratio,
        boilerplate_lines=list_array(boilerplate_offsets, lines.numbers[~is_content]),
    )

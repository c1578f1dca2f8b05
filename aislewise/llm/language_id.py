"""Word-level language identification, which splits mixed-language texts into labelled spans.

A conditional random field (CRF) scores each word from its affixes, character n-grams and lexicon membership, and
learns how rarely the language changes between adjacent words. Labels only exist at document level, so the model is
trained on synthetic sequences built by concatenating runs of words from documents in different languages.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aislewise.functions.numbers import uniform_hash
from aislewise.llm.arrays import (
    to_list_array,
    code_points,
    from_binary_array,
    list_sums,
    mix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_starts,
    text_sizes,
    iter_slices_releasing_memory,
)
from aislewise.llm.chain_crf import ChainCrf, TrainingSequences, Features
from aislewise.llm.documents import document_text
from aislewise.llm.words import TokenizedTexts
from aislewise.operators.joins import lookup_join
from aislewise.operators.ranking import top_per_group
from aislewise.sources.storage import ScratchSpace

UNDETERMINED = "und"
PREDICTION = "lang string, score double, spans array<struct<lang: string, start: bigint, end: bigint>>"

HASHED_FEATURES = 1 << 17
MAX_NGRAM_LENGTH = 3
MAX_AFFIX_LENGTH = 4
LEXICON_WORDS = 500
# Words per training sequence, and the mean number of words before a sequence switches source document.
SEQUENCE_WORDS = 64
RUN_WORDS = 20
# Approximate size of the intermediate arrays in one training step, which hold one element per word and language.
BATCH_ELEMENTS = 1 << 18
# Bytes of text a task labels at a time. Scaled down proportionally when there are more than FEW_LANGUAGES languages.
CHUNK_BYTES = 1 << 20
FEW_LANGUAGES = 4


@dataclass(frozen=True)
class TrainingConfig:
    """Limits on the training sample, which is the only data collected to the driver.

    The sample has at most ``documents`` distinct, untruncated texts split evenly across languages, or ``per_language``
    for each language if that is larger. Training runs full epochs until it has taken at least ``steps`` steps.
    """

    documents: int = 1000
    per_language: int = 10
    steps: int = 30


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: tuple[str, ...]
    lexicons: tuple[pa.Array, ...]
    crf: ChainCrf | None

    @classmethod
    def fit(
        cls, docs: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> LanguageIdentifier:
        """Train on the ``text`` and ``lang`` columns, with any number of languages. All other columns are ignored.

        Rows with no label or no letters are skipped, and empty input gives an untrained identifier. Duplicate rows
        count once, and long texts are not truncated.
        """
        sample = _sample_training_texts(docs, config)
        words, _ = _extract_alphabetic_words(sample["text"].combine_chunks())
        if not len(words.codes):
            return cls((), (), None)
        languages, text_labels = np.unique(
            sample["lang"].to_pylist(), return_inverse=True
        )
        labels = np.repeat(text_labels, words.counts)
        lexicons = tuple(
            _build_lexicon(words, labels == label) for label in range(len(languages))
        )
        order = _shuffle_word_runs(len(labels))
        batch_size = math.ceil(BATCH_ELEMENTS / len(languages))
        batch_indices = np.array_split(order, math.ceil(len(order) / batch_size))

        def build_batch(indices: np.ndarray) -> TrainingSequences:
            unique_codes, tokens = np.unique(words.codes[indices], return_inverse=True)
            lengths = np.bincount(np.arange(len(indices)) // SEQUENCE_WORDS)
            return TrainingSequences(
                _extract_features(words.vocabulary.take(unique_codes), lexicons),
                tokens,
                labels[indices],
                lengths,
            )

        batches = map(
            build_batch, batch_indices * math.ceil(config.steps / len(batch_indices))
        )
        crf = ChainCrf.fit(
            batches,
            (len(languages), HASHED_FEATURES + len(lexicons)),
            share=1 / len(batch_indices),
        )
        return cls(tuple(languages.tolist()), lexicons, crf)

    def predict(self, text: Column) -> Column:
        """Predict a ``(lang, score, spans)`` struct for each text.

        ``lang`` is the language with the largest expected fraction of the words, with ties broken by name, and
        ``score`` is that fraction. ``spans`` are the single-language runs of words, as end-exclusive word indices. A
        text that is null or has no letters gets ``und`` with score 0, as does every text if the identifier is
        untrained. Long texts are not truncated, and identical texts get identical results.
        """

        @F.arrow_udf(PREDICTION)
        def identify(texts: pa.Array) -> pa.Array:
            # Batch texts of similar length together, since the longest one determines the number of steps.
            order = np.argsort(text_sizes(texts))
            max_bytes = (
                CHUNK_BYTES * FEW_LANGUAGES // max(len(self.languages), FEW_LANGUAGES)
            )
            predictions = [
                self._label(texts.take(order[rows]))
                for rows in iter_slices_releasing_memory(
                    text_sizes(texts)[order], max_bytes
                )
            ]
            return pa.concat_arrays(predictions).take(np.argsort(order))

        if self.crf is None:
            return F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array()).cast(
                StructType.fromDDL(PREDICTION)
            )
        return identify(text)

    def _label(self, texts: pa.Array) -> pa.StructArray:
        words, positions = _extract_alphabetic_words(texts)
        marginals = self.crf.marginals(
            _extract_features(words.vocabulary, self.lexicons),
            words.codes,
            words.counts,
        )
        scores = np.array(
            [list_sums(column, words.offsets) for column in marginals.T]
        ) / np.maximum(words.counts, 1)
        lang_names = pa.array([*self.languages, UNDETERMINED])
        best_langs = lang_names.take(
            np.where(words.counts > 0, scores.argmax(axis=0), len(self.languages))
        )

        labels = marginals.argmax(axis=1)
        bounds = np.union1d(run_starts(labels), words.offsets)
        span_fields = [
            lang_names.take(labels[bounds[:-1]]),
            positions[bounds[:-1]],
            positions[bounds[1:] - 1] + 1,
        ]
        spans = to_list_array(
            pa.StructArray.from_arrays(span_fields, ["lang", "start", "end"]),
            bounds.searchsorted(words.offsets),
        )
        return pa.StructArray.from_arrays(
            [best_langs, scores.max(axis=0).clip(0, 1), spans],
            ["lang", "score", "spans"],
        )


def drop_unidentified(
    docs: DataFrame, identifier: LanguageIdentifier, min_score: float = 0.5
) -> DataFrame:
    """Keep rows where one language accounts for at least ``min_score`` of the words, preserving all columns.

    Texts that are null or have no letters are always dropped. An untrained identifier drops only those.
    """
    if not identifier.languages:
        return docs.filter(document_text().rlike(r"\p{L}"))
    score = identifier.predict(document_text())["score"]
    return docs.filter(score >= min_score if min_score > 0 else score > 0)


def _sample_training_texts(docs: DataFrame, config: TrainingConfig) -> pa.Table:
    """Sample the texts with the smallest hashes in each language. Only the hashes are shuffled to select them."""
    labelled = docs.select(F.col("lang").cast("string"), document_text())
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    labelled = labelled.withColumn("draw", F.xxhash64("lang", "text"))
    with ScratchSpace(docs.sparkSession) as scratch:
        hashes = scratch.snapshot(labelled.select("lang", "draw").distinct())
        lang_counts = scratch.snapshot(hashes.groupBy("lang").count())
        sample_size = max(
            config.documents // max(lang_counts.count(), 1), config.per_language
        )
        sample_key = uniform_hash("draw", 0)
        # Prefilter with a generous margin, so that ranking stays cheap however many texts a language has.
        candidates = lookup_join(hashes, lang_counts, "lang").filter(
            sample_key * F.col("count") <= 2 * sample_size + 50
        )
        sampled = scratch.snapshot(
            top_per_group(
                candidates, ["lang"], [sample_key, "draw"], sample_size
            ).select("draw")
        )
        return (
            lookup_join(labelled, sampled, "draw", "left_semi")
            .distinct()
            .toArrow()
            .sort_by("draw")
        )


def _extract_alphabetic_words(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the words that contain letters, normalized to lowercase letters, and each word's index in its text."""
    words = TokenizedTexts.of(texts)
    letters = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"^\PL+|[^\pL\pM]+", ""
    )
    encoded = letters.dictionary_encode()
    has_letters = (text_sizes(letters) > 0)[words.codes]
    normalized = TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy()[words.codes[has_letters]],
        lengths_to_offsets(has_letters)[words.offsets],
    )
    return normalized, concat_ranges(0, words.counts)[has_letters]


def _build_lexicon(words: TokenizedTexts, language_mask: np.ndarray) -> pa.Array:
    """Return a language's most frequent words. Singletons are excluded, as they overstate coverage of unseen text."""
    counts = np.bincount(words.codes[language_mask])
    top_codes = np.argsort(-counts, kind="stable")[:LEXICON_WORDS]
    return words.vocabulary.take(top_codes[counts[top_codes] > 1])


def _extract_features(vocabulary: pa.Array, lexicons: tuple[pa.Array, ...]) -> Features:
    lengths = pc.utf8_length(vocabulary).to_numpy()
    characters = code_points(from_binary_array(vocabulary)[0].tobytes().decode())
    char_to_word = owners(lengths)
    offsets = lengths_to_offsets(lengths)
    remaining = offsets[1:][char_to_word] - np.arange(len(characters))
    feature_groups = []
    ngram_hashes = np.zeros(len(characters), np.uint64)
    for size in range(1, max(MAX_NGRAM_LENGTH, MAX_AFFIX_LENGTH) + 1):
        ngram_hashes = mix64(ngram_hashes + np.roll(characters, 1 - size))
        # Separate bit ranges of the same hash provide the n-gram, prefix and suffix feature IDs.
        if size <= MAX_NGRAM_LENGTH:
            feature_groups.append(
                (char_to_word[remaining >= size], ngram_hashes[remaining >= size])
            )
        eligible_words = np.flatnonzero(lengths >= size)
        feature_groups.append(
            (eligible_words, ngram_hashes[offsets[eligible_words]] >> 20)
        )
        feature_groups.append(
            (eligible_words, ngram_hashes[offsets[eligible_words + 1] - size] >> 40)
        )
    feature_groups = [
        (word_ids, (hashes & HASHED_FEATURES - 1).view(np.int64))
        for word_ids, hashes in feature_groups
    ]
    for lexicon_index, lexicon in enumerate(lexicons):
        matched_words = np.flatnonzero(pc.is_in(vocabulary, lexicon))
        feature_groups.append(
            (
                matched_words,
                np.full(len(matched_words), HASHED_FEATURES + lexicon_index),
            )
        )
    return Features(len(vocabulary), *map(np.concatenate, zip(*feature_groups)))


def _shuffle_word_runs(n_words: int) -> np.ndarray:
    """Return a permutation of word indices that shuffles short runs, preserving the order within each run."""
    rng = np.random.default_rng(0)
    run_ids = np.cumsum(rng.random(n_words) < 1 / RUN_WORDS)
    return np.argsort(rng.permutation(n_words + 1)[run_ids], kind="stable")

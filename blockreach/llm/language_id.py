"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word is scored for every language from its affixes, character n-grams and lexicon entry; learned
transitions favour the same label for adjacent words. Forward-backward then infers each word's language,
even in code-switched text (King and Abney, "Labeling the languages of words in mixed-language documents
using weakly supervised methods", 2013).
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockreach.functions.sql import lookup
from blockreach.llm import arrays
from blockreach.llm.words import (
    CHUNK_BYTES,
    Words,
    build_byte_classes,
    split_words,
    make_text_udf,
)
from blockreach.sizing import collect_at_most

UNDETERMINED = "und"
MAX_LANGUAGES = 250

# Texts are split into chains of this many words, so that inference on long texts is vectorized across chains.
CHAIN_WORDS = 128

_LETTERS = build_byte_classes(rb"[A-Za-z\x80-\xff]")
_NUM_FEATURES = 1 << 17
_AFFIX_BYTES = (1, 2, 3, 4)
_NGRAM_BYTES = (2, 3, 4)

# Training sizes in words: mean length of a monolingual run, chain length and batch size.
_RUN_WORDS = 12
_TRAINING_CHAIN_WORDS = 32
_BATCH_WORDS = 4096
_LEARNING_RATE = 0.1

_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<lang: string, start: int, end: int>>"


@dataclass(frozen=True)
class LanguageTagger:
    """A fitted CRF, with half a megabyte of ``weights`` per language and a lexicon bounded by the sample size."""

    languages: tuple[str, ...]
    lexicon: np.ndarray
    lexicon_tags: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def features(
        self, words: Words, hashes: np.ndarray, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashed features of the words at ``indices``, and each feature's word position in ``indices``."""
        windows = arrays.sliding_uint64_view(words.data)
        starts = words.starts[indices]
        ends = words.ends[indices]
        tags = np.zeros(len(indices), np.uint64)
        in_lexicon, lexicon_idx = arrays.find_sorted(self.lexicon, hashes[indices])
        tags[in_lexicon] = self.lexicon_tags[lexicon_idx]
        word_range = np.arange(len(indices))
        templates = [(word_range, tags), (word_range, hashes[indices])]
        for size in _AFFIX_BYTES:
            affix_lengths = np.minimum(ends - starts, size)
            templates += [
                (word_range, windows[pos] & arrays.LOW_BYTE_MASKS[affix_lengths])
                for pos in (starts, ends - affix_lengths)
            ]
        for size in _NGRAM_BYTES:
            word_idx, offset = arrays.enumerate_groups(
                np.maximum(ends - starts - size + 1, 0)
            )
            templates.append(
                (
                    word_idx,
                    windows[starts[word_idx] + offset] & arrays.LOW_BYTE_MASKS[size],
                )
            )
        keys = np.concatenate(
            [
                arrays.hash_pair(values, template_id)
                for template_id, (_, values) in enumerate(templates)
            ]
        )
        return (keys % _NUM_FEATURES).astype(np.int64), np.concatenate(
            [word_idx for word_idx, _ in templates]
        )

    def emissions(self, features: np.ndarray, word_idx: np.ndarray) -> np.ndarray:
        """Return each word's emission potential per language, scaled to a maximum of 1 per word."""
        scores = np.column_stack(
            [np.bincount(word_idx, row[features]) for row in self.weights]
        )
        return np.exp(scores - scores.max(axis=1, keepdims=True))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / (matrix @ np.ones((matrix.shape[1], 1)))


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, chain_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute scaled forward and backward messages for all chains. Their product is the unnormalized posterior."""
    starts = chain_bounds[:-1]
    lengths = np.diff(chain_bounds)
    step_indices = [
        starts[lengths > step] + step for step in range(1, lengths.max(initial=0))
    ]
    forward = _normalize_rows(emissions)
    backward = np.ones_like(emissions)
    for idx in step_indices:
        forward[idx] = _normalize_rows(
            (forward.take(idx - 1, 0) @ transitions) * emissions.take(idx, 0)
        )
    for idx in reversed(step_indices):
        backward[idx - 1] = _normalize_rows(
            (emissions.take(idx, 0) * backward.take(idx, 0)) @ transitions.T
        )
    return forward, backward


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), _LETTERS)


def _sample_passages(
    labelled_docs: DataFrame, max_passages: int, passage_chars: int
) -> pa.Table:
    """Sample documents at random, balanced across languages where possible, and take one passage from each."""
    valid_docs = labelled_docs.where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    counts = dict(
        collect_at_most(valid_docs.groupBy("lang").count(), MAX_LANGUAGES, "languages")
    )
    offset = f"pmod(xxhash64(text), greatest(length(text) - {passage_chars}, 0) + 1)"
    approx_rank = (
        f"(xxhash64(doc_id, text) / pow(2, 64) + 0.5) * {lookup('lang', counts)}"
    )
    return (
        valid_docs.selectExpr("lang", "text", f"{approx_rank} AS turn")
        .where(f"turn <= {max_passages / max(len(counts), 1)}")
        .selectExpr(
            "lang",
            f"make_valid_utf8(substring(text, 1 + {offset}, {passage_chars})) AS passage",
            "turn",
        )
        .groupBy("lang", "passage")
        .agg(F.min("turn").alias("turn"))
        .orderBy("turn", "lang")
        .limit(max_passages)
        .toArrow()
    )


def _build_lexicon(
    hashes: np.ndarray, labels: np.ndarray, num_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of words seen at least three times, each tagged with the languages in which it is common."""
    vocab, vocab_idx = np.unique(hashes, return_inverse=True)
    counts = np.bincount(
        vocab_idx * num_languages + labels, minlength=len(vocab) * num_languages
    ).reshape(len(vocab), num_languages)
    frequencies = counts / np.maximum(counts.sum(axis=0), 1)
    is_common = frequencies >= frequencies.max(axis=1, keepdims=True, initial=0) / 4
    tags = is_common.astype(np.uint64) @ arrays.mix64(
        np.arange(1, num_languages + 1, dtype=np.uint64)
    )
    has_min_count = counts.sum(axis=1) >= 3
    return vocab[has_min_count], tags[has_min_count]


def _simulate_code_switching(word_count: int, rng: np.random.Generator) -> np.ndarray:
    """Return a permutation of the sample's words that interleaves short runs from different passages."""
    run_ids = np.cumsum(rng.random(word_count) < 1 / _RUN_WORDS)
    return np.argsort(rng.random(word_count + 1)[run_ids], kind="stable")


def _compute_gradients(
    tagger: LanguageTagger,
    features: np.ndarray,
    word_idx: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the log-likelihood gradients: observed minus expected feature and transition counts."""
    emissions = tagger.emissions(features, word_idx)
    transitions = np.exp(tagger.transitions)
    chain_bounds = np.append(
        np.arange(0, len(labels), _TRAINING_CHAIN_WORDS), len(labels)
    )
    forward, backward = forward_backward(emissions, transitions, chain_bounds)
    one_hot = np.eye(len(transitions))[labels]
    errors = one_hot - _normalize_rows(forward * backward)
    next_idx = np.flatnonzero(np.arange(len(labels)) % _TRAINING_CHAIN_WORDS)
    prev_messages = forward[next_idx - 1]
    next_messages = (emissions * backward)[next_idx]
    next_messages /= ((prev_messages @ transitions) * next_messages).sum(
        axis=1, keepdims=True
    )
    return (
        np.stack(
            [
                np.bincount(features, error[word_idx], _NUM_FEATURES)
                for error in errors.T
            ]
        ),
        one_hot[next_idx - 1].T @ one_hot[next_idx]
        - (prev_messages.T @ next_messages) * transitions,
    )


def fit_tagger(
    labelled_docs: DataFrame,
    max_passages: int = 2000,
    passage_chars: int = 400,
    epochs: int = 2,
    seed: int = 0,
) -> LanguageTagger:
    """Fit the CRF on documents with a ``lang`` label, maximizing the conditional log-likelihood with Adagrad.

    The training sample is limited to ``max_passages`` passages of ``passage_chars`` characters. Words
    inherit their document's label, and passages are interleaved to simulate the code switching needed
    to learn transitions. Documents with no label or no letters are ignored.
    """
    sample = _sample_passages(labelled_docs, max_passages, passage_chars)
    passage_labels, languages = pd.factorize(sample["lang"].to_numpy(), sort=True)
    words = _tokenize(sample["passage"].combine_chunks())
    hashes = words.hashes()
    labels = passage_labels[arrays.group_indices(words.bounds)]
    num_languages = len(languages)
    parameters = np.zeros((num_languages, _NUM_FEATURES), np.float32), np.zeros(
        (num_languages, num_languages)
    )
    tagger = LanguageTagger(
        tuple(languages), *_build_lexicon(hashes, labels, num_languages), *parameters
    )

    rng = np.random.default_rng(seed)
    accumulators = [np.ones_like(param) for param in parameters]
    for _ in range(epochs):
        order = _simulate_code_switching(len(labels), rng)
        for start in range(0, len(order), _BATCH_WORDS):
            batch = order[start : start + _BATCH_WORDS]
            gradients = _compute_gradients(
                tagger, *tagger.features(words, hashes, batch), labels[batch]
            )
            for param, accumulator, grad, lr in zip(
                parameters,
                accumulators,
                gradients,
                (_LEARNING_RATE, 5 * _LEARNING_RATE),
            ):
                accumulator += grad**2
                param += lr * grad / np.sqrt(accumulator)
    return tagger


def _compute_posteriors(tagger: LanguageTagger, words: Words) -> np.ndarray:
    """Return each word's posterior language probabilities. Features are computed once per distinct word."""
    hashes = words.hashes()
    vocab_idx, vocab = pd.factorize(hashes)
    representative_idx = np.empty(len(vocab), np.int64)
    representative_idx[vocab_idx] = np.arange(len(vocab_idx))
    emissions = tagger.emissions(
        *tagger.features(words, hashes, representative_idx)
    ).take(vocab_idx, 0)
    _, positions = arrays.enumerate_groups(np.diff(words.bounds))
    chain_bounds = np.append(
        np.flatnonzero(positions % CHAIN_WORDS == 0), len(positions)
    )
    forward, backward = forward_backward(
        emissions, np.exp(tagger.transitions), chain_bounds
    )
    return _normalize_rows(forward * backward)


def _extract_language_spans(
    words: Words, labels: np.ndarray, languages: pa.Array
) -> pa.ListArray:
    """Return each text's spans of consecutive words in the same language, with character offsets."""
    text_idx = arrays.group_indices(words.bounds)
    runs = arrays.run_bounds(text_idx * len(languages) + labels)
    first_word, last_word = runs[:-1], runs[1:] - 1
    continuation_offsets = np.flatnonzero(
        (np.frombuffer(words.data, np.uint8) >> 6) == 0b10
    )
    text_start, start, end = (
        offsets - np.searchsorted(continuation_offsets, offsets)
        for offsets in (
            words.text_starts[text_idx[first_word]],
            words.starts[first_word],
            words.ends[last_word],
        )
    )
    spans = arrays.make_struct_array(
        lang=languages.take(labels[first_word]),
        start=start - text_start,
        end=end - text_start,
    )
    return arrays.lists(spans, text_idx[first_word], len(words.text_starts))


def tag_languages(docs: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Add each document's predicted language, using all of its words and no other input.

    ``lang_pred`` is the language with the highest expected fraction of words (ties are broken
    alphabetically), and ``score`` is that fraction. ``spans`` lists the monolingual spans, with
    zero-based, end-exclusive character offsets. A text without letters gets ``und``, score 0 and no
    spans, as does every text if the tagger has no languages. No shuffle is required.
    """
    languages = pa.array(tagger.languages, pa.string())

    def tag_texts(texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        posteriors = _compute_posteriors(tagger, words)
        fractions = (
            arrays.sum_groups(posteriors, words.bounds)
            / np.maximum(np.diff(words.bounds), 1)[:, None]
        )
        return arrays.make_struct_array(
            lang_pred=pc.if_else(
                np.diff(words.bounds) > 0,
                languages.take(fractions.argmax(axis=1)),
                UNDETERMINED,
            ),
            score=fractions.max(axis=1).round(9),
            spans=_extract_language_spans(words, posteriors.argmax(axis=1), languages),
        )

    if tagger.languages:
        valid_text = F.when(F.col("text").rlike(r"\p{L}"), F.make_valid_utf8("text"))
        prediction = make_text_udf(
            tag_texts, _RESULT_SCHEMA, CHUNK_BYTES * 8 // max(len(languages), 8)
        )(valid_text)
    else:
        prediction = F.expr(
            f"CAST(struct('{UNDETERMINED}', 0, array()) AS struct<{_RESULT_SCHEMA}>)"
        )
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "spans")}
    )

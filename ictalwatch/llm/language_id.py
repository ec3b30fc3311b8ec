"""Span-level language identification.

A word's script determines its candidate languages. Naive Bayes scores each candidate using the word's character
unigrams, character trigrams and a whole-word feature. Viterbi decoding then assigns a language to every word, with a
penalty for each language switch, so that a quoted paragraph becomes a span but a single loanword doesn't.

An extra label, ``und``, means none of the trained languages. It allows every script and treats all trigrams as equally
likely, so it scores highest on random letters, encoded data and languages with very different spelling.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ictalwatch.llm import batches, viterbi
from ictalwatch.llm.documents import sanitize_text

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Inclusive Unicode code point ranges of the major scripts.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# Index 0 is reserved for unlisted scripts.
_N_SCRIPTS = 1 + len(SCRIPT_RANGES)
_FEATURE_BITS = 17
_N_FEATURES = 1 << _FEATURE_BITS
# Scores are fixed-point integers with this many units per nat, so sums and ties are exact.
_SCORE_SCALE = 64
# Each letter appears in one unigram and three trigrams, so the features overcount the evidence by about this factor.
_OVERLAP = 4
# Maximum evidence, in nats, that one word contributes against a language, unless its script rules the language out.
_MAX_WORD_EVIDENCE = 6
_EXCLUDED_SCORE = -(1 << 28)
_RESULT_SCHEMA = "STRUCT<lang: STRING, score: DOUBLE, spans: ARRAY<STRUCT<start: INT, end: INT, lang: STRING>>>"


@dataclass(frozen=True)
class LanguageProfiles:
    """Trained profiles for ``languages``, most frequent first. Each takes 256 kB regardless of corpus size."""

    languages: list[str]
    # Indexed by (language, feature) and (language, script), respectively.
    feature_scores: np.ndarray
    uses_script: np.ndarray
    # Trigram scores for the undetermined label, indexed by feature.
    unknown_scores: np.ndarray


def fit_profiles(
    docs: DataFrame, smoothing: float = 0.05, min_script_share: float = 0.02
) -> LanguageProfiles:
    """Fit profiles on the ``text`` of rows with a non-null ``lang``. Supports up to ``MAX_LANGUAGES`` languages.

    Each language's feature frequencies are interpolated with the cross-language mean, which gets weight ``smoothing``.
    A language uses the scripts that account for at least ``min_script_share`` of its words. Languages whose texts
    contain no letters are skipped.
    """
    labelled = docs.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna()
    names = [
        row.lang
        for row in labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    ]
    if len(names) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    names.sort()
    partial_counts = labelled.mapInArrow(
        partial(_count_features, names), "language INT, feature INT, n BIGINT"
    )
    totals = partial_counts.groupBy("language", "feature").agg(F.sum("n")).toArrow()
    counts = np.zeros((len(names), _N_FEATURES + _N_SCRIPTS), np.float32)
    counts[totals[0].to_numpy(), totals[1].to_numpy()] = totals[2].to_numpy()

    n_words = counts[:, _N_FEATURES:].sum(axis=1)
    trained = [
        language
        for language in np.argsort(-n_words, kind="stable")
        if n_words[language]
    ]
    features, scripts = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts[trained], [_N_FEATURES])
    )
    mean = features.sum(axis=0) / max(len(trained), 1)
    ratio = (1 - smoothing) * np.divide(
        features, mean, out=np.ones_like(features), where=mean > 0
    ) + smoothing
    # Trigrams are about half of a text's features.
    unknown_ratio = 1 / np.maximum(mean * 2 * _N_FEATURES, smoothing)
    known, unknown = (
        np.rint(np.log(x) * _SCORE_SCALE / _OVERLAP).astype(np.int16)
        for x in (ratio, unknown_ratio)
    )
    return LanguageProfiles(
        [names[language] for language in trained],
        known,
        scripts >= min_script_share,
        unknown,
    )


def identify_language(
    text: Column | str, profiles: LanguageProfiles, switch_penalty: float = 8.0
) -> Column:
    """Return a struct with the text's primary ``lang``, a confidence ``score`` from 0 to 1, and its ``spans``.

    Spans cover the text, each with a ``start`` and exclusive ``end`` in code points and a ``lang``. The primary
    language has the most letters, with ties broken by training frequency. The score is its fraction of the letters
    multiplied by its posterior probability on those letters. ``switch_penalty`` is in nats.

    Text that is null or has no letters returns ``und`` with score 0 and no spans, as does all text if ``profiles`` is
    empty. Otherwise the primary language is always a trained one: if all spans are ``und``, it is the closest match,
    with score 0.
    """
    return batches.map_texts(
        partial(_identify_batch, profiles, round(switch_penalty * _SCORE_SCALE)),
        text,
        _RESULT_SCHEMA,
    )


def filter_identified(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = 0.3
) -> DataFrame:
    """Keep rows whose ``identify_language`` score exceeds ``min_score``. Undetermined texts are always dropped."""
    return docs.filter(identify_language("text", profiles)["score"] > min_score)


def _lookup_scripts(code_points: np.ndarray) -> np.ndarray:
    ranges = sorted(
        (*span, script)
        for script, spans in enumerate(SCRIPT_RANGES.values(), 1)
        for span in spans
    )
    first, last, script = np.array([(0, 0, 0), *ranges]).T
    range_idx = np.searchsorted(first, code_points, side="right") - 1
    return np.where(code_points <= last[range_idx], script[range_idx], 0)


def _extract_features(
    letters: batches.LetterRuns,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed unigram and centred trigram features per letter, a feature per word, and word offsets in letters."""

    def mix_bits(values: np.ndarray) -> np.ndarray:
        values = values * np.uint32(0x9E3779B1)
        return values ^ (values >> np.uint32(15))

    def hash_features(values: np.ndarray) -> np.ndarray:
        return (mix_bits(values) >> np.uint32(32 - _FEATURE_BITS)).astype(np.intp)

    masked = letters.points * letters.is_letter
    trigrams = mix_bits(
        mix_bits(mix_bits(np.roll(masked, 1)) + masked) + np.roll(masked, -1)
    )[letters.is_letter]
    offsets = batches.lengths_to_offsets(letters.word_ends - letters.word_starts)
    word_hashes = np.add.reduceat(trigrams, offsets[:-1], dtype=np.uint32)
    return (
        hash_features(masked[letters.is_letter]),
        hash_features(trigrams),
        hash_features(~word_hashes),
        offsets,
    )


def _count_features(
    names: list[str], rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count features per language within a partition. Word counts per script are stored after the last feature."""
    counts = defaultdict(lambda: np.zeros(_N_FEATURES + _N_SCRIPTS, np.int64))
    for batch in batches.slice_batches(rows):
        for name in batch["lang"].unique():
            letters = batches.find_letter_runs(
                batch["text"].filter(pc.equal(batch["lang"], name))
            )
            for features in (
                *_extract_features(letters)[:3],
                _N_FEATURES + _lookup_scripts(letters.points[letters.word_starts]),
            ):
                counts[name.as_py()] += np.bincount(
                    features, minlength=_N_FEATURES + _N_SCRIPTS
                )
    for name, lang_counts in counts.items():
        seen = np.flatnonzero(lang_counts).astype(np.int32)
        yield pa.record_batch(
            {
                "language": np.full_like(seen, names.index(name)),
                "feature": seen,
                "n": lang_counts[seen],
            }
        )


def _score_words(profiles: LanguageProfiles, letters: batches.LetterRuns) -> np.ndarray:
    """Score every word against every language, with ``und`` last. Each word's best score is normalised to 0."""
    uses_script = np.vstack([profiles.uses_script, np.ones(_N_SCRIPTS, bool)])
    is_candidate = uses_script.take(
        _lookup_scripts(letters.points[letters.word_starts]), axis=1
    )
    unigrams, trigrams, words, offsets = _extract_features(letters)

    def score_label(label: int) -> np.ndarray:
        if label == len(profiles.languages):
            return np.add.reduceat(
                profiles.unknown_scores[trigrams], offsets[:-1], dtype=np.int64
            )
        weights = profiles.feature_scores[label]
        return (
            np.add.reduceat(
                weights[unigrams] + weights[trigrams], offsets[:-1], dtype=np.int64
            )
            + weights[words]
        )

    scores = np.full(is_candidate.shape, _EXCLUDED_SCORE, np.int32)
    for label in np.flatnonzero(is_candidate.any(axis=1)):
        np.copyto(
            scores[label],
            score_label(label).clip(_EXCLUDED_SCORE // 2, -_EXCLUDED_SCORE // 2),
            where=is_candidate[label],
        )
    return np.where(
        is_candidate,
        np.maximum(scores - scores.max(axis=0), -_MAX_WORD_EVIDENCE * _SCORE_SCALE),
        _EXCLUDED_SCORE,
    )


def _identify_batch(
    profiles: LanguageProfiles, penalty: int, texts: pa.Array
) -> pa.Array:
    letters = batches.find_letter_runs(texts)
    word_offsets = np.searchsorted(letters.word_starts, letters.text_bounds)
    n_languages = len(profiles.languages)
    primary = np.full(len(texts), n_languages)
    score = np.zeros(len(texts))
    first_words = span_languages = np.empty(0, np.int64)
    if n_languages and len(letters.word_starts):
        scores = _score_words(profiles, letters)
        first_words, span_languages = viterbi.decode_spans(
            scores, word_offsets, penalty
        )
        text_idx = np.searchsorted(word_offsets, first_words, side="right") - 1
        word_lengths = letters.word_ends - letters.word_starts

        span_scores = np.add.reduceat(scores, first_words, 1, np.int64).T / _SCORE_SCALE
        letter_counts, total_scores, evidence = np.zeros(
            (3, len(texts), n_languages + 1)
        )
        np.add.at(
            letter_counts,
            (text_idx, span_languages),
            np.add.reduceat(word_lengths, first_words),
        )
        np.add.at(total_scores, text_idx, span_scores)
        n_letters = letter_counts.sum(axis=1)
        n_primary = letter_counts[:, :-1].max(axis=1)
        primary = np.where(
            n_letters > 0,
            np.where(n_primary[:, None] > 0, letter_counts, total_scores)[
                :, :-1
            ].argmax(axis=1),
            primary,
        )

        is_primary = span_languages == primary[text_idx]
        np.add.at(evidence, text_idx[is_primary], span_scores[is_primary])
        posterior = 1 / np.exp(evidence - evidence.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        score = posterior * n_primary / np.maximum(n_letters, 1)

    names = pa.array([*profiles.languages, UNDETERMINED])
    spans = _build_spans(
        letters,
        np.searchsorted(first_words, word_offsets),
        first_words,
        names.take(span_languages),
    )
    return batches.struct_array(lang=names.take(primary), score=score, spans=spans)


def _build_spans(
    letters: batches.LetterRuns,
    offsets: np.ndarray,
    first_words: np.ndarray,
    languages: pa.Array,
) -> pa.Array:
    """Build spans that run from their first word (or the start of the text) to the next span (or the text's end)."""
    text_idx, span_idx = batches.offsets_to_indices(offsets)
    start = np.where(
        span_idx > 0,
        letters.word_starts[first_words] - letters.text_bounds[text_idx],
        0,
    )
    end = np.where(
        np.roll(span_idx, -1) > 0,
        np.roll(start, -1),
        np.diff(letters.text_bounds)[text_idx] - 1,
    )
    spans = batches.struct_array(
        start=start.astype(np.int32), end=end.astype(np.int32), lang=languages
    )
    return batches.list_array(spans, offsets)

"""Language identification using averaged hashed subword embeddings and a linear softmax (Joulin et al., 2017).

The model is trained with stochastic gradient descent on a bounded sample. Inference processes full texts in a
single pass without a shuffle, and embeds each distinct word once per batch.
"""

from dataclasses import dataclass, replace
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    create_map,
    greatest,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
)

from drawlake.llm.arrays import (
    WORD_PATTERN,
    Tokens,
    make_batch_udf,
    digests,
    counts_to_offsets,
    concat_ranges,
    to_struct_array,
)
from drawlake.llm.tables import uniform_draw, with_struct_fields

UNDETERMINED = "und"

_BUCKET_BITS = 18
_LONGEST_SUBWORD = 4
_HASH_FACTOR = np.uint32(0x9E3779B1)
_WINDOWS_PER_STEP = 64
_CALIBRATION_WINDOWS = 4000
_CALIBRATION_INTERVAL = 5


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier consisting of subword embeddings, softmax weights and calibration parameters."""

    languages: tuple[str, ...]
    embeddings: np.ndarray  # dimensions x buckets
    weights: np.ndarray  # dimensions x languages
    sharpness: float = 1.0  # inverse temperature for very long texts
    half_length: float = (
        0.0  # subword count at which the inverse temperature is half of sharpness
    )
    min_familiarity: float = (
        0.0  # minimum fraction of a text's subwords seen during training
    )

    def probabilities(self, logits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return calibrated probabilities. Short texts get a higher temperature because their averages are noisy."""
        return _softmax(
            logits
            * (self.sharpness * lengths / np.maximum(lengths + self.half_length, 1))[
                :, None
            ]
        )

    def evidence(self, words: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's logits, subword count and fraction of subwords seen during training."""
        buckets, position_counts = _hash_subwords(words.vocabulary)
        word_ids = np.repeat(np.arange(len(position_counts)), position_counts)
        lengths = words.total(position_counts) * _LONGEST_SUBWORD

        def mean_pool(bucket_values: np.ndarray) -> np.ndarray:
            word_sums = np.bincount(
                word_ids, bucket_values.take(buckets).sum(axis=0), len(position_counts)
            )
            return words.total(word_sums) / np.maximum(lengths, 1)

        mean_embeddings = np.column_stack([mean_pool(row) for row in self.embeddings])
        return (
            mean_embeddings @ self.weights,
            lengths,
            mean_pool(self.embeddings.any(axis=0)),
        )

    def predict(self, min_score: float, texts: pa.Array) -> pa.StructArray:
        """Compute the `identify_languages` output columns for a batch of texts."""
        logits, lengths, subword_coverage = self.evidence(Tokens.words(texts))
        probabilities = self.probabilities(logits, lengths)
        has_letter = np.asarray(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        predictions = np.where(
            has_letter,
            np.array(self.languages)[probabilities.argmax(axis=1)],
            UNDETERMINED,
        )
        scores = np.where(predictions == UNDETERMINED, 0.0, probabilities.max(axis=1))
        rejected = (scores <= min_score) | (subword_coverage < self.min_familiarity)
        return to_struct_array(lang_pred=predictions, score=scores, rejected=rejected)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Add the most likely language of each ``text`` as ``lang_pred``, its probability ``score``, and ``rejected``.

    A text is rejected if its calibrated probability does not exceed ``min_score``, or if too many of its subwords
    are unseen, as with an unknown script. Null texts and texts without letters get ``und`` with score 0. Ties are
    broken by language name, and identical texts get identical results.
    """
    output_schema = "lang_pred string, score double, rejected boolean"
    return with_struct_fields(
        docs, make_batch_udf(partial(model.predict, min_score), output_schema)("text")
    )


def train_language_model(
    docs: DataFrame,
    passages_per_language: int = 2000,
    passage_words: int = 200,
    dimensions: int = 16,
    steps_per_language: int = 150,
    learning_rate: float = 0.5,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on rows with a non-null ``lang`` and a ``text`` containing a letter.

    Samples at most ``passages_per_language`` documents per language, taking up to ``passage_words`` words from a
    random offset in each. Every fifth passage is held out for probability calibration. If no rows qualify, the
    model predicts ``und`` for every text.
    """
    sample = _sample_passages(docs, passages_per_language, passage_words, seed)
    if not len(sample):
        return LanguageModel(
            (UNDETERMINED,),
            np.zeros((1, 1 << _BUCKET_BITS), np.float32),
            np.zeros((1, 1)),
        )
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    words = Tokens.words(sample["passage"].combine_chunks())
    is_holdout = sample["rank"].to_numpy() % _CALIBRATION_INTERVAL == 0
    rng = np.random.default_rng(seed)

    train_passages = _Passages(words, labels, np.flatnonzero(~is_holdout), rng)
    learning_rates = np.linspace(
        learning_rate, 0, steps_per_language * len(languages), endpoint=False
    )
    embeddings, weights = _run_gradient_descent(
        train_passages, rng.normal(size=(dimensions, len(languages))), learning_rates
    )
    # The weight matrix's rank is at most the number of languages, so project onto its column space to save lookups.
    basis, weights = np.linalg.qr(weights)
    model = LanguageModel(
        tuple(languages), (basis.T @ embeddings.T).astype(np.float32), weights
    )
    if not is_holdout.any():
        return model
    return _calibrate_model(
        model, replace(train_passages, chosen=np.flatnonzero(is_holdout))
    )


def _sample_passages(
    docs: DataFrame, max_per_language: int, passage_words: int, seed: int
) -> pa.Table:
    labelled_docs = docs.filter(col("lang").isNotNull())
    language_counts = labelled_docs.groupBy("lang").count().collect()
    fractions = create_map(
        *[
            lit(value)
            for lang, count in language_counts
            for value in (lang, 2 * max_per_language / count)
        ]
    )
    sampled_docs = (
        labelled_docs.select("lang", "text", uniform_draw(seed, "text").alias("draw"))
        .filter(
            (col("draw") < fractions.cast("map<string,double>")[col("lang")])
            & col("text").rlike(r"\p{L}")
        )
        .select(
            "lang",
            "draw",
            regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("words"),
        )
    )
    start = (
        pmod(F.hash("draw"), greatest(F.size("words") - passage_words + 1, lit(1))) + 1
    )
    passages = sampled_docs.select(
        "lang",
        "draw",
        array_join(F.slice("words", start, passage_words), " ").alias("passage"),
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw", "passage"))
    sample = (
        passages.distinct()
        .withColumn("rank", rank)
        .filter(col("rank") <= max_per_language)
        .toArrow()
    )
    return sample.sort_by([("lang", "ascending"), ("rank", "ascending")])


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the character n-grams at each position, and the number of positions per word.

    Each word is lowercased, stripped of non-letters and wrapped in boundary markers. Row n holds the n-grams of
    n + 1 characters, truncated at the end marker. The start marker's unigram carries no information, so it is
    replaced with a hash of the whole word.
    """
    normalized = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM]+", "")
    lengths = pc.utf8_length(normalized).to_numpy()
    normalized = normalized.filter(lengths > 0)
    padded_text = (
        " ".join(["", *normalized.to_numpy(zero_copy_only=False)])
        + " " * _LONGEST_SUBWORD
    )
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)
    size = len(code_points) - _LONGEST_SUBWORD
    is_boundary = code_points == ord(" ")

    hashes = [code_points[:size] * _HASH_FACTOR]
    in_word = np.ones(size, bool)
    for shift in range(1, _LONGEST_SUBWORD):
        hashes.append(
            np.where(
                in_word,
                (hashes[-1] ^ code_points[shift : shift + size]) * _HASH_FACTOR,
                hashes[-1],
            )
        )
        in_word &= ~is_boundary[shift : shift + size]
    hashes[0][is_boundary[:size]] = digests(normalized).astype(np.uint32)
    return (np.array(hashes) >> (32 - _BUCKET_BITS)).astype(np.intp), lengths + (
        lengths > 0
    )


@dataclass(frozen=True)
class _Passages:
    """Labelled passages. Examples are sampled only from the indices in ``chosen``."""

    words: Tokens
    labels: np.ndarray
    chosen: np.ndarray
    random: np.random.Generator

    def windows(self, count: int) -> tuple[Tokens, np.ndarray]:
        """Sample random word windows and their labels. Lengths are log-uniform so that short texts are covered."""
        passage_ids = self.random.choice(self.chosen, count)
        passage_lengths = self.words.counts[passage_ids]
        lengths = np.rint(passage_lengths ** self.random.random(count)).astype(int)
        starts = counts_to_offsets(self.words.counts)[
            passage_ids
        ] + self.random.integers(passage_lengths - lengths + 1)
        word_ids = self.words.ids[concat_ranges(starts, lengths)]
        window_ids = np.repeat(np.arange(count), lengths)
        return (
            Tokens(self.words.vocabulary, word_ids, window_ids, lengths),
            self.labels[passage_ids],
        )


def _run_gradient_descent(
    passages: _Passages, weights: np.ndarray, learning_rates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise cross-entropy with one SGD step per learning rate.

    Embeddings are initialised to zero so that unseen subwords do not favour any language.
    """
    buckets, position_counts = _hash_subwords(passages.words.vocabulary)
    offsets = counts_to_offsets(position_counts)
    embeddings = np.zeros((1 << _BUCKET_BITS, len(weights)))
    for learning_rate in learning_rates:
        windows, labels = passages.windows(_WINDOWS_PER_STEP)
        sizes = position_counts[windows.ids]
        encoded = pa.array(
            buckets[:, concat_ranges(offsets[windows.ids], sizes)].ravel()
        ).dictionary_encode()
        active_buckets = encoded.dictionary.to_numpy()
        flat_indices = (
            np.tile(np.repeat(windows.owners, sizes), _LONGEST_SUBWORD)
            * len(active_buckets)
            + encoded.indices.to_numpy()
        )
        counts = np.bincount(
            flat_indices, minlength=len(labels) * len(active_buckets)
        ).reshape(len(labels), len(active_buckets))
        frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

        mean_embeddings = frequencies @ embeddings[active_buckets]
        errors = _softmax(mean_embeddings @ weights)
        errors[np.arange(len(labels)), labels] -= 1
        embeddings[active_buckets] -= (
            learning_rate * frequencies.T @ (errors @ weights.T)
        )
        weights = weights - learning_rate * mean_embeddings.T @ errors / len(labels)
    return embeddings, weights


def _calibrate_model(model: LanguageModel, passages: _Passages) -> LanguageModel:
    """Fit the temperature by maximum likelihood and set the minimum subword coverage."""
    windows, labels = passages.windows(_CALIBRATION_WINDOWS)
    logits, lengths, subword_coverage = model.evidence(windows)

    # Windows sampled from foreign-language quotations are mislabelled. Fit the label noise rate as well, otherwise
    # the model would be underconfident on clean text.
    def loss(candidate: LanguageModel) -> float:
        label_probs = candidate.probabilities(logits, lengths)[
            np.arange(len(labels)), labels
        ]
        noise_rates = np.geomspace(1e-3, 0.5, 12)[:, None]
        return (
            -np.log(
                (1 - noise_rates) * label_probs + noise_rates / len(model.languages)
            )
            .mean(axis=1)
            .max()
        )

    grid = product(np.geomspace(0.25, 8, 16), (0, 10, 30, 100, 300))
    model = min(
        (
            replace(model, sharpness=sharpness, half_length=half_length)
            for sharpness, half_length in grid
        ),
        key=loss,
    )
    # Unseen subwords count as seen when they collide with an occupied bucket. Set the threshold halfway between
    # that collision rate and the 5th percentile of held-out coverage.
    return replace(
        model,
        min_familiarity=(
            model.embeddings.any(axis=0).mean() + np.quantile(subword_coverage, 0.05)
        )
        / 2,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exponentials = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exponentials / exponentials.sum(axis=1, keepdims=True)

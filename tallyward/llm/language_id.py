"""Language identification from averaged embeddings of hashed subwords, with calibrated rejection.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). Subwords are
character n-grams (n = 1 to 4) of the lowercased words, including word boundaries.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, col, lit, xxhash64

from tallyward.llm.batches import lengths_to_offsets, make_text_udf
from tallyward.llm.columns import with_struct_fields
from tallyward.operators.skew import skew_aware_join
from tallyward.runtime.scratch import stage

UNDETERMINED = "und"

_BUCKET_BITS = 18
_NO_SUBWORD = 0
_MAX_SUBWORD_LENGTH = 4
_POSITIONS_PER_STEP = 1 << 16
_BATCH_ROWS = 32
_SUBWORDS_PER_UPDATE = 64
_MIN_UPDATES = 400
_MIN_CALIBRATION_ROWS = 20
# A text is out of distribution if its fraction of known subwords is below this factor times a low quantile
# of that fraction in the calibration set.
_FAMILIARITY_MARGIN = 0.8


@dataclass(frozen=True)
class TrainingConfig:
    """Model hyperparameters, sampling limits and rejection targets.

    Training samples at most `sample_rows` labelled rows, split evenly across languages, and at most
    `sample_subwords` subwords from each row's full text. Every fifth row is held out for calibration.
    The score threshold aims for `target_accuracy` on accepted texts. It always rejects scores below 0.5,
    but otherwise rejects at most a `max_rejection` fraction of the calibration set.
    """

    sample_rows: int = 8000
    sample_subwords: int = 512
    dimensions: int = 16
    epochs: int = 8
    learning_rate: float = 0.5
    target_accuracy: float = 0.99
    max_rejection: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class LanguageClassifier:
    """Subword `embeddings`, softmax `weights`, a mask of subwords `seen` in training, and calibration parameters."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    seen: np.ndarray
    temperature: float = 1.0
    short_text: float = 0.0
    label_noise: float = 0.0
    min_score: float = 0.0
    min_familiarity: float = 0.0

    def probabilities(
        self, logits: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        """Apply softmax with a higher temperature for shorter texts, then smooth uniformly by `label_noise`."""
        scaled_probs = _softmax(
            logits
            / (self.temperature * np.sqrt(1 + self.short_text / subword_counts))[
                :, None
            ]
        )
        return (
            scaled_probs * (1 - self.label_noise) + self.label_noise / logits.shape[1]
        )


def train_language_classifier(
    docs_df: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageClassifier:
    """Fit and calibrate a classifier on a bounded sample of labelled rows whose text contains a letter.

    The sample is deduplicated and independent of row order. If no rows qualify, the classifier has an empty
    language list.
    """
    labels, examples = _sample_training_examples(
        docs_df.select(text_column, label_column).toDF("text", "label"), config
    )
    languages, class_ids = np.unique(np.array(labels, object), return_inverse=True)
    indices = np.argsort(class_ids, kind="stable")
    is_holdout = (
        np.arange(len(indices))
        - np.searchsorted(class_ids[indices], class_ids[indices])
    ) % 5 == 4
    train_indices, calibration_indices = indices[~is_holdout], indices[is_holdout]
    use_holdout = len(calibration_indices) >= _MIN_CALIBRATION_ROWS
    if not use_holdout:
        train_indices = calibration_indices = indices

    model = _fit_classifier(
        [examples[i] for i in train_indices],
        class_ids[train_indices],
        languages.tolist(),
        config,
    )
    if not labels:
        return model
    model = _calibrate(
        model,
        [examples[i] for i in calibration_indices],
        class_ids[calibration_indices],
        config,
    )
    return model if use_holdout else replace(model, min_familiarity=0.0)


def identify_languages(
    docs_df: DataFrame, model: LanguageClassifier, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred`, its calibrated probability `score`, `familiarity` (known subword fraction) and `rejected`.

    A text is rejected if its score or familiarity is below the threshold, but still gets its most likely
    language, with ties broken alphabetically. Null texts and texts without letters get `und` with score 0 and
    are rejected. A classifier with no languages predicts `und` for every text, but rejects only those two cases.
    Texts are never truncated, and all rows are returned, including duplicates, without a shuffle. Only
    `text_column` is read, and output columns overwrite any with the same name. Empty input gives an empty result.
    """
    # Averaging commutes with the linear layer, so with few languages it is cheaper to apply the layer first.
    project_first = len(model.languages) < model.embeddings.shape[1]
    lookup_table = (
        model.embeddings @ model.weights if project_first else model.embeddings
    )
    output_weights = np.eye(lookup_table.shape[1]) if project_first else model.weights
    features = np.vstack([lookup_table.T, model.seen]).astype(np.float32, order="C")
    broadcast_tables = docs_df.sparkSession.sparkContext.broadcast(
        (_build_alphabet_table(), features)
    )
    calibrator = replace(model, embeddings=np.empty(0), seen=np.empty(0))
    labels = np.array([*model.languages, UNDETERMINED], object)

    def predict_languages(texts: pa.Array) -> pa.Array:
        sums, counts = _sum_over_subwords(
            texts.fill_null("").to_pylist(), *broadcast_tables.value
        )
        counts = np.maximum(counts, 1)
        probabilities = calibrator.probabilities(
            sums[:, :-1] @ output_weights / counts[:, None], counts
        )
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        score = probabilities.max(axis=1) * has_letter * bool(calibrator.languages)
        familiarity = sums[:, -1] / counts
        fields = {
            "lang_pred": pa.array(
                labels[np.where(has_letter, probabilities.argmax(axis=1), -1)],
                pa.string(),
            ),
            "score": score,
            "familiarity": familiarity,
            "rejected": ~has_letter
            | (score < calibrator.min_score)
            | (familiarity < calibrator.min_familiarity),
        }
        return pa.StructArray.from_arrays(fields.values(), fields.keys())

    predict_udf = make_text_udf(
        predict_languages,
        "lang_pred string, score double, familiarity double, rejected boolean",
    )
    return with_struct_fields(docs_df, predict_udf(text_column))


@cache
def _build_alphabet_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and combining marks and maps everything else to 0."""
    characters = map(chr, range(0x110000))
    return np.array(
        [
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else 0
            for c in characters
        ],
        np.uint32,
    )


def _iter_subword_buckets(window: str, alphabet: np.ndarray) -> Iterator[np.ndarray]:
    """For each subword length, yield the hash buckets at every position in `window` except the last three."""
    code_points = alphabet.take(np.frombuffer(window.encode("utf-32-le"), np.uint32))
    num_positions = len(code_points) - _MAX_SUBWORD_LENGTH + 1
    first, second, third = (
        code_points[shift : shift + num_positions] > 0 for shift in range(3)
    )
    hashes = np.zeros(num_positions, np.uint32)
    for shift, within_word in enumerate(
        [first, first | second, second, second & third]
    ):
        hashes = (
            hashes + code_points[shift : shift + num_positions] + np.uint32(1)
        ) * np.uint32(0x9E3779B1)
        hashes ^= hashes >> np.uint32(15)
        yield (
            ((hashes >> np.uint32(32 - _BUCKET_BITS)) + np.uint32(1)) * within_word
        ).astype(np.intp)


def _iter_text_windows(texts: list[str]) -> Iterator[tuple[int, str]]:
    """Concatenate space-prefixed texts and yield bounded `(offset, window)` slices, overlapping to keep subwords whole."""
    joined = " " + " ".join(texts)
    overlap = _MAX_SUBWORD_LENGTH - 1
    padded = joined + " " * overlap
    for start in range(0, len(joined), _POSITIONS_PER_STEP):
        yield start, padded[start : start + _POSITIONS_PER_STEP + overlap]


def _sum_over_subwords(
    texts: list[str], alphabet: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's summed subword features and its subword count."""
    text_offsets = lengths_to_offsets([len(text) + 1 for text in texts])[:-1]
    sums = np.zeros((len(features), len(texts)))
    counts = np.zeros(len(texts))
    for start, window in _iter_text_windows(texts):
        text_slice = slice(
            np.searchsorted(text_offsets, start, "right") - 1,
            np.searchsorted(text_offsets, start + _POSITIONS_PER_STEP),
        )
        local_offsets = np.maximum(text_offsets[text_slice] - start, 0)
        for buckets in _iter_subword_buckets(window, alphabet):
            counts[text_slice] += np.add.reduceat(
                buckets != _NO_SUBWORD, local_offsets, dtype=np.int32
            )
            for feature_sums, feature in zip(sums, features):
                feature_sums[text_slice] += np.add.reduceat(
                    feature.take(buckets), local_offsets, dtype=np.float64
                )
    return sums.T, counts


def _sample_training_examples(
    df: DataFrame, config: TrainingConfig
) -> tuple[list[str], list[np.ndarray]]:
    """Take a stratified sample and return each row's label and a shuffled sample of its subwords."""
    broadcast_alphabet = df.sparkSession.sparkContext.broadcast(_build_alphabet_table())

    def sample_subwords(texts: pa.Array) -> pa.Array:
        samples = []
        for text in texts.to_pylist():
            chunks = (
                chunk
                for _, window in _iter_text_windows([text])
                for chunk in _iter_subword_buckets(window, broadcast_alphabet.value)
            )
            buckets = np.concatenate(
                [chunk[chunk != _NO_SUBWORD].astype(np.int32) for chunk in chunks]
            )
            sample_size = min(len(buckets), config.sample_subwords)
            samples.append(
                np.random.default_rng(config.seed).choice(
                    buckets, sample_size, replace=False
                )
            )
        return pa.array(samples, pa.list_(pa.int32()))

    labelled_df = df.filter(col("label").isNotNull() & col("text").rlike(r"\p{L}"))
    labelled_df = labelled_df.withColumn(
        "draw", xxhash64("text", lit(config.seed)) / 2.0**64 + 0.5
    )
    label_counts_df = stage(
        labelled_df.groupBy("label").agg(approx_count_distinct("draw").alias("texts"))
    )
    # Approximate each text's rank within its language when ordered by `draw`.
    ranked_df = skew_aware_join(labelled_df, label_counts_df, ["label"]).withColumn(
        "place", col("draw") * col("texts")
    )
    sampled_df = ranked_df.filter(
        col("place") <= config.sample_rows / max(1, label_counts_df.count())
    )
    sampled_df = sampled_df.dropDuplicates(["label", "place"])
    examples_df = sampled_df.select(
        "place",
        "label",
        make_text_udf(sample_subwords, "array<int>")("text").alias("subwords"),
    )
    sample = examples_df.orderBy("place", "label").limit(config.sample_rows).toArrow()
    return sample["label"].to_pylist(), [
        subwords.values.to_numpy() for subwords in sample["subwords"]
    ]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_classifier(
    examples: list[np.ndarray],
    class_ids: np.ndarray,
    languages: list[str],
    config: TrainingConfig,
) -> LanguageClassifier:
    """Minimise cross-entropy loss using mini-batch SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros(((1 << _BUCKET_BITS) + 1, config.dimensions), np.float32)
    weights = rng.normal(
        0, config.dimensions**-0.5, (config.dimensions, max(1, len(languages)))
    )
    seen = np.zeros(len(embeddings), bool)
    if not examples:
        return LanguageClassifier(languages, embeddings, weights, seen)

    subwords = np.concatenate(examples)
    offsets = lengths_to_offsets([len(example) for example in examples])
    seen[subwords] = True
    num_updates = max(_MIN_UPDATES, config.epochs * len(examples) // _BATCH_ROWS)
    for learning_rate in np.linspace(
        config.learning_rate, 0, num_updates, endpoint=False
    ):
        batch_indices = rng.integers(len(examples), size=_BATCH_ROWS)
        positions = (
            rng.random((_BATCH_ROWS, _SUBWORDS_PER_UPDATE))
            * np.diff(offsets)[batch_indices, None]
        )
        buckets = subwords.take(
            offsets[batch_indices, None] + positions.astype(int), mode="clip"
        )
        hidden = embeddings[buckets].mean(axis=1)
        error = _softmax(hidden @ weights)
        error[np.arange(_BATCH_ROWS), class_ids[batch_indices]] -= 1
        embedding_update = (
            -learning_rate / _SUBWORDS_PER_UPDATE * error @ weights.T
        ).astype(np.float32)
        np.add.at(embeddings, buckets, embedding_update[:, None, :])
        weights -= learning_rate / _BATCH_ROWS * hidden.T @ error
    return LanguageClassifier(languages, embeddings, weights, seen)


def _calibrate(
    model: LanguageClassifier,
    examples: list[np.ndarray],
    class_ids: np.ndarray,
    config: TrainingConfig,
) -> LanguageClassifier:
    """Grid-search the calibration parameters on full and truncated examples, then set the rejection thresholds."""
    variants = [
        example[:max_length] for max_length in (None, 48, 12) for example in examples
    ]
    logits = (
        np.array([model.embeddings[variant].sum(axis=0) for variant in variants])
        @ model.weights
    )
    subword_counts = np.array([max(1, len(variant)) for variant in variants])
    logits /= subword_counts[:, None]
    # As in Platt scaling, smooth the targets to avoid overconfidence when the sample has no errors.
    smoothing = 1 / (len(variants) + 2)
    targets = (
        np.eye(logits.shape[1])[np.tile(class_ids, 3)] * (1 - smoothing)
        + smoothing / logits.shape[1]
    )
    param_grid = product(
        np.geomspace(0.02, 5, 24), (0, 16, 64, 256), (0, 0.01, 0.03, 0.1, 0.2, 0.3, 0.4)
    )
    model = min(
        (
            replace(
                model, temperature=temperature, short_text=short_text, label_noise=noise
            )
            for temperature, short_text, noise in param_grid
        ),
        key=lambda candidate: -(
            targets * np.log(candidate.probabilities(logits, subword_counts) + 1e-300)
        ).sum(),
    )

    full_length_probs = model.probabilities(logits, subword_counts)[: len(examples)]
    ranking = np.argsort(-full_length_probs.max(axis=1), kind="stable")
    scores = full_length_probs.max(axis=1)[ranking]
    is_correct = (full_length_probs.argmax(axis=1) == class_ids)[ranking]
    counts = np.arange(1, len(scores) + 1)
    accuracy_cutoff = counts[
        np.cumsum(is_correct) >= config.target_accuracy * counts
    ].max(initial=0)
    num_accepted = max(
        accuracy_cutoff, int(np.ceil((1 - config.max_rejection) * len(scores))), 1
    )
    familiarity = [
        model.seen[example].sum() / max(1, len(example)) for example in examples
    ]
    return replace(
        model,
        min_score=max(
            0.5, scores[num_accepted - 1] if num_accepted < len(scores) else 0
        ),
        min_familiarity=_FAMILIARITY_MARGIN
        * np.quantile(familiarity, config.max_rejection),
    )

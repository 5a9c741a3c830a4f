"""Language identification with a string kernel.

The kernel counts the distinct character n-grams, up to a maximum length, that two texts share,
normalized so that a text's self-similarity is 1 (a blended-spectrum presence kernel; Ionescu,
Popescu and Cahill, 2014). It is approximated with a small set of landmark texts (Nyström method;
Williams and Seeger, 2001), and a one-vs-rest ridge regression is fitted for each language. Tasks
accumulate the normal equations, so only landmark-sized matrices are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spatewatch.limits import get_parallelism
from spatewatch.llm.batches import SPACE, make_text_udf
from spatewatch.llm.columns import temp_column_name, to_utf8_bytes, with_derived_columns
from spatewatch.llm.weight_tables import load_weights, save_weights
from spatewatch.storage.scratch import materialize

UNDETERMINED = "und"

# N-gram hashes are wide enough to avoid collisions even in the longest texts.
HASH_BITS = 64
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Shared n-grams are counted in batches of this size so that a 16-bit counter cannot overflow.
TALLY_NGRAMS = 1 << 12

MAX_FIT_TASKS = 64


@dataclass(frozen=True)
class KernelSettings:
    """``training_texts`` caps the sample of distinct texts and is split evenly across languages."""

    longest_ngram: int = 4
    n_landmarks: int = 256
    ridge: float = 0.05
    training_texts: int = 20_000


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with dual coefficients converted to weights per landmark n-gram."""

    languages: list[str]
    longest_ngram: int
    ngrams: np.ndarray
    weights: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load the latest model saved at ``path``."""
        ngrams, weights, metadata = load_weights(spark, path)
        if metadata.get("hash_bits") != HASH_BITS:
            raise ValueError(
                f"The model at {path} hashes n-grams differently; fit it again"
            )
        return cls(metadata["languages"], metadata["longest_ngram"], ngrams, weights)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as the current version at ``path``."""
        metadata = {"languages": self.languages, "longest_ngram": self.longest_ngram}
        save_weights(
            spark, path, self.ngrams, self.weights, hash_bits=HASH_BITS, **metadata
        )

    def predict(self, texts: list[bytes]) -> pa.Array:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            for row_idx, spectrum in enumerate(
                compute_ngram_spectra(texts, self.longest_ngram)
            ):
                if len(spectrum):
                    matched_weights = self.weights.take(
                        _find_ngram_indices(spectrum, self.ngrams), axis=0
                    )
                    language_scores = matched_weights.sum(axis=0) / np.sqrt(
                        len(spectrum)
                    )
                    predictions[row_idx] = self.languages[language_scores.argmax()]
                    scores[row_idx] = language_scores.max().clip(0, 1)
        columns = [pa.array(predictions, pa.string()), pa.array(scores, pa.float64())]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


@dataclass(frozen=True)
class _Landmarks:
    """Sorted landmark n-grams, each with a bitmap of the landmarks that contain it."""

    ngrams: np.ndarray
    owners: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, spectra: list[np.ndarray]) -> "_Landmarks":
        ngrams = _sorted_unique(spectra)
        bitmaps = np.zeros((len(ngrams), (len(spectra) + 7) // 8), np.uint8)
        for i, spectrum in enumerate(spectra):
            bitmaps[_find_ngram_indices(spectrum, ngrams), i // 8] |= 0x80 >> i % 8
        return cls(ngrams, bitmaps, np.array([len(spectrum) for spectrum in spectra]))

    def kernel(self, spectrum: np.ndarray) -> np.ndarray:
        """Compute the kernel between a text's spectrum and each landmark."""
        bitmaps = self.owners.take(_find_ngram_indices(spectrum, self.ngrams), axis=0)
        shared_counts = np.zeros(len(self.sizes))
        for start in range(0, len(bitmaps), TALLY_NGRAMS):
            bits = np.unpackbits(
                bitmaps[start : start + TALLY_NGRAMS], axis=1, count=len(shared_counts)
            )
            shared_counts += bits.sum(axis=0, dtype=np.uint16)
        return shared_counts / np.sqrt(np.maximum(1, self.sizes * len(spectrum)))


def fit_language_model(
    examples_df: DataFrame, settings: KernelSettings = KernelSettings()
) -> LanguageModel:
    """Fit a model on the deduplicated rows with a non-null ``lang`` and a letter in ``text``.

    The sample and the landmarks are selected by text hash, so they do not depend on row order or
    partitioning. If there are no usable rows, the returned model has no languages.
    """
    examples_df = examples_df.select("lang", "text").dropna().filter(_has_letter())
    counts_df = examples_df.groupBy("lang").agg(F.approx_count_distinct("text"))
    language_counts = dict(counts_df.limit(settings.n_landmarks + 1).collect())
    if len(language_counts) > settings.n_landmarks:
        raise ValueError(
            f"There are more languages than the {settings.n_landmarks} landmarks"
        )
    languages = sorted(language_counts)
    if not languages:
        return LanguageModel(
            [], settings.longest_ngram, np.zeros(0, int), np.zeros((0, 0))
        )

    sample_df = _balanced_sample(examples_df, language_counts, settings.training_texts)
    landmark_spectra = _collect_landmark_spectra(sample_df, settings)
    landmarks = _Landmarks.of(landmark_spectra)
    accumulate = partial(
        _accumulate_normal_equations,
        landmarks=landmarks,
        languages=languages,
        longest=settings.longest_ngram,
    )
    partial_sums = (
        sample_df.withColumn("text", to_utf8_bytes("text"))
        .mapInArrow(accumulate, "sums binary")
        .collect()
    )
    sums = sum(np.frombuffer(row.sums) for row in partial_sums).reshape(
        len(landmark_spectra), -1
    )

    kernel = np.array([landmarks.kernel(spectrum) for spectrum in landmark_spectra])
    dual_coefs = _solve_kernel_ridge(
        kernel, *np.hsplit(sums, [len(landmark_spectra)]), settings.ridge
    )
    weights = np.zeros((len(landmarks.ngrams), len(languages)))
    for spectrum, coefs in zip(landmark_spectra, dual_coefs):
        weights[_find_ngram_indices(spectrum, landmarks.ngrams)] += coefs / np.sqrt(
            max(1, len(spectrum))
        )
    return LanguageModel(languages, settings.longest_ngram, landmarks.ngrams, weights)


def with_language(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the highest regression output clipped to [0, 1].

    Texts that resemble none of the training languages score low. Null texts and texts without
    letters get ``und`` with score 0, as do all texts if the model has no languages. Ties are
    broken alphabetically by language. Duplicate rows are preserved.
    """
    return with_derived_columns(
        docs_df,
        _predict_language(model),
        lambda prediction: {name: prediction[name] for name in ("lang_pred", "score")},
    )


def filter_known_languages(
    docs_df: DataFrame, model: LanguageModel, min_score: float = 0.25
) -> DataFrame:
    """Return the rows that score at least ``min_score`` for a known language, unchanged.

    If the model has no languages, only texts without letters are filtered out.
    """
    if not model.languages:
        return docs_df.filter(_has_letter())
    prediction_col = temp_column_name()
    is_known = (F.col(prediction_col)["lang_pred"] != UNDETERMINED) & (
        F.col(prediction_col)["score"] >= min_score
    )
    return (
        docs_df.withColumn(prediction_col, _predict_language(model))
        .filter(is_known)
        .drop(prediction_col)
    )


def compute_ngram_spectra(texts: list[bytes], longest: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct n-gram hashes of each text.

    Texts are lowercased, and runs of non-letters are collapsed to a single space.
    """
    for text in texts:
        padded = f" {text.decode(errors='replace').lower()} "
        code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
        is_letter = np.strings.isalpha(code_points.view("<U1"))
        if not is_letter.any():
            yield np.zeros(0, np.int64)
            continue
        code_points = np.where(is_letter, code_points, SPACE)[
            is_letter | np.append(True, is_letter[:-1])
        ]
        hashes = [code_points * HASH_MULTIPLIER]
        for length in range(1, longest):
            prefix_hashes = hashes[-1][:-1]
            hashes.append(
                ((prefix_hashes ^ prefix_hashes >> 31) + code_points[length:])
                * HASH_MULTIPLIER
            )
        yield _sorted_unique([ngram_hashes.view(np.int64) for ngram_hashes in hashes])


def _sorted_unique(hashes: list[np.ndarray]) -> np.ndarray:
    sorted_hashes = np.concatenate(hashes)
    sorted_hashes.sort()
    return np.append(
        sorted_hashes[:1], sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]]
    )


def _find_ngram_indices(spectrum: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    """Return the indices of the sorted ``ngrams`` that also occur in ``spectrum``."""
    indices = np.searchsorted(ngrams, spectrum)
    indices = indices[indices < len(ngrams)]
    return indices[ngrams[indices] == spectrum[: len(indices)]]


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _predict_language(model: LanguageModel) -> Column:
    return make_text_udf(model.predict, "lang_pred string, score double")("text")


def _balanced_sample(
    examples_df: DataFrame, language_counts: dict[str, int], n_texts: int
) -> DataFrame:
    """Sample distinct texts with an equal quota per language.

    Adds ``place``, each text's approximate rank within its language when ordered by hash.
    """
    language_count = F.create_map(
        *(F.lit(value) for pair in language_counts.items() for value in pair)
    )[F.col("lang")]
    approx_rank = (F.xxhash64("text") / 2.0**64 + 0.5) * language_count
    sample_df = (
        examples_df.withColumn("place", approx_rank)
        .filter(approx_rank <= n_texts / len(language_counts))
        .distinct()
    )
    n_partitions = min(get_parallelism(examples_df.sparkSession), MAX_FIT_TASKS)
    return materialize(sample_df, "sample").coalesce(n_partitions)


def _collect_landmark_spectra(
    sample_df: DataFrame, settings: KernelSettings
) -> list[np.ndarray]:
    def serialize_spectra(texts: list[bytes]) -> pa.Array:
        spectra = compute_ngram_spectra(texts, settings.longest_ngram)
        return pa.array([spectrum.tobytes() for spectrum in spectra], pa.binary())

    landmarks_df = sample_df.orderBy("place", "lang").limit(settings.n_landmarks)
    rows = landmarks_df.select(
        make_text_udf(serialize_spectra, "binary")("text")
    ).collect()
    return [np.frombuffer(row[0], np.int64) for row in rows]


def _accumulate_normal_equations(
    batches: Iterator[pa.RecordBatch],
    landmarks: _Landmarks,
    languages: list[str],
    longest: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial sums [K'K | K'Y], where K is the text-landmark kernel."""
    sums = np.zeros((len(landmarks.sizes), len(landmarks.sizes) + len(languages)))
    for batch in filter(len, batches):
        texts, labels = batch["text"].to_pylist(), np.array(
            batch["lang"].to_pylist(), object
        )
        kernel = np.array(
            [
                landmarks.kernel(spectrum)
                for spectrum in compute_ngram_spectra(texts, longest)
            ]
        )
        targets = labels[:, None] == np.array(languages, object)
        sums += kernel.T @ np.hstack([kernel, targets])
    yield pa.record_batch({"sums": [sums.tobytes()]})


def _solve_kernel_ridge(
    kernel: np.ndarray, gram: np.ndarray, moments: np.ndarray, ridge: float
) -> np.ndarray:
    """Solve ridge regression in the span of the landmarks and return the dual coefficients."""
    eigenvalues, eigenvectors = np.linalg.eigh(kernel)
    is_nonzero = eigenvalues > 1e-9 * eigenvalues[-1]
    basis = eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
    regularized_gram = basis.T @ gram @ basis + ridge * np.eye(is_nonzero.sum())
    return basis @ np.linalg.solve(regularized_gram, basis.T @ moments)

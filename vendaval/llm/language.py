"""Language identification with a string kernel and kernel ridge regression.

The kernel counts the character n-grams, up to a maximum length, that two texts have in common,
normalized so that self-similarity is 1 (Ionescu, Popescu and Cahill, "String kernels for native
language identification", 2016). A one-vs-rest regression is fitted for each language. The Nystrom
approximation uses a small set of landmark texts, which reduces training to one aggregation over the
training rows and one small linear system.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendaval.distributed.ordering import top_n_per_group
from vendaval.llm import arrays, tables

UNDETERMINED = "und"
FITTING_TASKS = 8

# 2^32 divided by the golden ratio.
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramSpectrum:
    """Lowercase character n-gram features of length up to `longest`, hashed to `bits` bits."""

    longest: int = 4
    bits: int = 15

    def presence(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a binary n-gram presence matrix and its row L2 norms for each batch of texts."""
        cell_counts = arrays.byte_lengths(texts) + (1 << self.bits)
        for start, stop in arrays.split_by_weight(cell_counts, arrays.MATRIX_CELLS):
            batch = [
                f" {text or ''} ".lower() for text in texts[start:stop].to_pylist()
            ]
            is_present = np.zeros((len(batch), 1 << self.bits), bool)
            code_points = np.frombuffer("".join(batch).encode("utf-32-le"), np.uint32)
            bounds = list(
                pairwise(arrays.lengths_to_offsets([*map(len, batch)]).tolist())
            )
            hashes = np.ones(len(code_points) + 1, np.uint32)
            for shift in range(self.longest):
                hashes = (hashes[:-1] + code_points[shift:]) * _MULTIPLIER
                features = (hashes >> np.uint32(32 - self.bits)).astype(np.intp)
                for row, (text_start, text_end) in zip(is_present, bounds):
                    row[features[text_start : max(text_start, text_end - shift)]] = True
            matrix = is_present.astype(np.float32)
            yield matrix, np.sqrt(matrix.sum(axis=1, keepdims=True))

    def products(self, texts: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Multiply the texts' normalized presence vectors by `weights` (one row per feature)."""
        blocks = [matrix @ weights / norms for matrix, norms in self.presence(texts)]
        return np.concatenate([np.empty((0, weights.shape[1])), *blocks])

    def unit_columns(self, texts: pa.Array) -> np.ndarray:
        """Return the texts' normalized presence vectors as the columns of a matrix."""
        return np.concatenate(
            [matrix / norms for matrix, norms in self.presence(texts)]
        ).T


@dataclass(frozen=True)
class LanguageModel:
    """Linear language classifier over hashed n-gram features.

    `weights` is the landmark presence matrix times the coefficients, with one column per language.
    Because the kernel is an inner product, multiplying by `weights` is equivalent to evaluating the
    kernel against every landmark and applying the coefficients, but much cheaper.
    """

    languages: tuple[str, ...]
    spectrum: NgramSpectrum
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and its share of the positive regression scores."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        raw_scores = self.spectrum.products(texts, self.weights)
        clipped_scores = np.maximum(raw_scores, 1e-9)
        has_letter = pc.match_substring_regex(texts.fill_null(""), r"\p{L}").to_numpy(
            False
        )
        top_language = np.array(self.languages)[raw_scores.argmax(axis=1)]
        language = np.where(has_letter, top_language, UNDETERMINED)
        return language, has_letter * clipped_scores.max(axis=1) / clipped_scores.sum(
            axis=1
        )


def fit_language_model(
    docs: DataFrame,
    texts_per_language: int = 900,
    landmarks: int = 256,
    reg_param: float = 0.01,
    spectrum: NgramSpectrum = NgramSpectrum(),
    *,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit a classifier on a sample of at most `texts_per_language` labelled rows per language.

    The sample and the landmarks are selected by text hash, with `landmarks` split evenly across
    languages. Rows with a null label or no letters are ignored, and the sample is deduplicated.
    Returns a model with no languages if there are no valid rows. Raises ValueError if there are
    more languages than landmarks.
    """
    columns = (F.col(label_column).cast("string"), F.make_valid_utf8(text_column))
    labelled_df = docs.select(*columns).toDF("label", "text")
    labelled_df = labelled_df.filter(
        F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    counts_df = labelled_df.groupBy("label").agg(F.approx_count_distinct("text"))
    counts = dict(counts_df.limit(landmarks + 1).collect())
    if len(counts) > landmarks:
        raise ValueError(
            f"{landmarks} landmarks are too few for the languages in {label_column}"
        )
    if not counts:
        return LanguageModel((), spectrum, np.empty((0, 0), np.float32))

    languages = tuple(sorted(counts))
    sample_df = _training_sample(labelled_df, counts, texts_per_language)
    landmark_rows = sample_df.filter(
        F.col("place") <= landmarks // len(languages)
    ).toArrow()
    landmark_rows = landmark_rows.sort_by(
        [("label", "ascending"), ("place", "ascending")]
    )
    basis = spectrum.unit_columns(landmark_rows["text"].combine_chunks())
    moments = _kernel_moments(sample_df, spectrum, basis, languages)
    gram, targets = np.split(moments, [basis.shape[1]], axis=1)
    coefficients = np.linalg.lstsq(
        gram + reg_param * basis.T @ basis, targets, rcond=1e-12
    )[0]
    return LanguageModel(languages, spectrum, basis @ coefficients.astype(np.float32))


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred` and a `score` in [0, 1] to every row, predicted from the full text.

    Texts that are null or contain no letters get `und` with score 0, as do all texts if the model
    has no languages. Ties are broken by language name in ascending order.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(model.predict(texts), ["lang_pred", "score"])

    # Mark the UDF nondeterministic so that a filter on its output does not evaluate it twice.
    prediction = predict.asNondeterministic()(F.make_valid_utf8(text_column))
    wrapped_df = tables.wrap_columns(docs, {"guess": prediction})
    return tables.unwrap_columns(
        wrapped_df, {name: F.col("guess")[name] for name in ("lang_pred", "score")}
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Return the input rows, unchanged, whose identified language scores at least `min_score`."""
    predictions_df = identify_languages(
        tables.wrap_columns(docs, {"text": F.col(text_column)}), model
    )
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return tables.unwrap_columns(predictions_df.filter(is_confident), {})


def _training_sample(
    labelled_df: DataFrame, counts: Mapping[str, int], limit: int
) -> DataFrame:
    """Sample up to `limit` distinct texts per label, ranked in the `place` column.

    The approximate per-label `counts` are used to prefilter, so only about twice `limit` texts per
    label are shuffled.
    """
    label_count = F.map_from_arrays(F.lit(list(counts)), F.lit(list(counts.values())))[
        F.col("label")
    ]
    sample_key = tables.draw("text")
    candidates_df = labelled_df.filter(
        sample_key * label_count < 2 * limit + 16
    ).distinct()
    return tables.store(top_n_per_group(candidates_df, ["label"], [sample_key], limit))


def _kernel_moments(
    sample_df: DataFrame,
    spectrum: NgramSpectrum,
    basis: np.ndarray,
    languages: tuple[str, ...],
) -> np.ndarray:
    """Compute [K^T K | K^T Y] for the sample-by-landmark kernel matrix K and one-hot labels Y."""
    broadcast_basis = sample_df.sparkSession.sparkContext.broadcast(
        (np.packbits(basis > 0, 0), basis.max(0))
    )
    shape = (basis.shape[1], basis.shape[1] + len(languages))

    def sum_partition_moments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        packed_bits, scales = broadcast_basis.value
        dense_basis = np.unpackbits(packed_bits, 0) * scales
        moments = np.zeros(shape)
        for batch in batches:
            kernel = spectrum.products(batch["text"], dense_basis)
            labels = batch["label"].to_numpy(zero_copy_only=False)[:, None] == np.array(
                languages
            )
            moments += kernel.T @ np.hstack([kernel, labels])
        yield pa.record_batch({"moments": [moments.tobytes()]})

    partial_sums = (
        sample_df.repartition(FITTING_TASKS)
        .mapInArrow(sum_partition_moments, "moments binary")
        .toArrow()
    )
    return (
        arrays.unpack_binary(partial_sums["moments"], np.float64)
        .reshape(-1, *shape)
        .sum(axis=0)
    )

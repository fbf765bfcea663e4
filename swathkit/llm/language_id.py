"""Language identification using averaged embeddings of hashed subwords and a linear softmax classifier.

The model follows Joulin, Grave, Bojanowski and Mikolov, "Bag of tricks for efficient text classification" (2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swathkit.llm.arrays import (
    LOW_BYTE_MASKS,
    GOLDEN_GAMMA,
    Texts,
    change_mask,
    uint64_windows,
    to_list_array,
    slice_by_bytes,
    mix64,
)
from swathkit.llm.frames import (
    materialize,
    text_or_empty,
    limit_arrow_batch_size,
    with_struct_fields,
)
from swathkit.operators.lookup import Lookup

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

_NGRAM_SIZES = (2, 3, 4, 5)
_BUCKET_BITS = 18
_N_BUCKETS = 1 << _BUCKET_BITS
_EMBEDDING_DIM = 16
# Number of spans per excerpt and bytes per span. Spans are sampled from random offsets in the text.
_STRETCHES, _STRETCH_BYTES = 8, 32
# Training cycles through these example lengths so that the model sees short texts as often as long ones.
_EXAMPLE_LENGTHS = (8, 16, 32, 64, 128, 256)
_BATCH_SIZE = 32
_CHUNK_BYTES = 1 << 15
# Total weight of the subwords of one text. Integer weights make the sums independent of aggregation order.
_TEXT_WEIGHT = 1 << 36
# Maps ASCII digits, punctuation and whitespace to a space.
_BYTE_NORMALIZATION_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)], np.uint8
)


class _SubwordFeatures:
    """Hashed byte n-grams for a batch of texts, normalized to lowercase with a single space around each word."""

    def __init__(self, texts: pa.Array):
        raw = Texts.of(
            pc.binary_join_element_wise("", pc.utf8_lower(texts).cast(pa.string()), " ")
        )
        data = _BYTE_NORMALIZATION_TABLE[raw.data]
        keep_mask = (data != 32) | change_mask(data)
        keep_mask[raw.starts] = True
        positions = np.flatnonzero(keep_mask)
        starts = np.searchsorted(positions, raw.starts)
        self.texts = Texts(
            data[positions], starts, np.append(starts[1:], len(positions)) - 1
        )
        self.lengths = self.texts.ends - starts + 1
        self._chunks = uint64_windows(self.texts.data)

    def buckets(
        self, positions: np.ndarray, text_indices: np.ndarray
    ) -> list[np.ndarray]:
        """Return the hash bucket at each position for each n-gram size. N-grams are truncated at the end of a text."""
        windows = (
            self._chunks[positions]
            & LOW_BYTE_MASKS[
                np.minimum(self.texts.ends[text_indices] + 1 - positions, 8)
            ]
        )
        return [
            ((windows & LOW_BYTE_MASKS[n]) * GOLDEN_GAMMA >> 64 - _BUCKET_BITS).view(
                np.int64
            )
            for n in _NGRAM_SIZES
        ]

    def draw(self, seeds: np.ndarray) -> np.ndarray:
        """Sample one excerpt per text and return its buckets, indexed by (text, position, n). Short texts wrap around."""
        span_starts = (
            mix64(
                seeds.view(np.uint64)[:, None] + np.arange(_STRETCHES, dtype=np.uint64)
            )
            >> 32
        )
        offsets = (
            span_starts.view(np.int64)[:, :, None] + np.arange(_STRETCH_BYTES)
        ).reshape(len(seeds), -1)
        text_indices = np.arange(len(seeds))[:, None]
        return np.stack(
            self.buckets(
                self.texts.starts[text_indices] + offsets % self.lengths[text_indices],
                text_indices,
            ),
            axis=-1,
        )

    def _in_chunks(self) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """Yield the text index and :meth:`buckets` of every byte position, one chunk at a time."""
        for start in range(0, len(self.texts.data), _CHUNK_BYTES):
            positions = np.arange(
                start, min(start + _CHUNK_BYTES, len(self.texts.data))
            )
            text_indices = self.texts.owners(positions)
            yield text_indices, self.buckets(positions, text_indices)

    def add_to(self, profile: np.ndarray) -> None:
        """Add ``_TEXT_WEIGHT`` per text to ``profile`` in place, split evenly across the text's subwords."""
        subword_weights = _TEXT_WEIGHT // (len(_NGRAM_SIZES) * self.lengths)
        for text_indices, buckets_by_size in self._in_chunks():
            for buckets in buckets_by_size:
                np.add.at(profile, buckets, subword_weights[text_indices])

    def total(self, embeddings: np.ndarray) -> np.ndarray:
        """Sum the embeddings of all subwords of each text."""
        sums = np.zeros((len(self.lengths), embeddings.shape[1]))
        for text_indices, buckets_by_size in self._in_chunks():
            position_sums = sum(
                embeddings.take(buckets, axis=0) for buckets in buckets_by_size
            )
            text_starts = np.flatnonzero(change_mask(text_indices))
            sums[text_indices[text_starts]] += np.add.reduceat(
                position_sums.astype(np.float64), text_starts
            )
        return sums


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class Calibration:
    """Length-dependent temperature scaling. Short texts give logits as extreme as long ones, but less reliable."""

    sharpness: float = 1.0
    half_length: float = 0.0

    def probabilities(self, logits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return calibrated probabilities. Lengths are capped at the longest training example length."""
        lengths = np.minimum(lengths, _EXAMPLE_LENGTHS[-1])[:, None]
        return _softmax(
            logits * self.sharpness * lengths / (lengths + self.half_length)
        )

    @classmethod
    def fit(
        cls, logits: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> "Calibration":
        """Grid-search for the calibration that maximizes the likelihood of the held-out labels."""

        def loss(candidate: Calibration) -> float:
            return -np.log(
                candidate.probabilities(logits, lengths)[np.arange(len(labels)), labels]
                + 1e-4
            ).sum()

        grid = product(np.geomspace(0.25, 8, 16).tolist(), (0, 4, 8, 16, 32, 64, 128))
        return min([cls(), *(cls(*params) for params in grid)], key=loss)


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with one embedding per subword bucket. ``weights`` maps their mean to logits over ``languages``."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    calibration: Calibration

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most probable language of each text and its calibrated probability."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        subwords = _SubwordFeatures(texts)
        logits = (
            subwords.total(self.embeddings)
            @ self.weights
            / (len(_NGRAM_SIZES) * subwords.lengths[:, None])
        )
        probabilities = self.calibration.probabilities(logits, subwords.lengths)
        has_letter = pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        predictions = np.array(self.languages)[probabilities.argmax(axis=1)]
        return np.where(has_letter, predictions, UNDETERMINED), np.where(
            has_letter, probabilities.max(axis=1), 0
        )


class _LanguageProfiles:
    """The weight distribution over subword buckets for each language, aggregated from the training texts."""

    def __init__(self, texts_df: DataFrame, languages: np.ndarray):
        def compute_bucket_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for language in batch["lang"].unique():
                    language_texts = batch["text"].filter(
                        pc.equal(batch["lang"], language)
                    )
                    profile = np.zeros(_N_BUCKETS, np.int64)
                    for chunk in slice_by_bytes(language_texts):
                        _SubwordFeatures(language_texts[chunk]).add_to(profile)
                    buckets = np.flatnonzero(profile)
                    flat_indices = (
                        np.searchsorted(languages, language.as_py()) * _N_BUCKETS
                        + buckets
                    )
                    yield pa.record_batch(
                        {"cell": flat_indices, "weight": profile[buckets]}
                    )

        totals = (
            texts_df.mapInArrow(compute_bucket_weights, "cell bigint, weight bigint")
            .groupBy("cell")
            .sum("weight")
            .toArrow()
        )
        self._cells, weights = (
            column.to_numpy() for column in totals.sort_by("cell").columns
        )
        self._ends = np.cumsum(weights)
        language_starts = np.searchsorted(
            self._cells, np.arange(len(languages) + 1) * _N_BUCKETS
        )
        self._bounds = np.append(0, self._ends)[language_starts]

    def draw(
        self, labels: np.ndarray, size: int, rng: np.random.Generator
    ) -> np.ndarray:
        """Draw ``size`` buckets per label by systematic sampling from that language's weight distribution."""
        low = self._bounds[labels, None]
        high = self._bounds[labels + 1, None]
        step = (high - low) // size
        points = low + rng.integers(step) + step * np.arange(size)
        return self._cells[np.searchsorted(self._ends, points, "right")] % _N_BUCKETS


def _descend(
    excerpts: np.ndarray,
    labels: np.ndarray,
    profiles: _LanguageProfiles,
    n_languages: int,
    steps: int,
    seed: int,
) -> list[np.ndarray]:
    """Fit embeddings and softmax weights by stochastic gradient descent.

    Half of each batch is bags of subwords sampled from the full texts; the rest is excerpts that simulate short texts.
    Embeddings are initialized to zero, so unseen subwords, such as those of another script, favour no language.
    """
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((_N_BUCKETS, _EMBEDDING_DIM), np.float32)
    weights = rng.standard_normal((_EMBEDDING_DIM, n_languages), np.float32)
    for step in range(steps):
        learning_rate = 0.5 * (1 - step / steps)
        batch = rng.integers(len(labels), size=_BATCH_SIZE)
        length = _EXAMPLE_LENGTHS[step % len(_EXAMPLE_LENGTHS)]
        offset = length * rng.integers(excerpts.shape[1] // length)
        buckets = excerpts[batch, offset : offset + length].reshape(_BATCH_SIZE, -1)
        buckets[::2] = profiles.draw(labels[batch[::2]], buckets.shape[1], rng)
        hidden = embeddings.take(buckets, axis=0).mean(axis=1)
        error = _softmax(hidden @ weights)
        error[np.arange(_BATCH_SIZE), labels[batch]] -= 1
        updates = np.repeat(
            learning_rate / buckets.shape[1] * error @ weights.T,
            buckets.shape[1],
            axis=0,
        )
        flat_indices = buckets.reshape(-1, 1) * _EMBEDDING_DIM + np.arange(
            _EMBEDDING_DIM
        )
        np.subtract.at(embeddings.ravel(), flat_indices.ravel(), updates.ravel())
        weights -= learning_rate / _BATCH_SIZE * hidden.T @ error
    # The weight matrix has rank at most n_languages, so project the embeddings onto its column space.
    basis, weights = np.linalg.qr(weights)
    # Quantize to multiples of 2**-12 so that sums are exact and predictions do not depend on batching.
    return [np.round(values * 4096) / 4096 for values in (embeddings @ basis, weights)]


def _stratified_sample(labelled_df: DataFrame, max_examples: int) -> DataFrame:
    """Sample at most ``max_examples`` distinct, untruncated texts, roughly balanced across languages."""
    distinct_df = materialize(
        labelled_df.select("lang", "draw").distinct(), "labelled-texts"
    )
    language_counts = Lookup.of(distinct_df.groupBy("lang").count(), ["lang"])
    sort_key = F.shiftrightunsigned("draw", 1).cast("double") * F.col("count")
    sampled_keys_df = (
        language_counts.join_to(distinct_df, "draw")
        .orderBy(sort_key, "lang")
        .limit(max_examples)
        .select("lang", "draw")
    )
    return materialize(
        labelled_df.join(
            F.broadcast(sampled_keys_df), ["lang", "draw"], "left_semi"
        ).distinct(),
        "sampled-texts",
    )


def _featurize_excerpts(texts_df: DataFrame) -> pa.Table:
    """Collect the ``buckets`` of one excerpt per sampled text to the driver, in random order."""

    @F.arrow_udf("buckets array<int>, length bigint")
    def featurize_excerpt(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        parts = []
        for chunk in slice_by_bytes(texts):
            subwords = _SubwordFeatures(texts[chunk])
            excerpts = subwords.draw(seeds[chunk].to_numpy()).astype(np.int32)
            buckets = to_list_array(
                excerpts.ravel(), np.full(len(excerpts), excerpts[0].size)
            )
            parts.append(
                pa.StructArray.from_arrays(
                    [buckets, subwords.lengths], ["buckets", "length"]
                )
            )
        return pa.concat_arrays(parts)

    table = (
        with_struct_fields(texts_df, featurize_excerpt("text", "draw"))
        .drop("text")
        .toArrow()
        .sort_by("lang")
    )
    return table.take(
        np.argsort(mix64(table["draw"].to_numpy().view(np.uint64)), kind="stable")
    )


def train_language_model(
    documents_df: DataFrame,
    *,
    max_examples: int = 5000,
    steps: int = 900,
    seed: int = 0,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Train a language classifier on at most ``max_examples`` labelled texts, holding out a fifth for calibration.

    The sample is deduplicated and balanced across languages. Every subword of a training text contributes, and all
    texts have equal weight regardless of length. Only the totals per language and bucket, plus one excerpt per text,
    are collected to the driver. Rows with a null language or no letters are skipped. If no rows remain, the model has
    no languages.
    """
    limit_arrow_batch_size(documents_df.sparkSession)
    text = F.make_valid_utf8(text_or_empty(text_column))
    labelled_df = documents_df.select(
        F.col(language_column).cast("string").alias("lang"), text.alias("text")
    )
    labelled_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(LETTER_PATTERN)
    )
    texts_df = _stratified_sample(
        labelled_df.withColumn("draw", F.xxhash64(F.lit(seed), "text")), max_examples
    )
    sample = _featurize_excerpts(texts_df)
    if not len(sample):
        return LanguageModel((), np.empty((0, 0)), np.empty((0, 0)), Calibration())

    languages, labels = np.unique(sample["lang"].to_pylist(), return_inverse=True)
    excerpts = (
        sample["buckets"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(sample), -1, len(_NGRAM_SIZES))
    )
    n_holdout = len(sample) // 5
    train_keys_df = texts_df.sparkSession.createDataFrame(
        sample.select(["lang", "draw"]).take(np.arange(n_holdout, len(sample)))
    )
    profiles = _LanguageProfiles(
        texts_df.join(F.broadcast(train_keys_df), ["lang", "draw"], "left_semi"),
        languages,
    )
    embeddings, weights = _descend(
        excerpts[n_holdout:], labels[n_holdout:], profiles, len(languages), steps, seed
    )
    hidden = [
        embeddings[excerpts[:n_holdout, :length]].mean(axis=(1, 2))
        for length in _EXAMPLE_LENGTHS
    ]
    calibration = Calibration.fit(
        np.concatenate(hidden) @ weights,
        np.concatenate(
            [
                np.minimum(sample["length"].to_numpy()[:n_holdout], length)
                for length in _EXAMPLE_LENGTHS
            ]
        ),
        np.tile(labels[:n_holdout], len(_EXAMPLE_LENGTHS)),
    )
    return LanguageModel(tuple(languages.tolist()), embeddings, weights, calibration)


def identify_languages(
    documents_df: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.6,
    text_column: str = "text",
) -> DataFrame:
    """Add each full text's predicted language ``lang_pred``, its calibrated probability ``score``, and ``accepted``.

    A text is rejected if its score is below ``min_score``, which is typical of very short texts, even mixes of
    languages and unseen scripts. Null texts and texts without letters get ``und`` with score 0, as do all texts if the
    model has no languages. Ties are broken by language name. Rows are classified independently, so duplicates get the
    same result and empty input gives empty output. The added columns replace any of the same name.
    """
    limit_arrow_batch_size(documents_df.sparkSession)

    @F.arrow_udf("lang_pred string, score double, accepted boolean")
    def predict(texts: pa.Array) -> pa.Array:
        languages, scores = map(
            np.concatenate,
            zip(*(model.predict(texts[chunk]) for chunk in slice_by_bytes(texts))),
        )
        accepted = (scores >= min_score) & (scores > 0)
        return pa.StructArray.from_arrays(
            [languages, scores, accepted], ["lang_pred", "score", "accepted"]
        )

    return with_struct_fields(
        documents_df,
        predict.asNondeterministic()(F.make_valid_utf8(text_or_empty(text_column))),
    )

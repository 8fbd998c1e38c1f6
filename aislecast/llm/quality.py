"""A quality classifier: an SVM on naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented by binary features: its hashed word and word-shape n-grams. Each feature
is scaled by its log-count ratio between the two classes, and the vector is L2-normalized. A linear
model with hinge loss is then fitted by dual coordinate descent (Hsieh et al., 2008).
"""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length, xxhash64

from aislecast.functions.hashing import GOLDEN_GAMMA, mix64
from aislecast.llm import arrays
from aislecast.llm.counting import Itemizer, count_items
from aislecast.llm.frames import Columns, join_labels, map_texts, select_texts
from aislecast.llm.words import Words

# Byte classes used in word-shape features. Any other byte is treated as a symbol (class 0).
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".!?",
    b",;:",
)
_BYTE_TO_CLASS = np.array(
    [
        sum(n for n, members in enumerate(_BYTE_CLASSES, 1) if byte in members)
        for byte in range(256)
    ],
    np.uint64,
)
_LENGTH_BIN_EDGES = (2, 5, 12, 24)
# Chosen so that a text on the SVM margin (+1 or -1) scores about 0.95 or 0.05.
_LOGIT_PER_MARGIN = 3.0


@dataclass(frozen=True)
class QualitySettings:
    """Hyperparameters. Log-count ratios use all labelled rows, while the SVM is fitted on a seeded
    sample of at most ``sample_rows`` rows and ``sample_bytes`` bytes of text."""

    word_order: int = 2
    shape_order: int = 3
    hash_bits: int = 20
    cost: float = 10.0
    max_epochs: int = 30
    tolerance: float = 0.01
    sample_rows: int = 20_000
    sample_bytes: int = 32 << 20
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A fitted NBSVM with a log-count ratio and weight for each of ``2 ** hash_bits`` features."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    settings: QualitySettings

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        settings: QualitySettings = QualitySettings(),
    ) -> "QualityModel":
        """Train on the documents that have a 0 or 1 label in the ``label_col`` column of ``labels``.

        See ``join_labels`` for null and duplicate labels. Without labels, every text scores 0.5.
        """
        labelled_df = join_labels(docs, labels, label_col)
        pos_log_freqs, neg_log_freqs = (
            _smoothed_log_frequencies(labelled_df.filter(cond), settings)
            for cond in ("label", "!label")
        )
        ratios = (pos_log_freqs - neg_log_freqs).astype(np.float32)

        def featurize(batch: pa.RecordBatch) -> Columns:
            features = arrays.to_lists(*indicators(settings, batch["text"]))
            return batch["draw"], batch["label"], features

        schema = "draw long, label boolean, features array<int>"
        sample = map_texts(_sample(labelled_df, settings), featurize, schema).toArrow()
        order = np.argsort(sample["draw"].to_numpy())
        feature_rows = [row.values.to_numpy() for row in sample["features"]]
        targets = np.where(sample["label"].to_numpy(), 1.0, -1.0)
        weights, bias = fit_hinge(
            [feature_rows[i] for i in order], targets[order], ratios, settings
        )
        return cls(ratios, weights.astype(np.float32), bias, settings)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``margin`` and a ``score`` in [0, 1]; 0.5 or more means high quality.

        Each row is scored independently on its full text, including duplicate rows and rows with
        null ids. All texts without words, including null texts, get the same score.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_batch(batch: pa.RecordBatch) -> Columns:
            margins = broadcast_model.value.margins(batch["text"])
            return (
                batch["doc_id"],
                margins,
                (1 + np.tanh(_LOGIT_PER_MARGIN * margins / 2)) / 2,
            )

        return map_texts(
            select_texts(docs), score_batch, "doc_id long, margin double, score double"
        )

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the value of the decision function for each text."""
        features, offsets = indicators(self.settings, texts)
        features = features.to_numpy()
        scaled = self.ratios[features].astype(np.float64)
        norms = np.sqrt(arrays.list_sums(scaled * scaled, offsets))
        dot_products = arrays.list_sums(scaled * self.weights[features], offsets)
        return dot_products / np.where(norms > 0, norms, 1) + self.bias


def indicators(
    settings: QualitySettings, texts: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Return each text's distinct feature indices and their offsets. N-grams are left-padded."""
    words = Words.of(texts, lower=False)
    hashes = words.hashes()
    first_word_indices = words.bounds[:-1][words.counts > 0]

    def lag(values: np.ndarray, padding: int) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[first_word_indices] = padding
        return shifted

    shapes = np.searchsorted(
        _LENGTH_BIN_EDGES, words.ends - words.starts, "right"
    ).astype(np.uint64)
    shapes = shapes * np.uint64(2) + (hashes == lag(hashes, 0))
    for byte_positions in (
        words.starts,
        (words.starts + words.ends - 1) // 2,
        words.ends - 1,
    ):
        shapes = shapes * np.uint64(8) + _BYTE_TO_CLASS[words.data[byte_positions]]

    columns = []
    for tokens, max_order in (
        (hashes, settings.word_order),
        (shapes, settings.shape_order),
    ):
        prefix_hashes = GOLDEN_GAMMA
        for n in range(max_order):
            ngram_hashes = mix64(tokens + prefix_hashes)
            columns.append(
                (ngram_hashes >> np.uint64(64 - settings.hash_bits)).astype(np.int32)
            )
            prefix_hashes = lag(ngram_hashes, n << 32)
    features, offsets = arrays.sort_unique_per_list(
        np.stack(columns, 1).ravel(), words.bounds * len(columns)
    )
    return pa.array(features), offsets


def fit_hinge(
    feature_rows: list[np.ndarray],
    targets: np.ndarray,
    ratios: np.ndarray,
    settings: QualitySettings,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias to minimize half their squared L2 norm plus ``cost`` times hinge loss.

    Each coordinate descent step solves exactly for one row's dual variable, within ``[0, cost]``.
    """
    weights = np.zeros(len(ratios))
    bias = 0.0
    duals = np.zeros(len(feature_rows))
    norms = [float(np.linalg.norm(ratios[features])) for features in feature_rows]
    rng = np.random.default_rng(settings.seed)
    for _ in range(settings.max_epochs):
        max_step = 0.0
        for i in rng.permutation(len(feature_rows)):
            features = feature_rows[i].astype(np.intp)
            values = ratios[features] / (norms[i] or 1.0)
            gradient = targets[i] * (weights[features] @ values + bias) - 1
            curvature = 1 + (norms[i] > 0)
            step = (
                min(max(duals[i] - gradient / curvature, 0), settings.cost) - duals[i]
            )
            if step:
                duals[i] += step
                weights[features] += step * targets[i] * values
                bias += step * targets[i]
                max_step = max(max_step, abs(step) * curvature)
        if max_step < settings.tolerance:
            break
    return weights, float(bias)


def _smoothed_log_frequencies(
    texts: DataFrame, settings: QualitySettings
) -> np.ndarray:
    """Return the log relative frequency of each feature in ``texts``, with add-one smoothing."""
    feature_counts = count_items(
        texts, Itemizer(partial(indicators, settings), "int")
    ).toArrow()
    counts = np.ones(1 << settings.hash_bits)
    counts[feature_counts["item"].to_numpy()] += feature_counts["count"].to_numpy()
    return np.log(counts / counts.sum())


def _sample(labelled_df: DataFrame, settings: QualitySettings) -> DataFrame:
    """Sample rows in seeded hash order, up to the ``sample_rows`` and ``sample_bytes`` limits."""
    text_bytes = octet_length("text")
    eligible_df = labelled_df.filter(text_bytes <= settings.sample_bytes)
    eligible_df = eligible_df.withColumn("draw", xxhash64("doc_id", lit(settings.seed)))
    first_rows = (
        eligible_df.select("draw", text_bytes)
        .orderBy("draw")
        .take(settings.sample_rows + 1)
    )
    total_bytes = 0
    for n_rows, (sort_key, n_bytes) in enumerate(first_rows, 1):
        total_bytes += n_bytes
        if n_rows > settings.sample_rows or total_bytes > settings.sample_bytes:
            return eligible_df.filter(col("draw") < sort_key)
    return eligible_df

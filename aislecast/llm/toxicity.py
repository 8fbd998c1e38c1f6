"""Toxicity scoring based on the clauses matched by a weighted finite-state grammar.

The grammar defines the structure of an attack; its lexicon is learned from labels. Spark counts the
words of all labelled texts, and words and stems that occur mostly in toxic texts are classified as
insults. A text's evidence is the total weight of its matched clauses. A logistic calibration curve,
fitted to a histogram of the labelled texts, maps evidence and length to a score.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    exp,
    explode,
    lit,
    log,
    log1p,
    make_valid_utf8,
    substring,
    when,
)

from aislecast.functions.hashing import GOLDEN_GAMMA
from aislecast.llm import arrays
from aislecast.llm.clause_grammar import GRAMMAR, ROLE_TOKENS, Role
from aislecast.llm.counting import Itemizer, count_items
from aislecast.llm.frames import (
    Columns,
    join_labels,
    map_texts,
    deduplicate_by_id,
    select_texts,
    exclude_ids,
)
from aislecast.llm.words import Words
from aislecast.storage import materialize

STEM_WILDCARD = "*"
_STEM_LENGTHS = (4, 5, 6, 7)
_MAX_WORD_LENGTH = 40
# Unicode punctuation patterns and their ASCII replacements.
_PUNCTUATION_REPLACEMENTS = {
    "[“”„«»]": '"',
    "[‘’]": "'",
    "[…。！？]": ".",
    "[\u00a0–—¿¡]": " ",
}
_IS_LETTER = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_IS_PUNCTUATION = np.array([chr(byte) in '",:.!?;\n' for byte in range(256)])

# Prior for the logit's intercept and its coefficients on log evidence and log length. Under this
# prior, a single untargeted insult is not toxic, but two insults or one targeted insult are.
_PRIOR_CURVE = (-6.0, 7.0, 0.0)
_PRIOR_STRENGTH = np.array([1.0, 1.0, 25.0])
_HISTOGRAM_STEP = 0.05


@dataclass(frozen=True)
class ToxicitySettings:
    """Thresholds for classifying a word or stem as an insult.

    A term's toxic rate must be at least ``min_lift`` of the way from the base rate to 1, with a
    log-likelihood ratio of at least ``min_surprise``. The model includes every qualifying term.
    Each task holds it in memory, so fitting raises if there are more than ``max_insults`` terms.
    """

    min_lift: float = 0.45
    min_surprise: float = 10.0
    max_insults: int = 100_000


@dataclass(frozen=True)
class ToxicityModel:
    """``insults`` maps learned words and stems (ending in ``STEM_WILDCARD``) to their strengths."""

    insults: Mapping[str, float] = field(default_factory=dict)
    curve: tuple[float, float, float] = _PRIOR_CURVE

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> "ToxicityModel":
        """Fit on all documents that have a 0 or 1 in the ``label_col`` column of ``labels``.

        Null and duplicate labels are handled as in ``join_labels``. Without labels, the model uses
        the grammar's built-in lexicon and weights.
        """
        labelled_df = _sanitize_utf8(join_labels(docs, labels, label_col))
        model = cls(_learn_insults(labelled_df, settings))
        bins = [
            F.round(log1p(name) / _HISTOGRAM_STEP) for name in ("evidence", "n_tokens")
        ]
        hist_df = (
            model._evidence(labelled_df, "label boolean")
            .groupBy(*bins, "label")
            .count()
        )
        return replace(
            model,
            curve=_fit_calibration_curve(
                np.array(sorted(hist_df.collect())).reshape(-1, 4)
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_clauses`` (matched clauses), ``evidence`` and ``score`` (0 to 1).

        Each row is scored independently on its full text, including duplicates and rows with null
        ids. Empty or null texts have zero evidence. Invalid UTF-8 becomes replacement characters.
        """
        intercept, evidence_coef, length_coef = self.curve
        logit = (
            intercept
            + evidence_coef * log1p("evidence")
            + length_coef * log1p("n_tokens")
        )
        evidence_df = self._evidence(_sanitize_utf8(select_texts(docs)), "doc_id long")
        return evidence_df.withColumn("score", 1 / (1 + exp(-logit))).drop("n_tokens")

    def match(self, texts: pa.Array) -> Columns:
        """Return each text's token count, matched clause count and total matched weight."""
        tokens, offsets = _tokenize(texts)
        roles, strengths = (
            values[tokens.indices] for values in self._roles(tokens.dictionary)
        )
        has_abusive_token = arrays.list_sums(strengths, offsets) > 0
        lengths = np.diff(offsets) * has_abusive_token
        token_indices = arrays.concat_ranges(offsets[:-1], lengths)
        ends = np.cumsum(lengths)
        roles = np.insert(roles[token_indices], ends, Role.LINE_END)
        strengths = np.insert(strengths[token_indices], ends, 0)
        outputs, weights = GRAMMAR.run(roles)

        last_abusive_index = np.maximum.accumulate(
            np.arange(len(roles)) * (strengths > 0)
        )
        weights = weights * (outputs == Role.MATCH) * strengths[last_abusive_index]
        clause_offsets = np.append(
            0, np.flatnonzero(np.isin(roles, (Role.STOP, Role.LINE_END))) + 1
        )
        clause_weights = arrays.list_sums(weights, clause_offsets)
        text_offsets = np.searchsorted(
            clause_offsets, arrays.offsets_from_lengths(lengths + 1)
        )
        n_matched = arrays.list_sums(
            (clause_weights > 0).astype(np.int64), text_offsets
        )
        return (
            np.diff(offsets),
            n_matched,
            arrays.list_sums(clause_weights, text_offsets),
        )

    def _evidence(self, texts: DataFrame, passthrough_ddl: str) -> DataFrame:
        model_bc = texts.sparkSession.sparkContext.broadcast(self)
        name = passthrough_ddl.split()[0]
        return map_texts(
            texts.select(name, "text"),
            lambda batch: (batch[name], *model_bc.value.match(batch["text"])),
            f"{passthrough_ddl}, n_tokens long, n_clauses long, evidence double",
        )

    def _roles(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's role and strength. Built-in grammar roles take precedence."""
        strengths = _lookup_token_values(tokens, self.insults)
        for length in _STEM_LENGTHS:
            stems = pc.utf8_slice_codeunits(tokens, 0, length)
            stems = pc.binary_join_element_wise(stems, STEM_WILDCARD, "")
            strengths = np.maximum(strengths, _lookup_token_values(stems, self.insults))
        builtin_roles = {
            token: role for role, lexicon in ROLE_TOKENS.items() for token in lexicon
        }
        roles = _lookup_token_values(tokens, builtin_roles).astype(np.uint8)
        is_learned = (roles == Role.OTHER) & (strengths > 0)
        strengths = np.where(
            is_learned, strengths, np.isin(roles, (Role.INSULT, Role.HARM))
        )
        roles[is_learned] = Role.INSULT
        return roles, strengths


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below ``threshold``, preserving all columns.

    Null and duplicate ids are handled as in ``deduplicate_by_id``.
    """
    docs = deduplicate_by_id(docs)
    return exclude_ids(docs, model.score(docs).filter(col("score") >= threshold))


def _sanitize_utf8(texts: DataFrame) -> DataFrame:
    return texts.withColumn("text", make_valid_utf8("text"))


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into lowercase words (keeping inner apostrophes) and clause punctuation."""
    for pattern, replacement in _PUNCTUATION_REPLACEMENTS.items():
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    data, text_offsets = arrays.from_binary(texts)
    is_letter = _IS_LETTER[data]
    is_letter[1:-1] |= (data[1:-1] == ord("'")) & is_letter[:-2] & is_letter[2:]
    words = Words.of_runs(data, text_offsets, is_letter, _IS_PUNCTUATION[data])
    encoded = words.strings().dictionary_encode()
    normalized = pc.utf8_lower(pc.utf8_trim(encoded.dictionary.cast(pa.string()), "'"))
    return pa.DictionaryArray.from_arrays(encoded.indices, normalized), words.bounds


def _lookup_token_values(tokens: pa.Array, values: Mapping[str, float]) -> np.ndarray:
    indices = pc.index_in(tokens, pa.array(list(values), pa.string())).fill_null(-1)
    return np.array([*values.values(), 0.0])[indices]


def _tokenize_to_strings(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    tokens, offsets = _tokenize(texts)
    return tokens.dictionary_decode(), offsets


def _tokens_in_context(batch: pa.RecordBatch) -> Columns:
    """Return each token with its document id and a hash of the previous and next tokens."""
    tokens, offsets = _tokenize_to_strings(batch["text"])
    data, byte_offsets = arrays.from_binary(tokens)
    hashes = Words(data, byte_offsets[:-1], byte_offsets[1:], offsets).hashes()
    rows = arrays.parent_indices(offsets)
    is_first = arrays.run_start_mask(rows)
    prev_hash = np.roll(hashes, 1) * ~is_first
    next_hash = np.roll(hashes * ~is_first, -1)
    return (
        batch["doc_id"].take(rows),
        tokens,
        (prev_hash * GOLDEN_GAMMA + next_hash).view(np.int64),
    )


def _count_word_occurrences(labelled_df: DataFrame) -> DataFrame:
    """Return each word's ``toxic`` count, total ``count``, and first and last toxic document id.

    Toxic occurrences are deduplicated by context (previous and next token). Otherwise a heavily
    duplicated or repetitive toxic text would cause all its rare words to be learned as insults.
    """
    schema = "doc_id long, item string, context long"
    toxic_df = map_texts(labelled_df.filter("label"), _tokens_in_context, schema)
    toxic_df = toxic_df.groupBy("item", "context").agg(F.min("doc_id").alias("doc_id"))
    clean_df = count_items(
        labelled_df.filter("NOT label"), Itemizer(_tokenize_to_strings, "string")
    )
    all_df = toxic_df.withColumn("count", lit(1)).unionByName(
        clean_df, allowMissingColumns=True
    )
    return all_df.groupBy("item").agg(
        count("doc_id").alias("toxic"),
        F.sum("count").alias("count"),
        F.min("doc_id").alias("first"),
        F.max("doc_id").alias("last"),
    )


def _learn_insults(
    labelled_df: DataFrame, settings: ToxicitySettings
) -> dict[str, float]:
    """Map words and stems that predict toxicity to a strength: the smoothed toxic rate, squared."""
    words_df = materialize(_count_word_occurrences(labelled_df), "labelled-words")
    n_toxic, n_total = words_df.agg(F.sum("toxic"), F.sum("count")).first()
    if not n_toxic or n_toxic == n_total:
        return {}
    length = F.length("item")
    forms = [when(length <= _MAX_WORD_LENGTH, col("item"))] + [
        when(length >= n, concat(substring("item", 1, n), lit(STEM_WILDCARD)))
        for n in _STEM_LENGTHS
    ]
    forms_df = words_df.withColumn("form", explode(array(*forms))).dropna(subset="form")
    counts_df = forms_df.groupBy("form").agg(
        F.sum("toxic").alias("toxic"),
        F.sum("count").alias("count"),
        (F.min("first") < F.max("last")).alias("in_several"),
    )
    rate = col("toxic") / col("count")
    base_rate = n_toxic / n_total
    divergence = rate * log(rate / base_rate)
    divergence += coalesce((1 - rate) * log((1 - rate) / (1 - base_rate)), lit(0))
    eligible = col("in_several") & (
        rate >= base_rate + settings.min_lift * (1 - base_rate)
    )
    insults_df = counts_df.filter(
        eligible & (col("count") * divergence >= settings.min_surprise)
    )
    insults_df = materialize(insults_df, "insults")
    if (n_forms := insults_df.count()) > settings.max_insults:
        raise ValueError(
            f"the labels teach {n_forms} insults, but max_insults is {settings.max_insults}"
        )
    return {
        form: (toxic / (n + 1)) ** 2
        for form, toxic, n, _ in sorted(insults_df.collect())
    }


def _fit_calibration_curve(
    histogram: np.ndarray, n_iter: int = 500
) -> tuple[float, float, float]:
    """Fit a logistic regression to the histogram cells, regularised towards the prior curve.

    Each iteration minimises a quadratic upper bound of the loss, so it cannot overshoot.
    """
    inputs = np.column_stack(
        [np.ones(len(histogram)), histogram[:, :2] * _HISTOGRAM_STEP]
    )
    labels, counts = histogram[:, 2], histogram[:, 3]
    coefs = np.array(_PRIOR_CURVE)
    rhs = _PRIOR_STRENGTH * coefs + inputs.T @ (counts * (labels - 0.5))
    for _ in range(n_iter):
        logits = np.maximum(np.abs(inputs @ coefs), 1e-9)
        curvature = counts * np.tanh(logits / 2) / (2 * logits)
        coefs = np.linalg.solve(
            np.diag(_PRIOR_STRENGTH) + (inputs.T * curvature) @ inputs, rhs
        )
    return tuple(coefs.tolist())

"""Toxicity scoring with a convolutional classifier and per-language thresholds.

The classifier is trained on a bounded sample of labelled documents, then scores the whole corpus in
one pass without a shuffle. Label coverage varies by language, so raw logits are not comparable
across languages. Each text's language is detected and its threshold subtracted from the logit,
making 0.5 the decision boundary for every language. Thresholds are calibrated on all labelled
documents held out from training, with no size limit.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanwood.llm.arrays import contiguous
from spanwood.llm.convolution import ConvolutionalNet, EncodedTexts, fit_net, sigmoid
from spanwood.llm.language import UNDETERMINED, LanguageModel, train_language_model
from spanwood.llm.words import chunk_texts
from spanwood.plans.joins import lookup_join
from spanwood.plans.limits import broadcast_rows
from spanwood.plans.scratch import SizedTable, materialize, scratch_scope

log = logging.getLogger(__name__)

# One of these folds is held out from training so that some texts remain for calibration.
CALIBRATION_FOLDS = 5
# Logits are binned, which limits the histogram to about 4,000 rows per language.
BINS_PER_LOGIT = 16
MAX_LOGIT = 64
# L2 penalty shrinking each language's threshold towards the global one, and that towards zero.
SHRINKAGE = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier with a language detector and per-language logit thresholds."""

    net: ConvolutionalNet
    languages: LanguageModel
    thresholds: dict[str, float]

    def score(self, text: Column | str) -> Column:
        """Return a toxicity score from 0 to 1, where 0.5 or higher is toxic.

        Only the text is used, in full, so equal texts get equal scores. Null is scored as empty.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            logits, langs = _predict_logits_and_languages(
                self.net, self.languages, texts
            )
            return pa.array(sigmoid(logits - [self.thresholds[lang] for lang in langs]))

        return F.arrow_udf(score_batch, "double")(text)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_per_label: int = 4000,
    max_bytes: int = 48 << 20,
    epochs: int = 4,
    seed: int = 0,
) -> ToxicityModel:
    """Train on documents ``(doc_id, text, lang)`` whose id has ``toxic`` 0 or 1 in ``labels``.

    Training data is sampled by hash, up to ``max_per_label`` ids per label and ``max_bytes`` of
    untruncated text. Each id contributes one training example per label, but duplicate rows all
    count towards threshold calibration. Null ids, other label values and extra columns are
    ignored. With no training examples, the model classifies every text as non-toxic.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    doc_id = F.col("doc_id").cast(docs.schema["doc_id"].dataType)
    valid_labels = valid_labels.select(doc_id, F.col("toxic").cast("int")).distinct()
    with scratch_scope():
        label_table = materialize(valid_labels, n_toxic="count_if(toxic = 1)")
        sample = _draw_sample(docs, label_table.df, max_per_label, max_bytes, seed)
        language_model = train_language_model(sample)
        train_docs = sample.filter(
            F.pmod(F.xxhash64("text", F.lit(seed)), CALIBRATION_FOLDS) != 0
        )
        texts, toxic = _encode_sample(train_docs)
        net = fit_net(texts, toxic, epochs, seed)
        if not len(toxic):
            langs = UNDETERMINED, *language_model.languages
            return ToxicityModel(net, language_model, dict.fromkeys(langs, 0.0))
        histogram = _count_logits(
            net, language_model, _exclude_training_docs(docs, train_docs), label_table
        )

    toxic_rate = label_table.totals["n_toxic"] / max(label_table.rows, 1)
    return ToxicityModel(
        net, language_model, _calibrate(histogram, language_model, toxic_rate)
    )


def _draw_sample(
    docs: DataFrame, labels: DataFrame, max_per_label: int, max_bytes: int, seed: int
) -> DataFrame:
    hashed_labels = labels.withColumn(
        "draw", F.xxhash64("doc_id", "toxic", F.lit(seed))
    )
    per_label = (
        hashed_labels.filter(F.col("toxic") == label).orderBy("draw")
        for label in (0, 1)
    )
    non_toxic, toxic = (df.limit(max_per_label) for df in per_label)
    joined = docs.select("doc_id", "text", "lang").join(
        F.broadcast(non_toxic.union(toxic)), "doc_id"
    )
    examples = joined.groupBy("draw", "toxic").agg(
        F.max(F.struct("text", "lang")).alias("row")
    )
    sample = materialize(examples.select("draw", "toxic", "row.*")).df

    sizes = sample.selectExpr(
        "draw", "coalesce(octet_length(text), 0) AS size"
    ).toArrow()
    sizes = sizes.sort_by("draw")
    over_budget = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > max_bytes
    ]
    return (
        sample.filter(F.col("draw") < int(over_budget[0]))
        if len(over_budget)
        else sample
    )


def _encode_sample(sample: DataFrame) -> tuple[EncodedTexts, np.ndarray]:
    table = sample.select("draw", "text", "toxic").toArrow().sort_by("draw")
    texts = contiguous(table["text"])
    encoded_chunks = [EncodedTexts.of(texts[chunk]) for chunk in chunk_texts(texts)]
    return EncodedTexts.joined(encoded_chunks), table["toxic"].to_numpy()


def _exclude_training_docs(docs: DataFrame, train_docs: DataFrame) -> DataFrame:
    """Drop ``train_docs`` and their exact duplicates to prevent data leakage into calibration."""
    digest = F.xxhash64("text").alias("digest")
    train_digests = F.broadcast(train_docs.select(digest))
    return docs.select("doc_id", "text", digest).join(
        train_digests, "digest", "left_anti"
    )


def _count_logits(
    net: ConvolutionalNet,
    language_model: LanguageModel,
    docs: DataFrame,
    labels: SizedTable,
) -> pa.Table:
    """Count labelled documents by predicted ``lang``, rounded ``logit`` and label.

    Text is never shuffled. If the label table is too large to broadcast, all texts are scored and
    only their predictions are joined to the labels.
    """

    def bin_batch(texts: pa.Array) -> pa.Array:
        logits, langs = _predict_logits_and_languages(net, language_model, texts)
        rounded = (
            np.round(logits.clip(-MAX_LOGIT, MAX_LOGIT) * BINS_PER_LOGIT)
            / BINS_PER_LOGIT
        )
        fields = [pa.array(langs, pa.string()), rounded]
        return pa.StructArray.from_arrays(fields, ["lang", "logit"])

    if labels.rows <= broadcast_rows(docs.sparkSession):
        docs = docs.join(F.broadcast(labels.df), "doc_id", "left_semi")
    bin_col = F.arrow_udf(bin_batch, "struct<lang: string, logit: double>")(
        "text"
    ).alias("cell")
    binned = docs.select("doc_id", bin_col).select("doc_id", "cell.*")
    labelled = lookup_join(binned, labels.df, "doc_id", labels.rows, costly_rows=True)
    return labelled.groupBy("lang", "logit", "toxic").count().toArrow()


def _calibrate(
    histogram: pa.Table, language_model: LanguageModel, toxic_rate: float
) -> dict[str, float]:
    ordered = histogram.sort_by(
        [(name, "ascending") for name in histogram.column_names]
    )
    langs, logits, toxic, counts = (column.to_numpy() for column in ordered.columns)
    weights = _prior_correction_weights(toxic, counts, toxic_rate)
    global_threshold = _fit_threshold(logits, toxic, weights, prior=0.0)
    thresholds = {
        lang: _fit_threshold(
            logits, toxic, weights * (langs == lang), prior=global_threshold
        )
        for lang in (UNDETERMINED, *language_model.languages)
    }
    log.info("calibrated on %d texts: logit thresholds %s", counts.sum(), thresholds)
    return thresholds


def _predict_logits_and_languages(
    net: ConvolutionalNet, language_model: LanguageModel, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    logits = np.empty(len(texts))
    langs = np.empty(len(texts), object)
    for chunk in chunk_texts(texts):
        logits[chunk] = net.logits(EncodedTexts.of(texts[chunk]))
        langs[chunk] = language_model.mixtures(texts[chunk]).field("lang").tolist()
    return logits, langs


def _prior_correction_weights(
    toxic: np.ndarray, counts: np.ndarray, toxic_rate: float
) -> np.ndarray:
    """Reweight the counts to match the class distribution of the full label set."""
    observed_rate = np.bincount(toxic, counts, minlength=2)[toxic] / max(
        counts.sum(), 1
    )
    return counts * np.where(toxic, toxic_rate, 1 - toxic_rate) / observed_rate


def _fit_threshold(
    logits: np.ndarray, toxic: np.ndarray, weights: np.ndarray, prior: float
) -> float:
    """Use bisection to find the logit threshold that minimises the regularised log loss."""
    low, high = prior - 20, prior + 20
    while high - low > 1e-6:
        middle = (low + high) / 2
        too_low = weights @ (sigmoid(logits - middle) - toxic) > SHRINKAGE * (
            middle - prior
        )
        low, high = (middle, high) if too_low else (low, middle)
    return low

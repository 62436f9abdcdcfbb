"""Toxicity scoring based on the log-likelihood ratio between a toxic and a non-toxic language model."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    least,
    length,
    lit,
    tanh,
    xxhash64,
)

from riskward.llm.kneser_ney import LanguageModelPair, Smoothing
from riskward.llm.texts import as_bytes, limit_arrow_batch_size, map_texts
from riskward.operators.ranking import add_running_totals
from riskward.runtime.parallel import cores, ensure_parallelism
from riskward.runtime.scratch import materialize_to_parquet

# Added to each document's size when sampling training data, so the byte budget also caps the document count.
DOCUMENT_OVERHEAD_BYTES = 128

# For calibration, margins are divided by this unit (nats per word) and clipped to +/- the maximum.
_MARGIN_UNIT = 0.01
_MAX_SCALED_MARGIN = 50


@dataclass(frozen=True)
class ToxicityModel:
    """A pair of language models and the logistic calibration that maps their margin to a probability."""

    pair: Broadcast
    intercept: float
    slope: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_class_bytes: int = 32 << 20,
        smoothing: Smoothing = Smoothing(),
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "toxic",
    ) -> ToxicityModel:
        """Fit the model on the documents labelled 0 or 1 in ``labels``.

        Whole texts are sampled by hash until each class reaches ``max_class_bytes``. This limits the size of the
        broadcast model; calibration corrects for the sampling. Texts are deduplicated, null labels and ids are
        dropped, and a text with both labels is treated as toxic. If either class is missing, all scores are close
        to the smoothed class prior.
        """
        texts = docs.select(col(id_col).alias("id"), as_bytes(text_col).alias("text"))
        labels = labels.select(
            col(id_col).alias("id"), col(label_col).cast("int").alias("label")
        )
        limit_arrow_batch_size(docs.sparkSession)
        examples = _sample_by_class(
            texts, labels.filter("label IN (0, 1)"), max_class_bytes
        )
        pair = docs.sparkSession.sparkContext.broadcast(
            LanguageModelPair.fit(examples, smoothing)
        )
        scored = cls(pair, 0.0, 0.0).score(examples)
        margin_counts = scored.groupBy(
            "label",
            "weight",
            F.round(_scale_and_clip_margin(col("margin")), 2).alias("margin"),
        ).count()
        return cls(pair, *_calibrate(margin_counts.toArrow()))

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Score the full text of each document without a shuffle.

        Adds the per-word ``ordinary_log_likelihood`` and ``toxic_log_likelihood``, their difference as ``margin``, the
        probability ``score``, and ``predicted`` (1 if ``score >= 0.5``). Texts that are null or contain no words have
        a margin of zero.
        """
        pair = self.pair
        likelihood_cols = ("ordinary_log_likelihood", "toxic_log_likelihood")
        docs = ensure_parallelism(docs)
        fields = ", ".join(f"{name} double" for name in likelihood_cols)
        scored = map_texts(
            docs,
            text_col,
            lambda texts: zip(likelihood_cols, pair.value.log_likelihoods(texts).T),
            fields,
        )
        margin = col(likelihood_cols[1]) - col(likelihood_cols[0])
        score = (
            1 + tanh((self.intercept + self.slope * _scale_and_clip_margin(margin)) / 2)
        ) / 2
        return scored.withColumns(
            {"margin": margin, "score": score, "predicted": (score >= 0.5).cast("int")}
        )


def _scale_and_clip_margin(margin):
    return greatest(
        lit(-_MAX_SCALED_MARGIN), least(lit(_MAX_SCALED_MARGIN), margin / _MARGIN_UNIT)
    )


def _sample_by_class(
    texts: DataFrame, labels: DataFrame, max_class_bytes: int
) -> DataFrame:
    """Sample ``text``, ``label`` and ``weight`` rows by size and hash, so only the sampled texts are shuffled."""
    sizes = texts.select(
        "id",
        xxhash64("text").alias("hash"),
        (length("text") + DOCUMENT_OVERHEAD_BYTES).alias("bytes"),
    )
    agg_exprs = F.min("id").alias("id"), F.max("label").alias("label")
    deduplicated = materialize_to_parquet(
        sizes.join(labels, "id").groupBy("hash", "bytes").agg(*agg_exprs)
    )
    class_totals = deduplicated.groupBy("label").agg(
        F.sum("bytes").alias("class_bytes"), count("*").alias("class_texts")
    )
    # Downsample to twice the byte budget first, so the exact cutoff has few rows to sort.
    candidates = deduplicated.join(broadcast(class_totals), "label")
    candidates = candidates.filter(
        (col("hash") / 2.0**64 + 0.5) * col("class_bytes") <= 2 * max_class_bytes
    )
    sampled = add_running_totals(candidates, ["label"], ["hash", "bytes"], ["bytes"])
    sampled = materialize_to_parquet(
        sampled.filter(col("bytes_through") - col("bytes") < max_class_bytes)
    )
    weights = sampled.groupBy("label").agg(
        (F.max("class_texts") / count("*")).alias("weight")
    )
    sampled = sampled.join(broadcast(weights), "label").select(
        "id", "hash", "label", "weight"
    )
    examples = texts.join(broadcast(sampled), "id").filter(
        xxhash64("text") == col("hash")
    )
    return materialize_to_parquet(
        examples.repartition(cores(texts.sparkSession), "hash")
        .distinct()
        .drop("id", "hash")
    )


def _calibrate(margin_counts: pa.Table) -> tuple[float, float]:
    """Fit a logistic regression using damped Newton steps, with a unit L2 penalty on the slope.

    Pseudo-counts at margin zero (1.5 non-toxic, 0.5 toxic) keep the fit well defined when a class is missing.
    """
    margin_counts = margin_counts.sort_by(
        [("label", "ascending"), ("margin", "ascending")]
    )
    label = np.append(margin_counts["label"], 0.25)
    margin = np.append(margin_counts["margin"], 0)
    weight = np.append(
        margin_counts["weight"].to_numpy() * margin_counts["count"].to_numpy(), 2
    )
    design = np.column_stack([np.ones_like(margin), margin])
    penalty = np.diag([1e-9, 1])
    coefs = np.zeros(2)
    for _ in range(100):
        prob = (1 + np.tanh(design @ coefs / 2)) / 2
        hessian = design.T * (weight * prob * (1 - prob)) @ design + penalty
        coefs -= 0.5 * np.linalg.solve(
            hessian, design.T @ (weight * (prob - label)) + penalty @ coefs
        )
    return float(coefs[0]), float(coefs[1])

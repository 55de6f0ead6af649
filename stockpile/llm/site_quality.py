"""Quality classifier: a document's own evidence combined with what its site is like.

A logistic regression on text statistics, fitted to labelled documents, says
how likely each document is good. The rates of good documents per host, and per
path inside a host, are estimated by empirical Bayes: a host's rate is drawn
towards the corpus's, and a path's towards its host's, the more strongly the
fewer documents there are and the less such rates differ between sites. A
document's posterior starts from the rate of its path and adds the evidence of
its text.

Here a document's host is its source, and its language is the path.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpile.llm.quality_rules import STATISTICS, measure_text, transformed
from stockpile.llm.texts import per_text, read_documents, small_side, written

#: Labelled documents that the regression is fitted to, at most; a few thousand settle its weights.
MAX_LABELLED = 20_000
PENALTY = 1.0
FEATURES = (*STATISTICS, "length")
#: Rates stay this far from 0 and 1, and no text says more than these odds.
LEAST_RATE = 0.001
MOST_EVIDENCE = 12.0


def fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a ridge penalty, the constant last, by Newton steps.

    The penalty acts on statistics of equal spread, so their units don't matter.
    """
    spread = np.append(np.maximum(x.std(axis=0), 1e-6), 1.0)
    x = np.column_stack([x, np.ones(len(x))]) / spread
    ridge = PENALTY * np.diag([*[1.0] * (x.shape[1] - 1), 1e-6])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (y - p) - ridge @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights / spread


def _logit(rate: Column) -> Column:
    held = F.least(F.greatest(rate, F.lit(LEAST_RATE)), F.lit(1 - LEAST_RATE))
    return F.log(held / (1 - held))


def _strength(groups: DataFrame, rate: str, parent: str) -> float:
    """How many documents the parent's rate counts for, from how much the groups' rates differ.

    Their squared differences, less what chance alone explains, estimate the variance between groups.
    """
    chance = F.col(parent) * (1 - F.col(parent))
    spread = F.sum(F.col("n") * (F.col(rate) - F.col(parent)) ** 2 - chance) / F.sum("n")
    between, within = groups.agg(spread, F.sum(F.col("n") * chance) / F.sum("n")).first()
    if not within:
        return 1.0
    return float(np.clip(within / max(between, 1e-9) - 1, 1.0, 1e6))


def site_rates(rows: DataFrame) -> DataFrame:
    """The shrunken rate of good documents of each ``host`` and ``path``, from documents' chances ``p``."""
    paths = written(rows.groupBy("host", "path").agg(F.count("*").alias("n"), F.avg("p").alias("mean")), "path-rates")
    overall = paths.agg(F.sum(F.col("n") * F.col("mean")) / F.sum("n")).first()[0] or 0.5
    hosts = paths.groupBy("host").agg(
        F.sum("n").alias("n"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("mean")
    )
    hosts = written(hosts.withColumn("overall", F.lit(float(overall))), "host-rates")

    def shrunken(groups: DataFrame, parent: str) -> Column:
        strength = _strength(groups, "mean", parent)
        return (F.col("n") * F.col("mean") + strength * F.col(parent)) / (F.col("n") + strength)

    hosts = hosts.select("host", shrunken(hosts, "overall").alias("host_rate"))
    paths = written(paths.join(hosts, "host"), "path-and-host-rates")
    return paths.select("host", "path", "host_rate", shrunken(paths, "host_rate").alias("path_rate"))


def classify(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """One row per document: ``doc_id``, the rates of its site, ``posterior`` and ``kept``.

    Documents need ``doc_id``, ``text``, ``source`` and ``lang``; ``labels``
    has ``doc_id`` and ``quality``, 1 for good. NULL sources and languages form
    sites of their own. NULL and empty texts are judged by their statistics,
    which are all 0. Without labels of both kinds texts give no evidence.
    Repeated rows are judged each; an empty table gives an empty result.
    """
    counts = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
    measured = per_text(
        docs, measure_text, f"{counts}, n_lines bigint, capital_share double", keep=("doc_id", "source", "lang")
    )
    rows = measured.select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("host"),
        F.coalesce("lang", F.lit("")).alias("path"),
        *[c.alias(name) for name, c in transformed().items()],
        (F.log1p("n_words") / 10).alias("length"),
    )
    rows = written(rows, "document-features")
    known = labels.select("doc_id", "quality").where("quality IS NOT NULL").dropDuplicates(["doc_id"])
    sample = rows.join(known, "doc_id").orderBy(F.xxhash64("doc_id")).limit(max_labelled)
    sample = sample.select(*FEATURES, "quality").toPandas()
    good = sample["quality"].to_numpy(float)
    weights = np.zeros(len(FEATURES) + 1)
    if 0 < good.sum() < len(good):
        weights = fit_logistic(sample[list(FEATURES)].to_numpy(float), good)
        prior = float(np.log(good.mean() / (1 - good.mean())))
    else:
        prior = 0.0
    score = sum((F.col(name) * float(w) for name, w in zip(FEATURES, weights, strict=False)), F.lit(float(weights[-1])))
    rows = rows.withColumn("score", F.least(F.greatest(score, F.lit(-MOST_EVIDENCE)), F.lit(MOST_EVIDENCE)))
    rows = rows.withColumn("p", 1 / (1 + F.exp(-F.col("score"))))
    rates = small_side(written(site_rates(rows), "site-rates"))
    posterior = 1 / (1 + F.exp(-(F.col("score") - prior + _logit(F.col("path_rate")))))
    return (
        rows.join(rates, ["host", "path"])
        .withColumn("posterior", posterior)
        .select("doc_id", "p", "host_rate", "path_rate", "posterior", (F.col("posterior") >= 0.5).alias("kept"))
    )


def classified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the quality classifier on every document of a folder's corpus."""
    return classify(read_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))

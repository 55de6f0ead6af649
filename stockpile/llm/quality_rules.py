"""Quality rules: documents whose statistics lie far from those of their language and source.

Fixed rules reject texts that are too short or mostly repeat themselves.
The others are judged by a robust outlier test: the minimum covariance
determinant estimate finds the centre and spread of the most concentrated three
quarters of a group's documents, and a document is rejected if its Mahalanobis
distance from there is too large.

The estimate begins from three starts, each taken from all documents of the
group. Concentration steps follow: keep the nearest three quarters, take their
mean and covariance, measure again. After two steps, the start with the smallest
determinant goes on until that stops shrinking. Each step is a grouped
aggregation over all documents, so a source that holds most of the corpus is no
special case.

Estimates are made for each language and for each of its sources. A document is
measured from a mixture of both, in which the source weighs more the more
documents it has.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpile.llm.texts import per_text, read_documents, small_side, written

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Transformed statistics and the spread that a clean corpus shows in each at least.
#: It is added to the estimated spread, so that a statistic that is 0 in most
#: documents doesn't reject the first one in which it isn't. Clean pages differ
#: by about half as much, and none by five times as much.
STATISTICS = {"word_length": 0.1, "symbols": 0.04, "copied_lines": 0.14, "repeats": 0.13, "capitals": 0.06}

#: Share of each group's documents that the estimate rests on.
CORE_SHARE = 0.75
#: Makes the core's covariance fit all of a normal sample with five statistics.
CONSISTENCY = 1.41
#: Steps for each start, before the best one goes on alone, and steps in all; few groups need ten.
FIRST_STEPS, MOST_STEPS = 2, 20
#: A determinant that shrinks by less than this share has stopped.
SETTLED = 0.001
#: Squared distance beyond which a document is an outlier: chi-square with five
#: degrees of freedom exceeds it once in about a million.
MAX_DISTANCE = 36.0
#: Documents at which a source weighs as much as its whole language.
EQUAL_WEIGHT = 200


def measure_text(text: str) -> tuple:
    """Word, symbol, line and repetition counts of a text, and its share of capital letters."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts = Counter(windows)
        covered = np.zeros(len(words), bool)
        twice = np.flatnonzero([counts[w] > 1 for w in windows])
        for shift in range(3):
            covered[twice + shift] = True
        repeated = int(covered.sum())
    codes = np.frombuffer(raw, np.uint8)
    capitals = int(((codes >= 65) & (codes <= 90)).sum())
    small = int(((codes >= 97) & (codes <= 122)).sum())
    return (
        len(words),
        len(text) - sum(map(text.count, " \t\n\r\x0b\x0c")),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
        capitals / max(1, capitals + small),
    )


def transformed() -> dict[str, Column]:
    """Statistics whose spread doesn't grow with their size: a logarithm and square roots of shares."""
    share = lambda part, whole: F.sqrt(F.col(part) / F.greatest(F.col(whole), F.lit(1)))
    return {
        "word_length": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / F.greatest(F.col("n_words"), F.lit(1))),
        "symbols": share("n_symbols", "word_chars"),
        "copied_lines": share("n_dup_lines", "n_lines"),
        "repeats": share("n_repeat_words", "n_words"),
        "capitals": F.sqrt("capital_share"),
    }


#: A document's groups: its source within its language, and its whole language.
CELLS = ("own", "pooled")


def _distance() -> Column:
    """Squared Mahalanobis distance from the group's ``centre``, by its inverse covariance ``inverse``."""
    names = list(STATISTICS)
    off = [F.col(name) - F.col("centre")[i] for i, name in enumerate(names)]
    terms = [F.col("inverse")[i * len(names) + j] * off[i] * off[j] for i in range(len(off)) for j in range(len(off))]
    return sum(terms[1:], terms[0])


def _spreads(covariance: pd.Series) -> np.ndarray:
    """Covariance matrices with the least spreads added."""
    n = len(STATISTICS)
    found = np.nan_to_num(np.stack(covariance.to_numpy()).astype(float)).reshape(-1, n, n)
    return found + np.diag(np.square(list(STATISTICS.values())))


def _with_inverse(groups: DataFrame, label: str) -> DataFrame:
    """Written group rows with the inverse and the determinant's logarithm of their ``covariance``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            spreads = _spreads(rows["covariance"])
            rows["inverse"] = list(np.linalg.inv(spreads).reshape(len(rows), -1))
            rows["size"] = np.linalg.slogdet(spreads)[1]
            yield rows

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in groups.schema)
    return small_side(written(groups.mapInPandas(run, f"{fields}, inverse array<double>, size double"), label))


def _covariance(names: list[str], scale: float = 1.0) -> Column:
    return F.array(*[F.coalesce(F.covar_pop(a, b), F.lit(0.0)) * scale for a in names for b in names])


def _starts(rows: DataFrame) -> DataFrame:
    """Three starts for each ``cell``: medians with quartile widths, means with covariances, and signs' covariances."""
    names = list(STATISTICS)
    middle = rows.groupBy("cell").agg(*[F.percentile_approx(n, [0.25, 0.5, 0.75], 1000).alias(f"q_{n}") for n in names])
    middle = small_side(written(middle, "quartiles"))
    width = {n: (F.col(f"q_{n}")[2] - F.col(f"q_{n}")[0]) / 1.349 for n in names}
    medians = F.array(*[F.col(f"q_{n}")[1] for n in names])
    plain = F.array(*[width[a] * width[b] if a == b else F.lit(0.0) for a in names for b in names])
    signs = rows.join(middle, "cell").select("cell", *[F.signum(F.col(n) - F.col(f"q_{n}")[1]).alias(n) for n in names])
    signs = signs.groupBy("cell").agg(_covariance(names).alias("signs")).join(middle, "cell")
    places = [(i, a, b) for i, (a, b) in enumerate((a, b) for a in names for b in names)]
    joint = F.array(*[F.col("signs")[i] * width[a] * width[b] for i, a, b in places])
    return (
        middle.select("cell", F.lit(0).alias("start"), medians.alias("centre"), plain.alias("covariance"))
        .unionByName(signs.select("cell", F.lit(1).alias("start"), medians.alias("centre"), joint.alias("covariance")))
        .unionByName(
            rows.groupBy("cell").agg(
                F.lit(2).alias("start"), F.array(*map(F.avg, names)).alias("centre"), _covariance(names).alias("covariance")
            )
        )
    )


def _concentrated(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """The next estimate of each cell and start, from the documents nearest to the last one."""
    names, keys = list(STATISTICS), ["cell", "start"]
    near = rows.join(estimates, "cell").select(*keys, *names, _distance().alias("distance"))
    cuts = near.groupBy(*keys).agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("cut"))
    core = near.join(small_side(written(cuts, "core-cuts")), keys).where("distance <= cut").groupBy(*keys)
    core = core.agg(F.array(*map(F.avg, names)).alias("centre"), _covariance(names, CONSISTENCY).alias("covariance"))
    return _with_inverse(core, "group-estimates")


def group_estimates(rows: DataFrame) -> DataFrame:
    """Centre and covariance of the core of each ``cell`` of measured documents."""
    estimates = _with_inverse(_starts(rows), "first-estimates")
    for _ in range(FIRST_STEPS):
        estimates = _concentrated(rows, estimates)
    best = F.min_by(F.struct("start", "centre", "covariance", "inverse", "size"), F.struct("size", "start"))
    estimates = small_side(written(estimates.groupBy("cell").agg(best.alias("best")).select("cell", "best.*"), "best-starts"))
    for _ in range(MOST_STEPS - FIRST_STEPS):
        after = _concentrated(rows, estimates)
        shrunk = after.alias("a").join(estimates.alias("b"), "cell").where(F.col("a.size") < F.col("b.size") - SETTLED)
        estimates = after
        if shrunk.isEmpty():
            break
    return estimates.select("cell", "centre", "covariance")


def mixed_estimates(rows: DataFrame) -> DataFrame:
    """Centre and inverse covariance by which the documents of each ``own`` group are judged.

    A source of n documents weighs n / (n + ``EQUAL_WEIGHT``), and its whole
    language the rest.
    """
    names = list(STATISTICS)
    both = rows.select(F.explode(F.array(*CELLS)).alias("cell"), *names)
    found = group_estimates(both)
    sizes = written(rows.groupBy(*CELLS).agg(F.count("*").alias("n")), "group-sizes")
    part = lambda name: found.select(*[F.col(c).alias(name if c == "cell" else f"{name}_{c}") for c in found.columns])
    weight = F.col("n") / (F.col("n") + EQUAL_WEIGHT)
    blend = lambda name: F.zip_with(f"own_{name}", f"pooled_{name}", lambda a, b: weight * a + (1 - weight) * b).alias(name)
    mixed = sizes.join(part("own"), "own").join(part("pooled"), "pooled").select("own", blend("centre"), blend("covariance"))
    return _with_inverse(mixed, "mixed-estimates").select("own", "centre", "inverse")


def _measured(docs: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Statistics of every text, the verdict of the fixed rules, and the groups that the text may be judged in."""
    counts = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
    rows = per_text(docs, measure_text, f"{counts}, n_lines bigint, capital_share double", keep=(*keep, "lang", "source"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return rows.withColumns(
        {
            **transformed(),
            "base_failed": failed,
            "own": F.to_json(F.struct("lang", "source")),
            "pooled": F.to_json(F.struct("lang")),
        }
    ).drop("lang", "source")


def _judged(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    distance = F.when(~F.col("base_failed"), _distance())
    kept = ~F.col("base_failed") & (F.col("distance") <= MAX_DISTANCE)
    return rows.join(estimates, "own", "left").withColumn("distance", distance).withColumn("kept", kept)


def judge_documents(docs: DataFrame) -> DataFrame:
    """One row per document with its statistics, ``base_failed``, ``distance`` and ``kept``.

    Documents need ``doc_id``, ``text``, ``lang`` and ``source``; NULL
    languages and sources form groups of their own. NULL, empty and blank
    texts have no words and fail the fixed rules, for which ``distance`` is
    NULL. Repeated rows are judged each; an empty table gives an empty result.
    """
    rows = written(_measured(docs, ("doc_id",)), "document-statistics")
    return _judged(rows, mixed_estimates(rows.where("NOT base_failed"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "distance", *STATISTICS,
    )


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that :func:`judge_documents` keeps, with all their columns.

    Texts are measured twice, first for the groups' estimates and then to judge
    each row where it stands. That costs less than a join with a list of the
    kept ones, which has to shuffle all texts once the list is long.
    """
    rows = written(_measured(docs, ()), "document-statistics")
    estimates = mixed_estimates(rows.where("NOT base_failed"))
    whole = docs.select(F.struct("*").alias("document"), "text", "lang", "source")
    return _judged(_measured(whole, ("document",)), estimates).where("kept").select("document.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the quality rules on every document of a folder's corpus."""
    return judge_documents(read_documents(spark, folder))

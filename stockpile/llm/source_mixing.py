"""Mixing sources to target weights: a token budget shared out over domains, languages and sources.

The budget flows down a tree: domains get shares by their weights, then the
languages of each domain, then the sources of each language. A node can use no
more than the tokens below it, times the number of epochs allowed. What one
can't use goes to its siblings by their weights; only what no sibling can use
is left to the level above, since a parent is never given more than all its
children can take.

Each source then contributes whole epochs and, for the rest, the first
documents of one more epoch, up to its budget. Every epoch has a random order of
its own, from the seed and the epoch's number; ``place`` is a document's place in
it. The end of the prefix is a single number per source, so texts are never
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpile.llm.texts import read_documents, small_side, written

#: Weights of languages inside a domain; domains, and sources inside a language, weigh the same.
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}
OTHER_LANGUAGES = 0.05
#: How often a document may be repeated; more epochs teach a model little.
MAX_EPOCHS = 4
SEED = 17

LEVELS = ("domain", "lang", "source")
#: Documents of a source whose order is settled by one task.
BUCKET_ROWS = 50_000


def leaf_columns() -> dict[str, Column]:
    """Where a document hangs in the tree; a source's domain is the letters its name starts with."""
    source = F.coalesce("source", F.lit(""))
    return {
        "domain": F.regexp_extract(source, r"^\p{L}*", 0),
        "lang": F.coalesce("lang", F.lit("")),
        "source": source,
    }


def token_count(text: Column) -> Column:
    """Words of a text, separated by white space."""
    words = F.split(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+", " ")), " ")
    return F.when(words[0] == "", 0).otherwise(F.size(words)).cast("bigint")


def place_in_epoch(seed: int, epoch: Column) -> Column:
    """A document's place in the random order of an epoch, from 0 to below 2**63."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch.cast("bigint"), F.col("doc_id").cast("bigint")), 1)


def shared_out(nodes: DataFrame, parents: list[str], name: str) -> DataFrame:
    """Split each parent's ``budget`` among its nodes by ``weight``, none above its ``supply``.

    In order of supply per weight, a node is short if what is left, divided by
    the weights from it on, exceeds its own supply per weight; the rest share
    what the short ones leave.
    """
    order = Window.partitionBy(*parents).orderBy(F.col("supply") / F.col("weight"), name)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("supply").over(before), F.lit(0))) / F.sum("weight").over(after)
    nodes = nodes.withColumn("level", level).withColumn("short", F.col("supply") <= F.col("level") * F.col("weight"))
    first = F.min(F.when(~F.col("short"), F.struct(F.col("supply") / F.col("weight"), name, "level")))
    rate = first.over(Window.partitionBy(*parents))["level"]
    share = F.when(F.col("short"), F.col("supply")).otherwise(rate * F.col("weight"))
    return nodes.withColumn("budget", F.least(share, F.col("supply"))).drop("level", "short")


def leaf_budgets(leaves: DataFrame, budget_share: float, max_epochs: int) -> DataFrame:
    """Tokens each source contributes; ``leaves`` has one row per source with its ``tokens``."""
    language = F.coalesce(
        F.create_map(*[F.lit(x) for pair in LANGUAGE_WEIGHTS.items() for x in pair])[F.col("lang")],
        F.lit(OTHER_LANGUAGES),
    )
    budgets = None
    for i, name in enumerate(LEVELS):
        parents, path = list(LEVELS[:i]), list(LEVELS[: i + 1])
        nodes = leaves.groupBy(*path).agg((F.sum("tokens") * max_epochs).cast("double").alias("supply"))
        nodes = nodes.withColumn("weight", language if name == "lang" else F.lit(1.0))
        if budgets is None:
            everything = F.sum("supply").over(Window.partitionBy())
            nodes = nodes.withColumn("budget", everything / max_epochs * F.least(F.lit(budget_share), F.lit(max_epochs)))
        else:
            nodes = nodes.join(budgets, parents)
        budgets = shared_out(nodes, parents, name).select(*path, F.round("budget").alias("budget"))
    return budgets


def prefix_ends(measured: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Per source, the place in the random order of the first document that its last epoch can't hold.

    The order runs through buckets of bounded size; only the one in which a
    prefix ends is sorted.
    """
    path = list(LEVELS)
    bucket = F.floor(F.col("place") / F.lit(2.0**63) * F.col("buckets"))
    dealt = measured.join(plan, path).withColumn("place", place_in_epoch(seed, F.col("epochs"))).withColumn("bucket", bucket)
    sums = dealt.groupBy(*path, "bucket", "rest").agg(F.sum("tokens").alias("tokens"))
    through = F.sum("tokens").over(Window.partitionBy(*path).orderBy("bucket"))
    last = (
        sums.withColumn("before", through - F.col("tokens"))
        .where("before <= rest AND before + tokens > rest")
        .select(*path, "bucket", "before")
    )
    within = F.sum("tokens").over(Window.partitionBy(*path).orderBy("place"))
    return (
        dealt.join(small_side(written(last, "last-buckets")), [*path, "bucket"])
        .withColumn("through", F.col("before") + within)
        .where("through > rest")
        .groupBy(*path)
        .agg(F.min("place").alias("end"))
    )


def draw(docs: DataFrame, budget_share: float = 1.0, max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """The drawn documents with all their columns, ``epoch``, counted from 0, and ``place`` in its order.

    ``budget_share`` sizes the mix by the corpus: 1.0 draws as many tokens as
    it has. Documents need ``doc_id``, ``text``, ``lang`` and ``source``; NULL
    languages and sources form leaves of their own, and texts without words
    cost nothing. Rows that repeat a doc_id, NULL included, are drawn together.
    Columns ``epoch`` and ``place`` of the input are replaced. An empty table
    gives an empty result.
    """
    path = list(LEVELS)
    leaf = leaf_columns()
    measured = written(
        docs.select(
            "doc_id", token_count(F.col("text")).alias("tokens"), *[leaf[n].alias(n) for n in path]
        ),
        "token-counts",
    )
    leaves = written(measured.groupBy(*path).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("rows")), "leaves")
    once = F.greatest("tokens", F.lit(1))
    plan = leaves.join(leaf_budgets(leaves, budget_share, max_epochs), path).select(
        *path,
        F.floor(F.col("budget") / once).alias("epochs"),
        (F.col("budget") % once).alias("rest"),
        F.ceil(F.col("rows") / BUCKET_ROWS).alias("buckets"),
    )
    plan = small_side(written(plan, "leaf-plan"))
    ends = plan.join(prefix_ends(measured, plan, seed), path, "left")
    ends = written(ends.select(*[F.col(n).alias(f"_leaf_{n}") for n in path], "epochs", "end"), "prefix-ends")
    one_more = F.col("_plan.end").isNull() | (place_in_epoch(seed, F.col("_plan.epochs")) < F.col("_plan.end"))
    times = F.least(F.col("_plan.epochs") + one_more.cast("int"), F.lit(max_epochs)).cast("int")
    kept = [c for c in docs.columns if c not in ("epoch", "place")]
    return (
        docs.withColumns({f"_leaf_{n}": leaf[n] for n in path})
        .join(
            small_side(ends).select(*[f"_leaf_{n}" for n in path], F.struct("epochs", "end").alias("_plan")),
            [f"_leaf_{n}" for n in path],
        )
        .withColumn("_times", times)
        .where("_times > 0")
        .select(*kept, F.explode(F.sequence(F.lit(0), F.col("_times") - 1)).alias("epoch"))
        .withColumn("place", place_in_epoch(seed, F.col("epoch")))
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of a folder's corpus: each drawn document's id, language, source, epoch and place."""
    return draw(read_documents(spark, folder)).select("doc_id", "lang", "source", "epoch", "place")

"""Mix sources to target weights with a budget that flows down a tree.

The levels of the tree are columns, such as domain, language and source. Each
node's budget is split among its children by weight. A child that can't fill
its part, even when its texts are used several times, leaves the rest to its
siblings; only what they can't take goes up to the node's own siblings. Each
leaf then gives its texts in a seeded order, whole epochs first and then as
many as fit.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtside.llm import tables

#: Ranges of the seeded order whose tokens are summed before any text is sorted.
RANGES = 4_096

#: Documents by length, as a first level of the corpus tree.
FORM = "if(length(text) >= 2000, 'long', 'short')"


def split_budget(budget: float, children: Mapping[str, tuple[float, float]]) -> dict[str, float]:
    """Split by weight; what a child can't hold goes to those that still can.

    `children` has (weight, capacity) by name. The parts add up to the budget,
    or to all capacities if those are less.
    """
    parts = dict.fromkeys(children, 0.0)
    open_ = {k for k, (weight, room) in children.items() if weight > 0 and room > 0}
    left = min(budget, sum(children[k][1] for k in open_))
    while open_ and left > 1e-9:
        total = sum(children[k][0] for k in open_)
        full = {k for k in open_ if children[k][1] - parts[k] <= left * children[k][0] / total}
        for k in full or open_:
            parts[k] = children[k][1] if full else parts[k] + left * children[k][0] / total
        if not full:
            break
        left = min(budget, sum(room for weight, room in children.values() if weight > 0)) - sum(parts.values())
        open_ -= full
    return parts


def leaf_budgets(leaves: Mapping[tuple, float], weights: Mapping[tuple, float], budget: float, epochs: int) -> dict[tuple, float]:
    """Tokens that each leaf gives, from the tokens that it has.

    Leaves are tuples of level values; `weights` has those of any node by its
    path, 1 where it has none.
    """
    out: dict[tuple, float] = {}

    def down(path: tuple, below: dict[tuple, float], part: float) -> None:
        if path in leaves:
            out[path] = part
            return
        groups: dict[tuple, dict[tuple, float]] = {}
        for leaf, tokens in below.items():
            groups.setdefault(leaf[: len(path) + 1], {})[leaf] = tokens
        # A node can hold what the leaves below it hold, apart from those that no weight reaches.
        room = {k: (weights.get(k, 1.0), usable(g, len(k))) for k, g in groups.items()}
        for k, share in split_budget(part, room).items():
            down(k, groups[k], share)

    def usable(below: dict[tuple, float], depth: int) -> float:
        return sum(epochs * tokens for leaf, tokens in below.items() if all(weights.get(leaf[:d], 1.0) > 0 for d in range(depth + 1, len(leaf) + 1)))

    if leaves:
        down((), dict(leaves), budget)
    return out


def mix_sources(documents: DataFrame, levels: Sequence[str], weights: Mapping[tuple, float] | None = None, budget: int | None = None, epochs: int = 4, seed: int = 1) -> DataFrame:
    """Choose texts so that tokens follow the weights: the rows with an `epoch`.

    Levels are columns or SQL expressions. Tokens are words between white space. `budget` is the tokens wanted, by
    default as many as there are. A text may be chosen in up to `epochs`
    epochs, once in each; a leaf's last text is taken if the budget reaches
    its first token. Rows without words are never chosen. Null level values
    form a leaf of their own, named None in `weights`. Repeated rows are
    chosen each for itself. An earlier `epoch` column is replaced. The tree's
    leaves, one for each combination of level values, must fit on the driver.
    """
    spark = documents.sparkSession
    own = documents.drop("epoch")
    words = F.expr(r"size(filter(split(coalesce(cast(text as string), ''), '[\\x20\\x09-\\x0D]+'), w -> w != ''))").cast("long")
    named = own.select("*", F.array(*(F.expr(x).cast("string") for x in levels)).alias("_leaf")).where(r"text rlike '[^\\x20\\x09-\\x0D]'")
    named = named.withColumn("_order", F.xxhash64(F.lit(seed), "doc_id", "text"))
    # Words are counted once for all sums, and again only for the texts at a cut.
    counted = tables.settled(named.select("_leaf", "_order", words.alias("_tokens")), "mixture-tokens")
    spot = lambda epoch: F.xxhash64(F.lit(seed), epoch, "_order")
    part = lambda epoch: F.pmod(F.shiftrightunsigned(spot(epoch), 40), F.lit(RANGES))

    leaves = {tuple(r[0]): r[1] for r in counted.groupBy("_leaf").agg(F.sum("_tokens")).collect()}
    total = sum(leaves.values())
    wanted = leaf_budgets(leaves, weights or {}, total if budget is None else budget, epochs)
    plan = [(list(leaf), int(tokens // leaves[leaf]), float(tokens % leaves[leaf])) for leaf, tokens in wanted.items() if tokens > 0]
    plan = tables.small(spark.createDataFrame(plan, "_leaf array<string>, _full int, _rest double"), len(plan))
    deal = lambda rows: rows.join(plan, "_leaf").withColumn("_range", part(F.col("_full")))

    # The range in which a leaf's last epoch ends, from sums by range; only that one is sorted.
    sums = deal(counted).groupBy("_leaf", "_range").agg(F.sum("_tokens").alias("n"), F.first("_rest").alias("rest"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("_leaf").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cuts = tables.settled(sums.withColumn("before", before).where("before < rest and before + n >= rest").select("_leaf", F.col("_range").alias("_cut"), "before"), "mixture-cuts")
    placed = deal(named).join(tables.small(cuts, cuts.count()), "_leaf", "left")
    at_cut = placed.where("_range = _cut").withColumn("_tokens", words)
    upto = F.sum("_tokens").over(Window.partitionBy("_leaf").orderBy(spot(F.col("_full")), "_order", "_row").rowsBetween(Window.unboundedPreceding, -1))
    last = at_cut.withColumn("_row", F.monotonically_increasing_id()).withColumn("_upto", F.coalesce(upto, F.lit(0)) + F.col("before"))
    chosen = [c for c in own.columns]
    cut_rows = last.select(*(F.col(f"`{c}`") for c in chosen), F.when(F.col("_upto") < F.col("_rest"), F.col("_full") + 1).otherwise(F.col("_full")).alias("_times"))
    others = placed.where("_cut is null or _range <> _cut").select(*(F.col(f"`{c}`") for c in chosen), F.when(F.col("_range") < F.col("_cut"), F.col("_full") + 1).otherwise(F.col("_full")).alias("_times"))
    return others.unionByName(cut_rows).where("_times > 0").select(*(F.col(f"`{c}`") for c in chosen), F.explode(F.sequence(F.lit(0), F.col("_times") - 1)).alias("epoch"))


#: English and long texts count double in the training mixture.
CORPUS_WEIGHTS = {("long",): 2.0, ("long", "en"): 2.0, ("short", "en"): 2.0}


def corpus_mixture(documents: DataFrame) -> DataFrame:
    """Documents in the mixture for training, by form, language and source."""
    return mix_sources(documents, [FORM, "lang", "source"], CORPUS_WEIGHTS)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus in its training mixture: a row for each use of a document."""
    return corpus_mixture(tables.read(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")).select("doc_id", "lang", "source", "epoch")

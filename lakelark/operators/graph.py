"""Graph algorithms on the bought-together graph, run on its cart incidence.

Two products are linked when a cart holds both, with weight w(a, b) = the
number of such carts.  Rather than materialising every product pair of every
cart (quadratic in cart size, and a hot cart would dominate), both algorithms
work on the bipartite incidence (cart, product):

* components: a product's label is the least label of its carts, a cart's
  label the least label of its products; after each such round every label
  jumps to its own label's label (pointer jumping), so a long chain of carts
  is resolved in a number of rounds that grows with the logarithm of its
  length rather than with the length;
* PageRank: sum_a rank(a) * w(a, v) / W(a) equals, over the carts c holding
  v, the cart total S_c = sum_{a in c} rank(a) / W(a) minus v's own share, and
  W(a) = sum_{c holding a} (|c| - 1).

Each iteration is a pair of aggregations keyed by cart and by product;
partial aggregation bounds what a huge cart ships.  The state is
checkpointed every iteration to cut lineage.  Its joins are merge joins:
broadcasting labels or ranks would send them through the driver each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelark.session import checkpointed

DAMPING = 0.85
# PageRank stops when no rank moves by more than this fraction in a round;
# the error left is then below about six times that, far inside 1e-6.
RANK_TOLERANCE = 1e-10
MAX_RANK_ROUNDS = 1000


def incidence(lines: DataFrame, group: str = "cart_id", node: str = "product_id") -> DataFrame:
    """Distinct (group, node) pairs: a product repeated within a cart counts once."""
    return lines.where(F.col(group).isNotNull() & F.col(node).isNotNull()) \
        .select(group, node).distinct()


def connected_components(inc: DataFrame, group: str = "cart_id",
                         node: str = "product_id") -> DataFrame:
    """Per node: ``component_id`` (least node id reachable) and ``component_size``."""
    inc = inc.transform(checkpointed)
    labels = inc.groupBy(node).agg(F.col(node).alias("label")).transform(checkpointed)
    # Labels only ever decrease and stay within their component, so the loop
    # ends; each round either lowers some label or stops.
    while True:
        per_group = (inc.join(labels.hint("merge"), node).groupBy(group)
                     .agg(F.min("label").alias("group_label")))
        hooked = (inc.join(per_group.hint("merge"), group).groupBy(node)
                  .agg(F.min("group_label").alias("label")))
        parent = hooked.select(F.col(node).alias("label"), F.col("label").alias("grand"))
        new = (hooked.join(parent.hint("merge"), "label", "left")
               .select(node, F.least("label", F.coalesce("grand", "label")).alias("label"))
               .transform(checkpointed))
        changed = (new.join(labels.withColumnRenamed("label", "old").hint("merge"), node)
                   .where(F.col("label") < F.col("old")).limit(1).count())
        labels = new
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes.hint("merge"), "label").select(
        node, F.col("label").alias("component_id"), "component_size")


def weighted_pagerank(inc: DataFrame, group: str = "cart_id", node: str = "product_id",
                      damping: float = DAMPING, tolerance: float = RANK_TOLERANCE) -> DataFrame:
    """PageRank on the weighted co-occurrence graph of ``inc``; ranks sum to 1.

    Nodes without links (W = 0) spread their rank evenly over all nodes.
    Iterates until no rank changes by more than ``tolerance`` of itself.
    """
    inc = inc.transform(checkpointed)
    sizes = inc.groupBy(group).agg(F.count(F.lit(1)).alias("size"))
    nodes = (inc.join(sizes.hint("merge"), group).groupBy(node)
             .agg(F.count(F.lit(1)).alias("k"), F.sum(F.col("size") - 1).alias("w_out"))
             .transform(checkpointed))
    n = nodes.count()
    ranks = nodes.select(node, "k", "w_out", F.lit(1.0 / n).alias("rank")).transform(checkpointed)
    base = (1.0 - damping) / n
    dangling = ranks.where(F.col("w_out") == 0).select(
        F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    for _ in range(MAX_RANK_ROUNDS):
        share = F.when(F.col("w_out") > 0, F.col("rank") / F.col("w_out")).otherwise(0.0)
        x = ranks.withColumn("x", share)
        cart_sum = (inc.join(x.select(node, "x").hint("merge"), node).groupBy(group)
                    .agg(F.sum("x").alias("s")))
        inflow = (inc.join(cart_sum.hint("merge"), group).groupBy(node).agg(F.sum("s").alias("sum_s")))
        new = (x.join(inflow.hint("merge"), node, "left")
               .select(node, "k", "w_out", "rank",
                       (F.lit(base) + damping * (F.coalesce("sum_s", F.lit(0.0))
                                                 - F.col("k") * F.col("x") + dangling / n))
                       .alias("new_rank"))
               .transform(checkpointed))
        # One pass gives both the convergence measure and the next round's
        # rank held by nodes without links.
        delta, dangling = new.agg(
            F.max(F.abs(F.col("new_rank") - F.col("rank")) / F.col("new_rank")),
            F.coalesce(F.sum(F.when(F.col("w_out") == 0, F.col("new_rank"))), F.lit(0.0))
        ).first()
        ranks = new.select(node, "k", "w_out", F.col("new_rank").alias("rank"))
        if delta < tolerance:
            break
    else:
        raise RuntimeError("PageRank did not converge")
    return ranks.select(node, "rank")

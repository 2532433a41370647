"""Route-network analytics: PageRank and fewest-hops reachability.

Both are iterative. The heavy part (turning flight rows into a weighted edge
list) is one grouped aggregate over the flights; the iterations then run as
Spark joins over the edge list, whose size is bounded by the number of
distinct routes, not by the number of flights. Lineage is cut with reliable
checkpoints (to the session's ``spark.checkpoint.dir``) so that the plan does
not grow with the number of iterations and a lost executor recomputes at most
one block of iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import checkpoint_root


def flown_edges(flights: DataFrame) -> DataFrame:
    """Directed (src, dst) routes with ``weight``, the number of rows not cancelled."""
    return (
        flights.filter(~F.col("Cancelled"))
        .groupBy(F.col("Origin").alias("src"), F.col("Dest").alias("dst"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def airport_nodes(flights: DataFrame) -> DataFrame:
    """Every airport code that appears as origin or destination."""
    return (
        flights.select(F.col("Origin").alias("node"))
        .union(flights.select(F.col("Dest").alias("node")))
        .distinct()
    )


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-9,
    max_iter: int = 400,
    block: int = 5,
) -> DataFrame:
    """PageRank with uniform teleport and nodes without out-edges spread uniformly; ranks sum to 1.

    Uses the linear-system form: the PageRank vector is the normalised solution
    ``x/|x|`` of ``x = (1/N)·1 + d·Mᵀx`` (Del Corso, Gullì, Romani, 2005). One
    step is a join of the rank vector with the links and one grouped sum by
    destination, without a global sum. Every node has a zero-weight self link,
    so the sum also yields nodes without in-links.

    Left alone, the total of ``x`` nears its limit by the factor ``d`` per step,
    long after the ranks relative to each other are right. Adding the system's
    rows up gives that total directly, ``1 / (1 - d·(1 - s))`` with ``s`` the
    share held by nodes without out-edges, so ``x`` is scaled to it before every
    ``block`` of steps. What remains shrinks as fast as the network mixes.
    Blocks are checkpointed; the loop stops when a block changes the ranks by
    less than ``tol`` in total. NULL nodes, and edges with a NULL end, take no part.
    """
    checkpoint_root(nodes.sparkSession)
    edges = edges.dropna(subset=["src", "dst"])
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    ends = nodes.select("node").dropna().distinct().join(out_weight, F.col("node") == F.col("src"), "left")
    nodes = ends.select("node", F.col("src").isNull().alias("sink")).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("airport"), F.lit(0.0).alias("rank"))
    links = (
        edges.join(out_weight, "src")
        .select("src", "dst", (F.col("weight") / F.col("_out")).alias("share"))
        .unionByName(nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("share")))
        .checkpoint()
    )
    base = 1.0 / n

    def step(x: DataFrame) -> DataFrame:
        return (
            links.join(x, links["src"] == x["node"])
            .groupBy(F.col("dst").alias("node"))
            .agg((F.lit(base) + F.lit(damping) * F.sum(F.col("x") * F.col("share"))).alias("x"))
        )

    in_sinks = F.sum(F.when(F.col("sink"), F.col("x")).otherwise(0.0))
    state = nodes.withColumn("x", F.lit(base))
    total, sinks = state.agg(F.sum("x"), in_sinks).first()
    for _ in range(0, max_iter, block):
        scale = 1.0 / (total * (1.0 - damping * (1.0 - sinks / total)))
        before = state.select("node", "sink", (F.col("x") * F.lit(scale)).alias("before"))
        x = before.select("node", F.col("before").alias("x"))
        for _ in range(block):
            x = step(x)
        state = x.join(before, "node").checkpoint()
        change = F.sum(F.abs(F.col("x") - F.col("before")))
        total, sinks, moved = state.agg(F.sum("x"), in_sinks, change).first()
        if moved < tol * total:
            break
    return state.select(F.col("node").alias("airport"), (F.col("x") / F.lit(total)).alias("rank"))


def hops_from(sources: DataFrame, edges: DataFrame, max_hops: int | None = None) -> DataFrame:
    """Breadth-first search: fewest edges from any source to each reachable node.

    ``sources`` has a column ``node``. Each round joins the newly reached
    frontier with the edges and removes nodes already reached (anti join);
    the search stops when a round reaches nothing new.
    """
    checkpoint_root(sources.sparkSession)
    pairs = edges.select("src", "dst").distinct().checkpoint()
    reached = sources.select("node").distinct().withColumn("hops", F.lit(0)).checkpoint()
    frontier = reached.select("node")
    hop = 0
    while max_hops is None or hop < max_hops:
        hop += 1
        step = (
            frontier.join(pairs, frontier["node"] == pairs["src"])
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(reached, "node", "left_anti")
            .checkpoint()
        )
        if step.isEmpty():
            break
        reached = reached.union(step.withColumn("hops", F.lit(hop))).checkpoint()
        frontier = step
    return reached.select(F.col("node").alias("airport"), F.col("hops").cast("int"))

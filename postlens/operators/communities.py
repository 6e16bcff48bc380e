"""Topic detection via Louvain communities in the word co-occurrence graph (Blondel et al., 2008).

The graph stays a DataFrame of ``(node, neighbor, weight)`` throughout, so it can be of any size.
Edges are stored in both directions, so a self-loop counts twice. Every node has a self-loop,
possibly of weight 0, so its own community is always among its neighboring communities. Community
assignments are DataFrames of ``(node, strength, home)``, where ``home`` is the node's community.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.defaults import SEED
from postlens.operators.joins import fits_broadcast
from postlens.workspace import materialize

_RANDOM_RANGE = 1 << 30


def detect_word_communities(pairs: DataFrame, seed: int = SEED) -> DataFrame:
    """Return the ``community`` and ``strength`` of each word in ``(word_a, word_b, posts)``.

    Communities are connected, and are numbered from 0 in order of their first word. Every row also
    includes the overall ``modularity``.
    """
    graph = materialize(
        pairs.selectExpr(
            "stack(4, word_a, word_b, bigint(posts), word_b, word_a, bigint(posts),"
            " word_a, word_a, 0L, word_b, word_b, 0L) AS (node, neighbor, weight)"
        ).distinct()
    )
    singletons = _init_singleton_communities(graph)
    total = singletons.agg(F.sum("strength")).first()[0] or 0
    louvain = _Louvain(total, fits_broadcast(singletons), seed)
    components = louvain.connect(graph, louvain.divide(graph, singletons))

    modularity_terms = components.groupBy("home").agg(
        (F.sum("inside") / total - (F.sum("strength") / total) ** 2).alias("term")
    )
    by_name = Window.orderBy("home")
    full_window = by_name.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    communities = modularity_terms.select(
        "home",
        (F.row_number().over(by_name) - 1).alias("community"),
        F.sum("term").over(full_window).alias("modularity"),
    )
    return components.join(louvain.lookup(communities), "home").select(
        F.col("node").alias("word"), "community", "strength", "modularity"
    )


class _Louvain:
    """Louvain community detection for a graph whose node strengths sum to ``total``."""

    def __init__(self, total: int, broadcast_nodes: bool, seed: int):
        self._total = F.lit(total)
        self._few_nodes = broadcast_nodes
        self._seed = seed

    def lookup(self, df: DataFrame) -> DataFrame:
        """Add a broadcast hint to a table with at most one row per node, if the nodes fit."""
        return F.broadcast(df) if self._few_nodes else df

    def divide(self, graph: DataFrame, singletons: DataFrame) -> DataFrame:
        """Run local moving, recurse on the coarsened graph, then refine with more local moving."""
        assignments = self._settle(graph, singletons)
        if assignments is singletons:
            return singletons
        edges = (
            self._with_homes(graph, assignments)
            .groupBy("home", "target")
            .agg(F.sum("weight"))
        )
        coarse_graph = materialize(edges.toDF(*graph.columns))
        coarse_singletons = _init_singleton_communities(coarse_graph)
        parents = self.divide(coarse_graph, coarse_singletons)
        if parents is coarse_singletons:
            return assignments
        parents = self.lookup(parents.selectExpr("node AS home", "home AS above"))
        joined = assignments.join(parents, "home").selectExpr(
            "node", "strength", "above AS home"
        )
        return self._settle(graph, _checkpoint(joined))

    def connect(self, graph: DataFrame, assignments: DataFrame) -> DataFrame:
        """Split communities into connected components, each labeled by its smallest node.

        Also adds ``inside``, the total weight of a node's edges within its component.
        """
        internal_edges = materialize(
            self._with_homes(graph, assignments).filter("home = target")
        )
        components = assignments.selectExpr("node", "node AS home")
        while True:
            neighbor_labels = self.lookup(
                components.selectExpr("node AS neighbor", "home AS part")
            )
            previous_label = F.min(
                F.when(F.col("node") == F.col("neighbor"), F.col("part"))
            )
            components = _checkpoint(
                internal_edges.join(neighbor_labels, "neighbor")
                .groupBy("node")
                .agg(F.min("part"), previous_label, F.sum("weight"))
                .toDF("node", "home", "before", "inside")
            )
            if not components.filter("home != before").count():
                return components.join(
                    self.lookup(assignments.select("node", "strength")), "node"
                )

    def _settle(self, graph: DataFrame, assignments: DataFrame) -> DataFrame:
        """Move nodes until no move improves modularity. Return the input object if none moved.

        Concurrent moves can conflict, so a step is accepted only if modularity increases, and is
        otherwise retried with half as many moves. The best move is always included and improves
        modularity on its own, so the search terminates without an iteration limit.
        """
        moves = self._offers(graph, assignments)
        move_fraction = 1.0
        quality, best_node = _evaluate_communities(moves)
        for step in count():
            if best_node is None:
                return assignments
            bucket = F.pmod(
                F.xxhash64("node", F.lit(f"{self._seed} {step}")), F.lit(_RANDOM_RANGE)
            )
            should_move = (F.col("gain") > 0) & (
                (bucket < int(move_fraction * _RANDOM_RANGE))
                | (F.col("node") == best_node)
            )
            community = F.when(should_move, F.col("target")).otherwise(F.col("home"))
            proposed = moves.select("node", "strength", community.alias("home"))
            new_moves = self._offers(graph, proposed)
            new_quality, new_best_node = _evaluate_communities(new_moves)
            if new_quality > quality:
                assignments = proposed
                moves = new_moves
                quality = new_quality
                best_node = new_best_node
                move_fraction = min(1.0, 1.5 * move_fraction)
            else:
                move_fraction /= 2

    def _offers(self, graph: DataFrame, assignments: DataFrame) -> DataFrame:
        """Add each node's best ``target`` community, the ``gain`` from moving, and its ``quality``.

        The ``quality`` column sums to the modularity times the squared total strength.
        """
        community_stats = assignments.groupBy(F.col("home").alias("target")).agg(
            F.sum("strength").alias("mass"), F.count("*").alias("members")
        )
        self_loop_weight = F.when(
            F.col("node") == F.col("neighbor"), F.col("weight")
        ).otherwise(0)
        neighbor_communities = (
            self._with_homes(graph, assignments)
            .groupBy("node", "strength", "home", "target")
            .agg(F.sum("weight").alias("weight"), F.sum(self_loop_weight).alias("loop"))
            .join(self.lookup(community_stats), "target")
        )
        strength = F.col("strength")
        weight = F.col("weight")
        target_strength = F.col("mass")
        is_current = F.col("target") == F.col("home")
        other_strength = F.when(is_current, target_strength - strength).otherwise(
            target_strength
        )
        cost = _multiply_exact(other_strength, strength) - _multiply_exact(
            weight - F.col("loop"), self._total
        )
        quality = _multiply_exact(weight, self._total) - _multiply_exact(
            target_strength, strength
        )
        candidate = F.struct(cost.alias("cost"), "target", "members")
        best_moves = neighbor_communities.groupBy("node", "strength", "home").agg(
            F.min(candidate).alias("best"),
            F.min(F.when(is_current, candidate)).alias("now"),
            F.min(F.when(is_current, quality)).alias("quality"),
        )
        # Two singletons targeting each other would just swap, so the lower label does not move.
        skip_move = F.expr(
            "now.members = 1 AND best.members = 1 AND home < best.target"
        )
        gain = (
            F.when(skip_move, 0)
            .otherwise(F.col("now.cost") - F.col("best.cost"))
            .alias("gain")
        )
        return _checkpoint(
            best_moves.select(*assignments.columns, "best.target", gain, "quality")
        )

    def _with_homes(self, graph: DataFrame, assignments: DataFrame) -> DataFrame:
        """Add each edge's node ``strength`` and endpoint communities (``home`` and ``target``)."""
        targets = assignments.selectExpr("node AS neighbor", "home AS target")
        return graph.join(self.lookup(targets), "neighbor").join(
            self.lookup(assignments), "node"
        )


def _init_singleton_communities(graph: DataFrame) -> DataFrame:
    strengths = graph.groupBy("node").agg(F.sum("weight").alias("strength"))
    return _checkpoint(strengths.withColumn("home", F.col("node")))


def _evaluate_communities(moves: DataFrame) -> tuple:
    """Return the total quality and the node with the largest positive gain, if any."""
    best = F.max(F.when(F.col("gain") > 0, F.struct("gain", "node")))
    return moves.agg(F.sum("quality"), best["node"]).first()


def _multiply_exact(left: Column, right: Column) -> Column:
    """Multiply two longs exactly, so comparisons do not depend on rounding or partitioning."""
    return left.cast("decimal(19, 0)") * right.cast("decimal(19, 0)")


def _checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and discard its size estimate.

    Every join multiplies the size estimates of its inputs. Carried across iterations, the estimates
    would grow so large that query planning takes longer than execution.
    """
    spark, jdf = df.sparkSession, materialize(df)._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )

"""Iterative graph algorithms implemented with joins and aggregations.

Adjacency lists are never collected, so a node may have any degree. Each iteration's state is
materialized, which keeps query plans short and limits recomputation after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.numbering import get_top_k_rows
from reelmart.operators.skew import MAX_ROWS_PER_KEY, RepeatedJoin, join_lookup
from reelmart.operators.stacking import union_by_name
from reelmart.scratch import materialize
from reelmart.session import bounded_tasks


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for a two-column edge list, labelled by minimum node id.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which collapse even long paths in logarithmically many steps.
    """
    node_cols = edges.columns
    parent_edges = materialize(
        edges.select(
            F.greatest(*node_cols).alias("child"), F.least(*node_cols).alias("parent")
        )
        .filter(F.col("child") != F.col("parent"))
        .distinct()
    )
    while not _is_star_forest(parent_edges):
        parent_edges = materialize(_large_star(materialize(_small_star(parent_edges))))
    roots = parent_edges.select("parent", "parent").distinct()
    return parent_edges.union(roots).toDF("node", "component")


def compute_page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return PageRank ``(node, score)`` from distinct ``(node)`` and ``(source, target, weight)``.

    In each iteration, teleport and dangling-node mass is redistributed uniformly, so scores sum to
    one. The result is therefore a weighted sum of power series terms: unit mass from every node,
    propagated 0, 1, 2 and more steps. The terms need no global aggregation between steps, and
    their weights are computed at the end.
    """
    edges = materialize(edges)
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    probability = (damping * F.col("weight") / F.col("outgoing")).alias("share")
    transitions = join_lookup(edges, out_weights, "source").select(
        "source", "target", probability
    )
    # Co-locate each node's incoming edges so every step can aggregate them before the shuffle.
    with bounded_tasks(edges.sparkSession, edges.count()):
        by_target = transitions.repartitionByRange(
            "target", "source"
        ).sortWithinPartitions("target")
        transitions = materialize(by_target)
    terms = [materialize(nodes.toDF("source").withColumn("flow", F.lit(1.0)))]
    inflow = F.sum(F.col("share") * F.col("flow"))
    with RepeatedJoin(transitions, "source") as by_source:
        for _ in range(iterations):
            propagated = by_source.join(terms[-1]).groupBy("target").agg(inflow)
            terms.append(materialize(propagated.toDF("source", "flow")))
    flows = union_by_name(
        term.withColumn("steps", F.lit(steps)) for steps, term in enumerate(terms)
    )
    mass_by_step = dict(flows.groupBy("steps").sum("flow").collect())
    weights = _wave_weights(
        [mass_by_step.get(steps, 0.0) for steps in range(len(terms))]
    )
    score = F.sum(F.col("flow") * F.get(F.lit(weights), "steps"))
    return flows.groupBy("source").agg(score).toDF("node", "score")


def detect_audience_communities(
    user_movies: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Return ``(movie_id, community, degree)`` from materialized, distinct ``(user_id, movie_id)``.

    Uses label propagation. Each movie starts in its own community, and each user in that of their
    most informative movie. Movies and users are then alternately assigned to the community with the
    highest modularity gain, until a full iteration adds no more than ``tolerance`` to the bipartite
    modularity (Barber, "Modularity and community detection in bipartite networks", 2007). Each
    iteration is linear in the number of edges, as movie pairs are never generated.
    """
    movies, users = (
        materialize(
            user_movies.groupBy(id_col).agg(F.count("*").alias(f"{id_col}_degree"))
        )
        for id_col in ("movie_id", "user_id")
    )
    edges = materialize(
        join_lookup(join_lookup(user_movies, movies, "movie_id"), users, "user_id")
    )
    degree = F.col("user_id_degree")
    num_edges, num_users, max_user_degree = users.agg(
        F.sum(degree), F.count("*"), F.max(degree)
    ).first()
    # Movies rated by almost all or almost no users carry little information.
    informativeness = F.col("movie_id_degree") * (
        float(num_users) - F.col("movie_id_degree")
    )
    users = edges.groupBy("user_id").agg(
        F.max_by("movie_id", F.struct(informativeness, "movie_id")).alias("community"),
        F.count("*").alias("degree"),
    )
    with RepeatedJoin(edges, "movie_id") as by_movie, RepeatedJoin(
        edges, "user_id"
    ) as by_user:
        modularity = -1.0
        while True:
            users = materialize(users)
            movies = materialize(
                _best_communities(by_user, users, "movie_id", num_edges, num_users)
            )
            prev_modularity, modularity = (
                modularity,
                movies.agg(F.sum("gain")).first()[0] or 0.0,
            )
            if modularity - prev_modularity <= tolerance:
                return movies.drop("gain")
            users = _best_communities(
                by_movie, movies, "user_id", num_edges, max_user_degree or 0
            )


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other parents to its minimum parent."""
    node = F.when(F.col("parent") == F.col("least"), F.col("child")).otherwise(
        F.col("parent")
    )
    joined = join_lookup(edges, _get_min_parents(edges), "child")
    return joined.select(node.alias("child"), F.col("least").alias("parent")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that node's minimum parent, if it has one."""
    joined = join_lookup(
        edges, _get_min_parents(edges).toDF("parent", "least"), "parent", "left"
    )
    return joined.select(
        "child", F.coalesce("least", "parent").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no child appears in another edge, as either a child or a parent."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "child")).alias("is_child", "node")
    )
    is_violation = (F.max("is_child") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_violation.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def _wave_weights(masses: Sequence[float]) -> list[float]:
    """Compute the weights of the PageRank series terms from their total masses.

    Each iteration shifts the weights by one step and prepends one that restores a total mass of 1.
    """
    weights: list[float] = []
    for _ in masses:
        propagated_mass = sum(
            weight * mass for weight, mass in zip(weights, masses[1:])
        )
        weights.insert(0, (1 - propagated_mass) / (masses[0] or 1))
    return weights


def _best_communities(
    edges: RepeatedJoin,
    neighbours: DataFrame,
    id_col: str,
    num_edges: int,
    max_degree: int,
) -> DataFrame:
    """Assign each node on one side of the bipartite graph to its highest-gain community.

    Returns ``(id_col, community, degree, gain)``; ``neighbours`` holds the other side's
    assignments. ``gain`` is the node's contribution to modularity: observed minus expected edges
    within its community, divided by ``num_edges``. A regular node's edges are shuffled once, to
    one task. If ``max_degree`` allows for hot keys, their edges are aggregated map-side first.
    """
    volumes = neighbours.groupBy("community").agg(F.sum("degree").alias("volume"))
    labels = join_lookup(neighbours.drop("degree", "gain"), volumes, "community")
    degree = F.col(f"{id_col}_degree").alias("degree")
    gain = (
        F.col("count") - F.col("degree") * (F.col("volume") / num_edges)
    ) / num_edges
    votes = edges.join(labels).select(id_col, degree, "community", "volume")
    is_hot = F.col("degree") > MAX_ROWS_PER_KEY
    splits = [votes.filter(~is_hot).repartition(id_col)]
    if max_degree > MAX_ROWS_PER_KEY:
        splits.append(votes.filter(is_hot))

    def select_best_community(split: DataFrame) -> DataFrame:
        counts = split.groupBy(split.columns).count()
        gains = counts.select(id_col, "community", "degree", gain.alias("gain"))
        return get_top_k_rows(
            gains, [F.desc("gain"), F.desc("community")], 1, per=[id_col]
        ).drop("place")

    return union_by_name(map(select_best_community, splits))

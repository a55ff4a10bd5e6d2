"""Graph algorithms on the messaging network. `contacts` has one row per sender and receiver, with message totals.

Iterations use salted joins and aggregations instead of adjacency lists, so high-degree nodes are not a bottleneck.
Each result is materialized to shared storage, which truncates the lineage and limits the cost of a lost executor to
one iteration.
"""

import itertools

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from crewhouse.errors import ConvergenceError
from crewhouse.operators.chat_activity import message_rollup_aggs
from crewhouse.operators.groups import first_per_key
from crewhouse.operators.messages import explode_by_participant
from crewhouse.operators.skew import HotKeys, salted_join
from crewhouse.session import cached, checkpoint, materialize, create_scratch_folder

LINKS_PER_SHARD = 100_000

# Message count at which a contact is considered regular, and the approximate maximum degree of a single-team member.
REGULAR_MESSAGES = 8
TEAM_CONTACTS = 25
# From this iteration on, only a pseudorandom half of the nodes may change label each time, which breaks oscillations.
COIN_FROM_ITERATION = 20


def find_conflict_groups(flagged: DataFrame) -> DataFrame:
    """Find the connected components formed by pairs of employees who have each sent the other a flagged message."""
    pairs = flagged.groupBy(
        F.greatest("sender", "receiver").alias("high"),
        F.least("sender", "receiver").alias("low"),
    )
    mutual_pairs = pairs.agg(
        (F.min("sender") != F.max("sender")).alias("both_wrote")
    ).filter("both_wrote")
    links = materialize(mutual_pairs.select("high", "low"), "conflicts")
    members = connected_components(links)
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    opponent_counts = (
        _symmetrize_edges(links).groupBy("emp_id").agg(F.count("*").alias("opponents"))
    )
    return salted_join(members, group_sizes, ["group_id"], "group_size", "emp_id").join(
        opponent_counts, "emp_id"
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Label each `emp_id` in `links` with the minimum ID of its connected component as `group_id`.

    Edges must be distinct, with `high` > `low`. Uses the alternating large-star and small-star algorithm of Kiveris
    et al. (SoCC 2014). The edge count never grows, and a long chain converges in a logarithmic number of iterations.
    """
    node_aggs = F.count("*").alias("degree"), F.least(
        "emp_id", F.min("other_id")
    ).alias("lowest")
    # The graph has converged to stars once every node with a lower neighbour has no other neighbour.
    is_unconverged = (F.col("degree") > 1) & (F.col("lowest") < F.col("emp_id"))
    while True:
        nodes, unconverged_count = _materialize_and_count(
            _symmetrize_edges(links).groupBy("emp_id").agg(*node_aggs), is_unconverged
        )
        if not unconverged_count:
            return nodes.select("emp_id", F.col("lowest").alias("group_id"))
        links = materialize(_small_star(_large_star(links, nodes), nodes), "stars")


def compute_shortest_hops(sources: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the minimum `hops` and nearest source for each reachable employee, breaking ties by lowest source ID.

    Runs a multi-source breadth-first search over the messages. Each iteration writes only the newly visited nodes.
    """
    edges = materialize(
        messages.select(F.col("sender").alias("emp_id"), "receiver").distinct(), "steps"
    )
    hot_keys = HotKeys.among(edges, ["emp_id"]).stored()
    frontier = sources.select("emp_id", F.col("emp_id").alias("nearest_source"))
    folder = create_scratch_folder(sources.sparkSession, "hops")
    reader = sources.sparkSession.read.schema(
        "emp_id bigint, nearest_source bigint, hops int"
    )
    for hops in itertools.count():
        observation = Observation()
        frontier.observe(observation, F.count("*").alias("rows")).write.parquet(
            (folder / f"hops={hops}").path
        )
        visited = reader.parquet(folder.path)
        if not observation.get.get("rows"):
            return visited.select("emp_id", "hops", "nearest_source")
        neighbours = hot_keys.join(
            edges, visited.filter(F.col("hops") == hops), "receiver"
        ).groupBy("receiver")
        frontier = (
            neighbours.min("nearest_source")
            .toDF("emp_id", "nearest_source")
            .join(visited, "emp_id", "left_anti")
        )


def influence(
    contacts: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    links_per_shard: int = LINKS_PER_SHARD,
) -> DataFrame:
    """Compute PageRank weighted by message count, along with the number of flagged messages each employee sent.

    Edges are partitioned and sorted once, so each iteration shuffles only the scores. Rank that does not flow along
    an edge (the teleport mass and the scores of dangling nodes) is redistributed evenly across all nodes.
    """
    with cached(
        _build_weighted_edges(materialize(contacts, "contacts"), links_per_shard)
    ) as links:
        nodes = links.filter(F.col("sender") == F.col("receiver"))
        node_count = nodes.count() or 1
        scores = nodes.select(
            "sender", "shards", F.lit(1 / node_count).alias("influence")
        )
        shard_ids = F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")
        inflow = damping * F.sum(F.col("influence") * F.col("share"))
        for _ in range(iterations):
            observation = Observation()
            inflows = checkpoint(
                links.join(
                    scores.select("sender", shard_ids, "influence").hint("merge"),
                    ["sender", "shard"],
                )
                .groupBy(F.col("receiver").alias("sender"))
                .agg(inflow.alias("inflow"), F.max("shards").alias("shards"))
                .observe(
                    observation, F.coalesce(F.sum("inflow"), F.lit(0.0)).alias("total")
                )
            )
            scores = inflows.withColumn(
                "influence",
                F.col("inflow") + (1 - observation.get["total"]) / node_count,
            )
        ranked = scores.join(nodes, "sender").select(
            F.col("sender").alias("emp_id"), "influence", "flagged_sent"
        )
        return materialize(ranked, "influence")


def detect_communities(contacts: DataFrame, max_iterations: int = 500) -> DataFrame:
    """Detect informal teams by label propagation, with each community's size and the flag rate of its sent messages.

    Each node repeatedly adopts the label with the highest total weight among its neighbours, including a self-loop of
    average weight. Weights are capped at `REGULAR_MESSAGES` messages, since strongly connected pairs would otherwise
    never join the surrounding community. Votes from nodes with a degree above `TEAM_CONTACTS` are scaled down
    proportionally, so a company-wide sender does not pull nodes out of their communities. Until updates are randomized
    at `COIN_FROM_ITERATION`, labels may only decrease on even iterations, so two nodes cannot keep swapping labels.

    Stops when no node prefers another label. Raises `ConvergenceError` if that takes more than `max_iterations`.
    """
    contacts = materialize(contacts, "contacts")
    edges = (
        explode_by_participant(contacts)
        .groupBy("emp_id", "other_id")
        .agg(F.sum("messages").alias("messages"))
    )
    edges = edges.toDF("voter", "emp_id", "messages")
    degrees = edges.groupBy("voter").agg(F.count("*").alias("contacts"))
    hot_keys = HotKeys.by_count(degrees, ["voter"], "contacts").stored()
    degree_penalty = F.greatest(F.col("contacts") / TEAM_CONTACTS, F.lit(1))
    # Integer weights sum to the same total in any order, so the result does not depend on the partitioning.
    weight = F.ceil(
        F.sqrt(F.least("messages", F.lit(REGULAR_MESSAGES)))
        * 1_000_000
        / degree_penalty
    )
    votes = hot_keys.join(edges, degrees, "emp_id").select(
        "voter", "emp_id", weight.alias("weight")
    )
    self_votes = votes.groupBy("emp_id").agg(
        F.ceil(F.avg("weight")).alias("weight"), F.col("emp_id").alias("voter")
    )
    votes = materialize(votes.unionByName(self_votes), "votes")

    label_votes = votes.withColumn("label", F.col("voter"))
    node_count = votes.filter(F.col("voter") == F.col("emp_id")).count()
    for iteration in range(max_iterations):
        label_weights = label_votes.groupBy("emp_id", "label").agg(
            F.sum("weight").alias("weight"),
            F.bool_or(F.col("voter") == F.col("emp_id")).alias("unchanged"),
        )
        current_label = F.max(F.when(F.col("unchanged"), F.col("label"))).alias("held")
        new_labels = first_per_key(
            label_weights, ["emp_id"], [-F.col("weight"), "label"], current_label
        )
        if iteration >= COIN_FROM_ITERATION:
            can_update = F.xxhash64("emp_id", F.lit(iteration)) < 0
            new_labels = new_labels.withColumn(
                "label", F.when(can_update, F.col("label")).otherwise(F.col("held"))
            )
        elif iteration % 2 == 0:
            new_labels = new_labels.withColumn("label", F.least("label", "held"))
        labels, unchanged_count = _materialize_and_count(new_labels, F.col("unchanged"))
        if unchanged_count == node_count:
            break
        label_votes = hot_keys.join(
            votes, labels.select(F.col("emp_id").alias("voter"), "label"), "emp_id"
        )
    else:
        raise ConvergenceError(
            f"people still change teams after {max_iterations} iterations"
        )

    sent_totals = contacts.groupBy(F.col("sender").alias("emp_id")).agg(
        *message_rollup_aggs()
    )
    communities = (
        labels.join(sent_totals, "emp_id", "left")
        .fillna(0, ["messages", "flagged"])
        .groupBy("label")
        .agg(
            F.min("emp_id").alias("community_id"),
            F.count("*").alias("members"),
            *message_rollup_aggs(),
        )
        .withColumn("flag_rate", F.try_divide("flagged", "messages"))
    )
    return salted_join(
        labels.select("emp_id", "label"), communities, ["label"], "members", "emp_id"
    ).drop("label")


def _build_weighted_edges(contacts: DataFrame, links_per_shard: int) -> DataFrame:
    """Build edges weighted by their `share` of the sender's messages, sharding those of high-degree senders.

    Every node also gets a zero-weight self-loop. It keeps nodes with no incoming edges in the result and stores the
    node's `shards` and `flagged_sent` counts.
    """
    is_sent = F.col("side") == "SENT"
    nodes = (
        explode_by_participant(contacts)
        .groupBy(F.col("emp_id").alias("sender"))
        .agg(
            F.sum(F.when(is_sent, F.col("messages"))).alias("sent"),
            F.sum(F.when(is_sent, F.col("flagged")).otherwise(0)).alias("flagged_sent"),
            F.count_if(is_sent).alias("links"),
        )
        .withColumn(
            "shards", (F.floor(F.col("links") / links_per_shard) + 1).cast("int")
        )
    )
    shard = F.pmod(F.hash("receiver"), "shards").alias("shard")
    out_edges = salted_join(contacts, nodes, ["sender"], "links", "receiver")
    out_edges = out_edges.select(
        "sender", shard, "receiver", F.expr("messages / sent AS share")
    )
    self_loops = nodes.selectExpr(
        "sender",
        "0 AS shard",
        "sender AS receiver",
        "0D AS share",
        "shards",
        "flagged_sent",
    )
    links = out_edges.unionByName(self_loops, allowMissingColumns=True)
    return links.repartition("sender", "shard").sortWithinPartitions("sender", "shard")


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return explode_by_participant(
        links.select(F.col("high").alias("sender"), F.col("low").alias("receiver"))
    )


def _large_star(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum ID in its neighbourhood, keeping the node as `via`."""
    min_neighbours = nodes.withColumnsRenamed({"emp_id": "via", "lowest": "low"})
    return salted_join(
        links.withColumnRenamed("low", "via"), min_neighbours, ["via"], "degree", "high"
    ).drop("degree")


def _small_star(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum ID among them."""
    min_neighbours = links.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    hot_keys = HotKeys.by_count(
        nodes.withColumnRenamed("emp_id", "high"), ["high"], "degree"
    )
    return (
        hot_keys.join(links, min_neighbours, "via")
        .select(new_high.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def _materialize_and_count(rows: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Materialize `rows` and count those matching `condition` in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, F.count_if(condition).alias("rows")), "iteration"
    )
    return materialized, observation.get["rows"]

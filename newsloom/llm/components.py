"""Connected components of an edge list using the large-star/small-star algorithm (Kiveris et al., 2014).

Each iteration takes two joins, the edge count never grows, and even long chains converge in a few
iterations. Edges are never collected to the driver; the convergence check only needs a count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.llm.corpus import aggregate_by_key, stage


def connected_components(id_pairs: DataFrame) -> DataFrame:
    """Return `node, component_id` for each non-root node of a two-column edge list. The root is the minimum id."""
    directed = id_pairs.select(
        F.greatest(*id_pairs.columns).alias("node"),
        F.least(*id_pairs.columns).alias("parent"),
    )
    edges = _stage_edges(directed)
    while not _is_forest_of_stars(edges):
        edges = _stage_edges(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "component_id")


def with_component(
    df: DataFrame, id_col: str, components: DataFrame, name: str = "component_id"
) -> DataFrame:
    """Add each row's component id as column `name`, defaulting to the row's own id if it is not in `components`."""
    joined = df.join(components.toDF(id_col, name), id_col, "left")
    return joined.select(*df.columns, F.coalesce(name, id_col).alias(name))


def _stage_edges(edges: DataFrame) -> DataFrame:
    return stage(
        edges.filter(F.col("node") != F.col("parent")).distinct(), "component-links"
    )


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return aggregate_by_key(edges, "node", F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    joined = edges.join(
        _get_min_parents(edges).withColumnRenamed("node", "parent"), "parent", "left"
    )
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's minimum parent."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return edges.join(_get_min_parents(edges), "node").select(
        child.alias("node"), F.col("least").alias("parent")
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "id")
    )
    node_stats = endpoints.groupBy("id").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("degree")
    )
    return (
        node_stats.filter((F.col("is_child") == 1) & (F.col("degree") > 1)).count() == 0
    )

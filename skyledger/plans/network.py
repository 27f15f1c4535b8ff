"""The route network: airports as vertices, flight-status records as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.graph import connected_components, hop_distances, weighted_pagerank
from skyledger.operators.records import distinct_records
from skyledger.session import ensure_checkpoint_dir
from skyledger.sources.tables import read_table


def _code(name: str):
    return F.col(name).isNotNull() & (F.col(name) != "")


def route_graph(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(vertices(id), edges(src, dst, w)) of distinct records.

    Airports are the non-empty departure and arrival codes; each record with
    both codes is one unit of weight on its directed edge (self-loops kept).
    Edges are aggregated with partial aggregation, so a busy route does not
    load one task.
    """
    vertices = (
        records.where(_code("departure_icao")).select(F.col("departure_icao").alias("id"))
        .unionByName(records.where(_code("arrival_icao")).select(F.col("arrival_icao").alias("id")))
        .distinct()
    )
    edges = (
        records.where(_code("departure_icao") & _code("arrival_icao"))
        .groupBy(F.col("departure_icao").alias("src"), F.col("arrival_icao").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )
    return vertices, edges


def busiest_departure(edges: DataFrame) -> str | None:
    """The airport with the most outgoing records (ties to the smallest code)."""
    out = edges.groupBy("src").agg(F.sum("w").alias("out"))
    top = out.orderBy(F.col("out").desc(), F.col("src")).select("src").first()
    return None if top is None else top[0]


def _graph(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    records = distinct_records(
        read_table(spark, root, "flight_status", ["page_id", "pos", "departure_icao", "arrival_icao"])
    )
    vertices, edges = route_graph(records)
    return vertices.persist(), edges.persist()


# Entry points taking (spark, data folder) -------------------------------------------


def airport_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """Airports ranked by weighted PageRank over the route network."""
    vertices, edges = _graph(spark, root)
    ensure_checkpoint_dir(spark)
    ranks = weighted_pagerank(vertices, edges).checkpoint(eager=True)
    vertices.unpersist()
    edges.unpersist()
    return ranks.select(F.col("id").alias("icao"), "rank")


def route_components(spark: SparkSession, root: str) -> DataFrame:
    """Each airport's connected part of the (undirected) route network."""
    vertices, edges = _graph(spark, root)
    labels = connected_components(vertices, edges)
    vertices.unpersist()
    edges.unpersist()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("icao"), F.col("label").alias("component"), "component_size"
    )


def hub_hop_distance(spark: SparkSession, root: str) -> DataFrame:
    """Fewest flights from the busiest departure airport to each reachable airport."""
    vertices, edges = _graph(spark, root)
    vertices.unpersist()
    source = busiest_departure(edges)
    if source is None:
        return spark.createDataFrame([], "icao string, hops int")
    reached = hop_distances(edges, source)
    edges.unpersist()
    return reached.select(F.col("id").alias("icao"), F.col("hops").cast("int"))

"""Jobs that write the index in layouts that are cheaper to search: partitioned by cell, compressed or projected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.models import codecs
from casebook.operators.graph import hits_to_edges
from casebook.operators.matrices import matrix_frame
from casebook.operators.search import approximate, cells, exact
from casebook.operators.search.tiles import EXCLUDE_SELF
from casebook.operators.sizing import spread
from casebook.schemas import DIMENSION
from casebook.session import checkpoint
from casebook.sources.vector_index import (
    INDEX,
    resolve_encoder_name,
    get_searchable_rows,
)
from casebook.sources.versions import Version, VersionedFolder


def _write_partitioned_by_cell(version: Version, df: DataFrame) -> None:
    """Write the index partitioned by `cell`. The rebalance hint colocates each cell's rows but splits skewed cells."""
    version.write(INDEX, df.hint("rebalance", "cell"), partition_by="cell")


def cluster_index(index: DataFrame, folder: str, n_cells: int = 64) -> Version:
    """Partition `index` into at most `n_cells` independently readable k-means cells and write their `centres`.

    Adds `cell`, `cell_size` and the squared `distance` to the cell's centroid to every row.
    """
    corpus_df = checkpoint(spread(get_searchable_rows(index, "text")))
    clustering = cells.fit_kmeans(corpus_df, n_cells)
    assigned_df = corpus_df.withColumn(
        "cell", cells.nearest_cell_column(clustering.centres)
    ).withColumns(
        {
            "cell_size": F.lit(clustering.sizes.tolist())[F.col("cell")].cast("long"),
            "distance": cells.distance_to_mean(clustering),
        }
    )
    version = VersionedFolder(index.sparkSession, folder).draft()
    _write_partitioned_by_cell(version, assigned_df)
    centroids_df = matrix_frame(
        index.sparkSession,
        clustering.means,
        "cell",
        "centre",
        cell_size=clustering.sizes,
    )
    version.write("centres", centroids_df.filter(F.col("cell_size") > 0))
    return version.publish(encoder=resolve_encoder_name(index), dimension=DIMENSION)


def build_approximate_index(
    index: DataFrame, folder: str, k: int = exact.NEIGHBOURS
) -> Version:
    """Write `index` partitioned by cell, with the `centres` table and the number of cells to probe per query.

    The output is a drop-in replacement for an exact index in the search and justification jobs.
    Duplicate vectors that rank too low to appear in results are recorded in `surplus_copies`.
    """
    corpus_df = get_searchable_rows(index, "text")
    cell_index = approximate.build_cell_index(corpus_df, k)
    version = VersionedFolder(index.sparkSession, folder).draft()
    _write_partitioned_by_cell(version, cell_index.rows)
    version.write(
        "surplus_copies",
        corpus_df.drop("embedding").exceptAll(
            cell_index.rows.drop("embedding", "cell")
        ),
    )
    version.write(
        "centres",
        matrix_frame(
            index.sparkSession,
            cell_index.centres,
            "row_no",
            "centre",
            cell=cell_index.cells,
        ),
    )
    return version.publish(
        encoder=resolve_encoder_name(index),
        dimension=DIMENSION,
        probes=cell_index.probes,
        k=k,
    )


def write_neighbour_graph(
    index: DataFrame, folder: str, k: int = exact.NEIGHBOURS
) -> Version:
    """Write each indexed payment's approximate `k` nearest neighbours, excluding itself, to `neighbours`."""
    corpus_df = get_searchable_rows(index)
    cell_index = approximate.build_cell_index(corpus_df, k)
    version = VersionedFolder(index.sparkSession, folder).draft()
    version.write(
        "neighbours",
        hits_to_edges(
            approximate.search_cell_index(
                exact.as_queries(corpus_df), cell_index, [EXCLUDE_SELF]
            )
        ),
    )
    return version.publish(
        encoder=resolve_encoder_name(index),
        k=k,
        cells=len(cell_index.cells),
        probes=cell_index.probes,
    )


def compress_index(index: DataFrame, folder: str) -> Version:
    """Write `index` with `packed` vectors, each about a quarter of the original size and independently decodable."""
    packed_df = (
        get_searchable_rows(index, "text", "encoder")
        .withColumn("packed", codecs.packed())
        .drop("embedding")
    )
    version = VersionedFolder(index.sparkSession, folder).draft()
    version.write(INDEX, packed_df)
    return version.publish(
        encoder=resolve_encoder_name(index),
        dimension=DIMENSION,
        format=codecs.PACKED_FORMAT,
    )


def reduce_index(index: DataFrame, folder: str, components: int = 32) -> Version:
    """Write `index` projected onto its top principal `components`, plus the `projection` to apply to queries.

    Texts and full vectors are kept in separate columns that only the second search pass reads.
    """
    corpus_df = get_searchable_rows(index, "text")
    projection = codecs.Projection.fit(corpus_df, components)
    version = VersionedFolder(index.sparkSession, folder).draft()
    projection.write(version)
    version.write(
        INDEX,
        corpus_df.withColumn("projected", projection.apply()).select(
            *corpus_df.columns, "projected.*"
        ),
    )
    return version.publish(
        encoder=resolve_encoder_name(index), dimension=DIMENSION, components=components
    )

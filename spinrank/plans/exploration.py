"""Jobs that explore the latent space of a saved factor model. Bias terms are ignored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from spinrank.functions.columns import DEFAULT_SEED
from spinrank.models.directions import normalize_features
from spinrank.models.factors import read_model
from spinrank.models.taste_map import TasteMap
from spinrank.operators.encoding import TRACK
from spinrank.operators.features import tag_weights
from spinrank.operators.metrics import CUTOFF
from spinrank.runtime import materialize, resolve_output_folder, releases_scratch
from spinrank.search.neighbours import CellSearchConfig
from spinrank.sources import snapshots
from spinrank.sources.tables import read_table


@releases_scratch
def similar_tracks(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    k: int = CUTOFF,
    **search,
) -> DataFrame:
    """Find each track's ``k`` approximate nearest neighbours by cosine, for 'more like this'.

    ``search`` takes the CellSearchConfig options: cell_tracks, max_cells, recall, probes and seed.
    """
    return CellSearchConfig(**search).nearest(
        read_model(spark, data_dir, model_dir, [TRACK]).tracks, k
    )


@releases_scratch
def factor_map(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
    max_side: int = 128,
    steps: int = 15,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a 2D map of tracks and users, with each track's artist and highest-weighted tag.

    The map is fitted on all tracks, using a grid of at most ``max_side`` cells per side, and users
    are projected onto it the same way as tracks. All-zero feature vectors cannot be normalized,
    so their ids get no coordinates.
    """
    model = read_model(spark, data_dir, model_dir)
    vectors = materialize(
        normalize_features(model.vectors.select("kind", "id", "features"))
    )
    tracks = vectors.filter(col("kind") == TRACK)
    taste_map = TasteMap.fit(tracks, model.rank(), max_side, steps, seed)
    coordinates = vectors.withColumn("place", taste_map.place("features")).select(
        "kind", "id", "place.*"
    )

    key_cols = [lit(TRACK).alias("kind"), col("track_id").alias("id")]
    artists = read_table(spark, data_dir, "tracks").select(*key_cols, "artist_name")
    top_tag = F.min(struct(-col("weight"), "tag"))["tag"].alias("tag")
    tags = (
        tag_weights(read_table(spark, data_dir, "track_tags"))
        .groupBy(*key_cols)
        .agg(top_tag)
    )
    labelled = coordinates.join(artists, ["kind", "id"], "left").join(
        tags, ["kind", "id"], "left"
    )
    return snapshots.publish_table(
        resolve_output_folder(spark, out_dir, "factor_map"), "map", labelled
    )

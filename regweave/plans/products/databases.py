"""Motif score databases used for enrichment, and motif-to-TF annotations."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from regweave.execution import materialize, materialize_narrowly
from regweave.figures import with_metrics_from
from regweave.operators import cistromes, genes, rankings
from regweave.operators.databases import ENTRY_KEYS, ScoreDatabase, get_latest_scores
from regweave.operators.intervals import parse_region_names
from regweave.operators.joins import broadcast_if_small
from regweave.operators.tiling import Axis, build_grid
from regweave.plans.products import genome, scoring
from regweave.plans.run import Run, shared

MOTIF_REGION_RENAMES = {"feature": "motif_id", "target": "region_id"}


@shared
def score_rows(run: Run) -> DataFrame:
    renames = {specific: generic for generic, specific in MOTIF_REGION_RENAMES.items()}
    return run.tables.read("motif_scores").withColumnsRenamed(renames)


@shared
def home_rows(run: Run) -> DataFrame:
    if run.settings.regulons.motif_database == "peaks":
        return scoring.peak_database(run, None).entries.withColumn("written_at", lit(0))
    return score_rows(run).where(col("species") == run.settings.home_species)


@shared
def home_motifs(run: Run) -> DataFrame:
    return materialize(home_rows(run).select("feature").distinct())


@shared
def home_targets(run: Run) -> DataFrame:
    return materialize_narrowly(home_rows(run).select("target").distinct())


@shared
def home_regions(run: Run) -> DataFrame:
    """Return the targets that are valid region names, with their parsed coordinates."""
    return parse_region_names(home_targets(run), "target")


@shared
def home_database(run: Run) -> ScoreDatabase:
    return ScoreDatabase(
        *run.together(
            lambda run: materialize(get_latest_scores(home_rows(run), ENTRY_KEYS)),
            home_motifs,
            home_targets,
        )
    )


@shared
def species_databases(run: Run) -> ScoreDatabase:
    """Build a score database for all species using the reference species' motifs and targets.

    Entries are not filtered to these axes, so they may refer to other motifs or targets.
    """
    entries, species, motifs, targets = run.together(
        lambda run: materialize(
            get_latest_scores(score_rows(run), ["species", *ENTRY_KEYS])
        ),
        lambda run: materialize(score_rows(run).select("species").distinct()),
        home_motifs,
        home_targets,
    )
    features = materialize(
        build_grid(Axis(species, ["species"]), Axis(motifs, ["feature"]))
    )
    return ScoreDatabase(entries, features, targets)


def reference_species_rankings(
    run: Run, depth: int | None = None, motifs: DataFrame | None = None
) -> DataFrame:
    """Compute reference species rankings, optionally limited to the top ``depth`` or to ``motifs``.

    Random tie-breaking depends on the species, so it is included to match the all-species rankings.
    """
    database = home_database(run)
    species = lit(run.settings.home_species).alias("species")
    if motifs is not None:
        selected_motifs = materialize(
            database.features.join(motifs, "feature", "left_semi")
        )
        entries = database.entries.join(
            broadcast_if_small(selected_motifs), "feature", "left_semi"
        )
        database = replace(database, entries=entries, features=selected_motifs)
    features = with_metrics_from(
        database.features, database.features.select(species, "*")
    )
    with_species = replace(
        database, entries=database.entries.select(species, "*"), features=features
    )
    if depth is None:
        return rankings.compute_full_rankings(with_species, run.settings.seed).drop(
            "species"
        )
    return rankings.compute_top_rankings(with_species, depth, run.settings.seed).drop(
        "species"
    )


@shared
def promoter_flags(run: Run) -> DataFrame:
    max_distance = run.settings.contrast.promoter_reach
    return materialize(
        genes.flag_promoters(home_regions(run), genome.start_sites(run), max_distance)
    )


@shared
def motif_tfs(run: Run) -> DataFrame:
    annotations = run.tables.read_narrowly("motif_annotations")
    return cistromes.filter_annotations(annotations, run.settings.annotation)


@shared
def listed_motif_tfs(run: Run) -> DataFrame:
    return cistromes.expand_by_annotation_list(motif_tfs(run), run.settings.annotation)

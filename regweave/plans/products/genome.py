"""Intermediate results derived only from the genome and its annotation."""

from pyspark.sql import DataFrame

from regweave.execution import materialize, materialize_narrowly
from regweave.functions.regions import gene_of_region
from regweave.operators import genes, intervals
from regweave.plans.run import Run, shared


@shared
def bed_records(run: Run, kind: str) -> DataFrame:
    return intervals.filter_records_by_kind(run.tables.read("bed_records"), kind)


@shared
def blacklist(run: Run) -> DataFrame:
    return intervals.filter_records_by_kind(
        run.tables.read_narrowly("bed_records"), "blacklist"
    )


@shared
def chromosome_sizes(run: Run) -> DataFrame:
    return intervals.get_chromosome_sizes(run.tables.read_narrowly("bed_records"))


@shared
def validated_records(run: Run, kind: str) -> DataFrame:
    return materialize(
        intervals.validate_records(bed_records(run, kind), chromosome_sizes(run))
    )


@shared
def catalog_regions(run: Run) -> DataFrame:
    """Return the valid catalog regions, each with its unique name as ``target``."""
    valid_records = validated_records(run, "catalog").where("status = 'ok'")
    return valid_records.selectExpr(
        "region_name AS target", *intervals.INTERVAL_COLUMNS
    )


@shared
def gene_regions(run: Run) -> DataFrame:
    """Return the valid gene regions, with their ``region_name`` and their gene as ``target``."""
    valid_records = validated_records(run, "gene_regions").where("status = 'ok'")
    gene = gene_of_region("region_name", run.settings.scoring.gene_pattern)
    return valid_records.select(
        "region_name", gene.alias("target"), *intervals.INTERVAL_COLUMNS
    )


@shared
def start_sites(run: Run) -> DataFrame:
    transcripts = run.tables.read("gene_annotations")
    return materialize_narrowly(genes.start_sites(transcripts, chromosome_sizes(run)))


@shared
def search_windows(run: Run) -> DataFrame:
    return genes.build_search_windows(
        start_sites(run), chromosome_sizes(run), run.settings.search
    )

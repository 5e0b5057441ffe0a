"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last only filter rows and preserve every input
column, regardless of its name. Null text is treated as empty, and empty input produces empty output.

Filters apply to all rows that share a ``doc_id``, with null treated as a single id. Duplicate rows are therefore
kept or dropped together, until :func:`drop_exact_copies` deduplicates them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staymart.llm import jobs
from staymart.llm.corpus import exclude_doc_ids
from staymart.llm.decontamination import build_index
from staymart.llm.exact_dedup import drop_exact_duplicates
from staymart.llm.packing import pack_pieces
from staymart.llm.simhash import find_near_duplicates
from staymart.sources.storage import Folder, checkpoint, get_scratch_root
from staymart.sources.tables import (
    committing,
    current_version,
    is_published,
    next_version,
    read_table,
)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on ``labels``.

    If there are no positive labels, only documents with no words are dropped.
    """
    scores = jobs.train_and_score_quality(docs, read_table(spark, sf_dir, "labels"))
    return exclude_doc_ids(docs, scores.filter(f"score < {jobs.MIN_QUALITY_SCORE}"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each SimHash cluster."""
    return exclude_doc_ids(
        docs, find_near_duplicates(docs).filter("NOT doc_id <=> component_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a ``benchmark`` item, or a shorter item in full."""
    with get_scratch_root(spark).temporary("index") as temp_dir:
        matches = build_index(docs, temp_dir / "word_positions").search(
            read_table(spark, sf_dir, "benchmark"), slop=0
        )
        contaminated_ids = checkpoint(
            matches.filter("size(spans) > 0").select("doc_id")
        )
    return exclude_doc_ids(docs, contaminated_ids)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids``, ``sequence_id`` and ``offset`` in that sequence."""
    return pack_pieces(jobs.build_checksummed_pieces(docs), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet.

    If ``output_dir`` is set, the outputs persist after the application exits. If it already holds outputs built from
    the same input files, the run resumes after the last completed stage.
    """
    folder = (
        _resolve_output_folder(sf_dir, Folder(spark, output_dir))
        if output_dir
        else get_scratch_root(spark).until_exit("stages")
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not (folder / name).exists():
            with committing(folder / name) as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(staging_dir.path)
        docs = spark.read.parquet((folder / name).pattern)
    return docs


def _resolve_output_folder(sf_dir: str, output_root: Folder) -> Folder:
    """Return the current version of ``output_root``, creating a new one if any input file has changed."""
    input_paths = [
        f"{sf_dir}/{name}.parquet" for name in ("documents", "labels", "benchmark")
    ]
    input_files = output_root.spark.read.load(
        input_paths, "binaryFile", recursiveFileLookup=True
    )
    marker_name = f"_inputs_{input_files.selectExpr('bit_xor(xxhash64(path, length, modificationTime))').first()[0]}"
    if not (
        is_published(output_root)
        and (current_version(output_root) / marker_name).exists()
    ):
        next_version(output_root).write_note(marker_name, "")
    return current_version(output_root)

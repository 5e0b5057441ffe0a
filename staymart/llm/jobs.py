"""Jobs that run the corpus operators on the tables in an input folder and report one row per document or piece.

The input tables are ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``, ``quality``), ``benchmark``
(``item_id``, ``text``) and ``pages`` (``page_id``, ``url``). Reports contain checksums instead of texts and ID lists;
call the operators directly to get the content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr, sha2

from staymart.functions import literal, named_exprs
from staymart.llm import packing, quality
from staymart.llm.corpus import select_exact_columns, texts
from staymart.llm.decontamination import build_index, covered_word_count
from staymart.llm.encoding import Encoder
from staymart.llm.exact_dedup import find_exact_duplicates
from staymart.llm.license_rules import MENTION_RULES
from staymart.llm.licenses import scan_licenses
from staymart.llm.simhash import find_near_duplicates
from staymart.llm.suffix_dedup import remove_duplicate_substrings
from staymart.llm.token_counts import count_tokens
from staymart.llm.token_store import write_token_store
from staymart.llm.url_filter import classify_urls
from staymart.llm.url_rules import SITE_PRIORITY, default_rules
from staymart.sources.storage import Folder
from staymart.sources.tables import Outputs, next_version, read_table

SEQUENCE_TOKENS = 2048
STORE_END_ID = 2
PACKING_END_ID = 0
MIN_QUALITY_SCORE = 0.5
# Hold out the labels of a third of the documents from training so they can be used to evaluate the model.
HOLDOUT_CONDITION = "coalesce(crc32(string(doc_id)) % 3 = 1, false)"


def flat_token_counts(
    spark: SparkSession, data_dir: str, end_id: int = 50256, id_bytes: int = 2
) -> DataFrame:
    """Return the position and length of each document in a folder that contains flat token files instead of tables."""
    return count_tokens(Folder(spark, data_dir), end_id, id_bytes)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, the ID of the document to keep, and the SHA-256 of its text."""
    docs = texts(read_table(spark, data_dir, "documents")).withColumn(
        "text_sha256", sha2("text", 256)
    )
    return find_exact_duplicates(docs, carry=["text_sha256"])


def compressed_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write all documents to the ``token_ids`` token store, read it back, and checksum each document's token IDs."""
    folder = next_version(Outputs(spark, output_dir) / "token_ids")
    store = write_token_store(
        read_table(spark, data_dir, "documents"),
        folder,
        Encoder(STORE_END_ID, tokenizer),
    )
    return store.read().select(
        "doc_id",
        "start",
        *named_exprs(n_tokens="length(ids) DIV 4", ids_crc32="crc32(ids)"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack document pieces into training sequences and return the position of each piece."""
    pieces = build_checksummed_pieces(
        read_table(spark, data_dir, "documents"), tokenizer
    )
    return packing.pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the positions of bare MIT, Apache or GPL mentions.

    The bare mentions are the ``base`` detections. They remain in ``labels`` even when a longer match suppresses them,
    whereas ``resolved_labels`` excludes suppressed mentions. ``score`` is the highest confidence among unsuppressed
    detections.
    """
    mention_patterns = ", ".join(literal(rule.pattern) for rule in MENTION_RULES)
    scanned = scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        f"filter(detections, found -> found.rule IN ({mention_patterns})) AS base",
        "filter(detections, found -> NOT found.suppressed) AS accepted",
    )
    summary_cols = named_exprs(
        n_base="bigint(size(base))",
        first_word="array_min(base.start)",
        last_word="array_max(base.start)",
        base_labels=_format_labels("base.label"),
        labels=_format_labels("concat(base.label, accepted.label)"),
        score="coalesce(array_max(accepted.confidence), 0D)",
        resolved_labels=_format_labels("accepted.label"),
    )
    return scanned.select("doc_id", "n_words", *summary_cols)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest ID in its near-duplicate group."""
    groups = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules_file: str | None = None
) -> DataFrame:
    """Return whether each page's URL is allowed, along with the matching site ``rule`` or general ``pattern``.

    ``rules_file`` is the path to a Parquet table of ``host``, ``path``, ``verdict`` and ``priority`` that replaces the
    built-in rules. Rules with a positive priority are treated as site rules.
    """
    rules = spark.read.parquet(rules_file) if rules_file else default_rules(spark)
    classified = classify_urls(read_table(spark, data_dir, "pages"), rules)
    is_site_rule = f"priority >= {SITE_PRIORITY}"
    rule, pattern = named_exprs(
        rule=f"IF({is_site_rule}, rule, NULL)",
        pattern=f"IF({is_site_rule}, NULL, rule)",
    )
    return classified.select("page_id", "host", "path", rule, "verdict", pattern)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier documents, and the SHA-256 of the remaining text."""
    summary_cols = named_exprs(
        n_removed="n_bytes - length(kept)",
        n_spans="bigint(size(removed))",
        kept_sha256="sha2(kept, 256)",
    )
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", *summary_cols
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be high quality, using a model trained without the ``held_out`` labels."""
    scores = train_and_score_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    held_out, predicted = named_exprs(
        held_out=HOLDOUT_CONDITION, predicted=f"int(score >= {MIN_QUALITY_SCORE})"
    )
    return scores.select("doc_id", held_out, "score", predicted)


def benchmark_overlap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``word_positions`` index and report the benchmark passages found in each document.

    ``n_near_items`` counts items that match only with a few words inserted. These do not mark the document as
    ``contaminated``.
    """
    folder = next_version(Outputs(spark, output_dir) / "word_positions")
    index = build_index(read_table(spark, data_dir, "documents"), folder)
    summary_cols = named_exprs(
        n_hit=covered_word_count("spans"),
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
        contaminated="size(spans) > 0",
        n_near_items="bigint(size(array_except(near_item_ids, item_ids)))",
    )
    return index.search(read_table(spark, data_dir, "benchmark")).select(
        "doc_id", "n_words", *summary_cols
    )


def train_and_score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a quality model using the positive ``labels`` outside the holdout set, then score all ``docs``."""
    features = quality.extract_statistics(docs)
    positive_labels = select_exact_columns(labels, "doc_id", "quality").filter(
        f"quality = 1 AND NOT {HOLDOUT_CONDITION}"
    )
    return quality.fit(features, positive_labels).score(features)


def build_checksummed_pieces(
    docs: DataFrame, tokenizer: str | None = None
) -> DataFrame:
    """Split ``docs`` into pieces that fit in a training sequence, with 32-bit token ``ids`` and their ``ids_crc32``."""
    pieces = packing.split_into_pieces(
        docs, Encoder(PACKING_END_ID, tokenizer, id_bytes=4), SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def _format_labels(labels_expr: str) -> str:
    return f"array_join(array_sort(array_distinct({labels_expr})), ',')"

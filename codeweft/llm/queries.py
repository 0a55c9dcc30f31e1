"""Corpus queries with production settings, each taking a Spark session and a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html), each stored
as ``NAME.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeweft.llm.classifier import train_classifier
from codeweft.llm.columns import text_or_empty
from codeweft.llm.filter_audit import audit_filters, compute_document_signals
from codeweft.llm.licences import scan_licences
from codeweft.llm.line_dedup import remove_boilerplate
from codeweft.llm.mixing import mix_sources
from codeweft.llm.neighbours import find_nearest_neighbours
from codeweft.llm.packing import pack_pieces, pack_shuffled
from codeweft.llm.pii import DETECTORS, detect_pii, format_spans
from codeweft.llm.quality_rules import apply_quality_rules
from codeweft.llm.sharding import ShardTree, assign_shards, assign_slots
from codeweft.llm.simhash import find_near_duplicate_groups
from codeweft.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from codeweft.llm.warc import read_archives, resolve_revisits, write_archives
from codeweft.llm.whitening import whiten_embeddings
from codeweft.sources.tables import table_path
from codeweft.storage.location import Location
from codeweft.storage.scratch import ScratchFolder

SEQUENCE_TOKENS = 2048
VOCABULARY_FILE = "word_bpe_49k.json"
NUM_SHARDS = 16
MIN_GOOD_SCORE = 0.3

# DuckDB SQL equivalent of ``texts_without_boilerplate``, using exact counts throughout.
TEXTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH lines AS (
    SELECT source, trim(unnest(string_split(text, chr(10))), E' \t\f\r' || chr(11)) AS line
    FROM documents
), boilerplate AS (
    SELECT line FROM (SELECT DISTINCT * FROM lines WHERE line <> '')
    GROUP BY line HAVING count(*) >= 5
), marked AS (
    SELECT text, line, place,
           trim(line, E' \t\f\r' || chr(11)) IN (SELECT line FROM boilerplate) AS removed
    FROM (
        SELECT text, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT DISTINCT text, string_split(text, chr(10)) AS parts FROM documents)
    )
), cleaned AS (
    SELECT text, count_if(removed) AS n_removed_lines,
           bool_and(removed OR trim(line, E' \t\f\r' || chr(11)) = '') AS is_emptied,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), '') AS rest
    FROM marked GROUP BY text HAVING bool_or(removed)
), judged AS (
    SELECT *, rest IS NULL OR is_emptied AND doc_id = min(doc_id) OVER (PARTITION BY text) AS stays
    FROM documents LEFT JOIN cleaned USING (text)
)
SELECT doc_id, if(stays, text, rest) AS text, lang, source,
       if(stays, n_chars, length(rest)) AS n_chars,
       if(stays, 0, n_removed_lines)::BIGINT AS n_removed_lines
FROM judged
"""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(Location(spark, table_path(data_dir, name)).pattern)


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from every document.

    If a text consists entirely of such lines, one copy is kept unchanged.
    """
    return remove_boilerplate(
        read_corpus_table(spark, data_dir, "documents"), keep_one_copy=True
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours among all embeddings for each ``vec_id`` divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.where(F.col("vec_id") % 20 == 0), k=20
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good, holding out 20% of ids from training."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_corpus_table(spark, data_dir, "labels")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    scored = train_classifier(docs, labels.where(~held_out)).score(docs)
    predicted = (F.col("score") >= MIN_GOOD_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def pack_documents(docs: DataFrame, shuffled: bool = False) -> DataFrame:
    """Tokenize documents with the production vocabulary and pack their pieces into sequences."""
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(VOCABULARY_FILE), SEQUENCE_TOKENS, by_word=True
    )
    return (pack_shuffled if shuffled else pack_pieces)(pieces, SEQUENCE_TOKENS)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in 2048-token training sequences."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents"))


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch with each source weighted by the square root of its size."""
    return mix_sources(read_corpus_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules calibrated for its language."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    labels = read_corpus_table(spark, data_dir, "labels")
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return apply_quality_rules(docs, labels).select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "failed_rules",
        "lang",
        "risk_bound",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the known licences declared in each document."""
    return scan_licences(read_corpus_table(spark, data_dir, "documents"))


def shard_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's placement in 16 shards and its shard after a 17th adds a third region."""
    digests = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
    )
    placements = assign_slots(
        assign_shards(digests, ShardTree.regular(NUM_SHARDS)), digests.columns
    )
    scaled_out_shard = (
        ShardTree.regular(NUM_SHARDS + 1)
        .place(F.col("doc_id"))["shard"]
        .alias("grown_shard")
    )
    strategy = F.lit("key").alias("law")
    return placements.select(
        *digests.columns, strategy, "shard", "slot", scaled_out_shard, "region", "rack"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest for the ``certain`` detectors."""
    with_findings = detect_pii(read_corpus_table(spark, data_dir, "documents"))
    certain_kinds = [detector.kind for detector in DETECTORS if detector.certain]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    return with_findings.select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in certain_kinds
        ),
        F.sha2(format_spans(filter_findings(*certain_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
        F.col("findings.score").alias("scores"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC files, storing duplicate payloads as revisit records."""
    archive_path, quarantine_path = map(
        ScratchFolder(spark).path_for, ("archives", "quarantine")
    )
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_path)
    read_result = read_archives(
        spark, archive_path, with_payloads=False, quarantine=quarantine_path
    )
    return resolve_revisits(read_result.records).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "is_salvaged",
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each of five filters removes per language, at each step of every filter order."""
    signals = compute_document_signals(read_corpus_table(spark, data_dir, "documents"))
    return audit_filters(signals, read_corpus_table(spark, data_dir, "labels"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten each embedding on the top 16 principal components, quantized to steps of 1/64."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return whiten_embeddings(embeddings, components=16, scale=64, offset=1_000_000)

"""Queries that run each corpus operator on a dataset and return one verifiable row per input row.

The dataset directory contains ``documents``, ``labels``, ``embeddings`` and ``pages`` as Parquet.
Vocabulary files are read from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, asc_nulls_last, col, crc32, sha2, size

from millwatch.llm import warc
from millwatch.llm.byte_bpe import decode_to_bytes, encode_texts
from millwatch.llm.embedding_dedup import find_embedding_duplicates
from millwatch.llm.frames import extract_words
from millwatch.llm.language_id import fit_language_model, identify_languages
from millwatch.llm.minhash_dedup import find_near_duplicates
from millwatch.llm.mixing import MixPlan, assign_schedules_round_robin, plan_mix
from millwatch.llm.quality_classifier import fit_quality_model, score_quality
from millwatch.llm.quality_rules import fit_log_ratios, evaluate_quality_rules
from millwatch.llm.substring_dedup import remove_repeated_spans
from millwatch.llm.token_files import read_token_files, write_token_files
from millwatch.session import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"

# Weights at the start, middle and end of training. They begin close together and average 5, 2, 1.
CURRICULUM = ((3, 5, 7), (2, 2.5, 1), (1.5, 1, 0.5))


def vocabulary_path(filename: str) -> str:
    """Return the path to a tokenizer vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a ``CURRICULUM`` mix of 1.5 times the corpus, sampling each document at most twice."""
    return plan_mix(
        docs, assign_schedules_round_robin(docs, CURRICULUM), budget=1.5, max_epochs=2
    )


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds == fold).alias("held_out")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the quality rules, with documents labelled good and not toxic as the trusted set."""
    docs = _table(spark, sf_dir, "documents")
    trusted_docs = _table(spark, sf_dir, "labels").filter(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    )
    return evaluate_quality_rules(docs, fit_log_ratios(docs, trusted_docs))


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    docs = _table(spark, sf_dir, "documents")
    tokenizer_path = vocabulary_path(WORD_TOKENIZER)
    write_token_files(
        docs, output_dir, tokenizer_path, end_id=2, parse_special_tokens=True
    )
    tokens = read_token_files(spark, output_dir, packed=True)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def embedding_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of embeddings with cosine similarity >= 0.9."""
    return find_embedding_duplicates(
        _table(spark, sf_dir, "embeddings"), min_cosine=0.9
    )


EMBEDDING_COMPONENTS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector)
               THEN list_cosine_similarity(a.vector, b.vector) >= 0.9::DOUBLE END),
reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION SELECT r.vec_id, l.other FROM reached r JOIN links l ON l.vec_id = r.other)
SELECT vec_id, (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links,
       min(other) AS component_id, min(other) = vec_id AS kept
FROM reached r GROUP BY vec_id"""


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a language identifier on 75% of the documents and predict every document's language."""
    docs = _table(spark, sf_dir, "documents")
    is_held_out = _in_fold(2, 4)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select("doc_id", is_held_out, "lang_pred", "score", "rejected")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a quality classifier on 80% of the labels and accept documents scoring at least 0.3."""
    docs = _table(spark, sf_dir, "documents")
    is_held_out = _in_fold(0, 5)
    model = fit_quality_model(
        docs, _table(spark, sf_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= 0.3).cast("int").alias("predicted")
    return score_quality(docs, model).select("doc_id", is_held_out, "score", predicted)


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.8 on 4-word shingles."""
    return find_near_duplicates(
        _table(spark, sf_dir, "documents"), shingle_words=4, min_similarity=0.8
    )


NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(1, least(len(words), greatest(len(words) - 3, 1)) + 1),
        lambda i: array_to_string(words[i:i + 3], ' '))) AS shingles
    FROM split),
entries AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM entries a JOIN entries b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other)
SELECT doc_id, len(shingles) AS n_shingles, component_id, component_id = doc_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY 1) USING (doc_id)"""


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read and summarise each record."""
    output_dir = new_scratch_path(spark, "archives")
    records, chunks = warc.build_page_records(
        _table(spark, sf_dir, "pages"), min_revisit_bytes=100
    )
    warc.write_archives(records, chunks, output_dir, date=datetime.now(UTC))
    return warc.payload_summaries(warc.read_archives(spark, output_dir)).select(
        warc.parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.parse_page_id("refers_to").alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = """
SELECT page_id, payload_bytes, payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM (SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
             CASE WHEN strlen(payload) >= 100
                  THEN nullif(min(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
      FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))"""


def curriculum_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count in the standard mix, ordered by first position."""
    mix = standard_mix(_table(spark, sf_dir, "documents"))
    first_positions = mix.draws.groupBy("doc_id").agg(
        F.min("position").alias("first_position")
    )
    columns = (
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "first_position",
    )
    allocations = mix.documents.join(first_positions, "doc_id", "left").select(*columns)
    return allocations.orderBy(asc_nulls_last("first_position"), "doc_id")


def byte_token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document, then hash both the token ids and the decoded bytes."""
    ranks_path = vocabulary_path(BYTE_RANKS)
    return encode_texts(_table(spark, sf_dir, "documents"), ranks_path).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2(decode_to_bytes("ids", ranks_path), 256).alias("decoded_sha256"),
    )


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove every repeated 35-word span from all documents and hash the remaining text."""
    deduplicated = remove_repeated_spans(
        _table(spark, sf_dir, "documents"), window_words=35
    )
    return deduplicated.select(
        "doc_id", "n_removed", extract_words("text").alias("kept")
    ).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )


REPEATED_PASSAGE_REMOVAL_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 33)) AS start,
           unnest(list_transform(range(1, len(words) - 33),
                                 lambda i: array_to_string(words[i:i + 34], ' '))) AS passage
    FROM split),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 35)) AS place
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1)),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place
          FROM split)
    ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)"""

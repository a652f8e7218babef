"""Corpus pipeline that converts raw documents to token ids in training order.

Each stage takes the Spark session, the previous stage's output and the dataset directory. All
stages except the last preserve their input columns, including any extra columns regardless of
name. Every stage accepts an empty DataFrame.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    input_file_block_start,
    input_file_name,
    length,
    monotonically_increasing_id,
    regexp_extract,
    size,
    struct,
    when,
)

from millwatch.llm.byte_bpe import encode_texts
from millwatch.llm.frames import WORD_PATTERN
from millwatch.llm.language_id import fit_language_model, predict_language
from millwatch.llm.minhash_dedup import drop_near_duplicates
from millwatch.llm.mixing import sort_in_training_order
from millwatch.llm.queries import BYTE_RANKS, standard_mix, vocabulary_path
from millwatch.llm.substring_dedup import remove_repeated_spans
from millwatch.session import Materializer, build_session, materialized, working_tables
from millwatch.sources.files import StoragePath


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labeled rows and drop rows that match no known language.

    Null texts and texts without letters are dropped, as are all rows if none is labeled. The filter
    uses only the text, so duplicates and rows with nulls in other columns are kept.
    """
    return docs.filter(~predict_language("text", fit_language_model(docs))["rejected"])


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle similarity), keeping the lowest id per cluster.

    Rows with a null id are dropped. For duplicate ids, the row whose text sorts last is kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, min_similarity=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated 50-word span and drop documents that this leaves without words.

    ``n_chars`` is recomputed for modified texts. Other documents, even null texts, are unchanged.
    Rows with a null id are dropped. For duplicate ids, the row whose text sorts last is kept.
    """
    is_modified = col("n_removed") > 0
    deduped_df = remove_repeated_spans(docs, window_words=50).filter(
        ~is_modified | col("text").rlike(WORD_PATTERN)
    )
    columns = {name: col("original")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = when(is_modified, length("text")).otherwise(
            columns["n_chars"]
        )
    return deduped_df.select(*(column.alias(name) for name, column in columns.items()))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document at most twice using the standard mix, and sort in training order.

    Null is treated as a separate source. Rows with no id or no words are dropped, and ids are
    deduplicated before sampling.
    """
    return sort_in_training_order(docs, standard_mix(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``ids`` for every row, including duplicates.

    A null text has no tokens. Sorting by ``read_order`` restores the stored row order.
    """
    shard = regexp_extract(input_file_name(), r"/part-(\d+)[^/]*$", 1).try_cast("long")
    position_cols = input_file_block_start().alias(
        "split"
    ), monotonically_increasing_id().alias("row")
    indexed_df = docs.select(
        "doc_id",
        "text",
        struct(shard.alias("shard"), *position_cols).alias("read_order"),
    )
    encoded_df = encode_texts(
        indexed_df, vocabulary_path(BYTE_RANKS), carry=["doc_id", "read_order"]
    )
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", n_tokens, "ids", "read_order")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    with working_tables(spark) as materialize:
        return materialized(_run_stages(spark, sf_dir, materialize))


def export_corpus(spark: SparkSession, sf_dir: str, output_dir: str) -> None:
    """Write the output of :func:`run` to a new or empty directory, in training order."""
    StoragePath(spark, output_dir).make_empty_folder()
    with working_tables(spark) as materialize:
        tokens_df = materialize(_run_stages(spark, sf_dir, materialize))
        tokens_df.orderBy("read_order").drop("read_order").write.parquet(
            output_dir, mode="append"
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and export the corpus."""
    parser = ArgumentParser(
        description="Turn raw documents into token ids in training order."
    )
    parser.add_argument("dataset", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="a new or empty folder for the token ids, as Parquet"
    )
    options = parser.parse_args(argv)
    export_corpus(build_session("corpus-pipeline"), options.dataset, options.output)


def _run_stages(
    spark: SparkSession, sf_dir: str, materialize: Materializer
) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    main()

"""Corpus jobs. Each applies one operator to a full table in ``data_dir`` and returns per-row results."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from pairwell.llm.decontamination import benchmark_overlap
from pairwell.llm.html_extraction import extract_main_text
from pairwell.llm.language_id import fit_language_model, identify_language
from pairwell.llm.quality import QualityModel, fit_quality_model, score_quality
from pairwell.llm.secret_scan import ENTROPY_KIND, SECRET_KINDS, scan_secrets
from pairwell.llm.sentence_pieces import encode
from pairwell.llm.simhash import near_duplicate_groups
from pairwell.llm.surrogates import replace_personal_data
from pairwell.llm.token_counts import count_tokens, read_vocabulary
from pairwell.llm.top_k import quantize, top_k

MIN_QUALITY = 0.3
PIECE_MODEL = "piece_bpe_32k.model"
SURROGATE_KEY_SETTING = "spark.pairwell.surrogateSecret"
# This default key is public and makes trial runs reproducible. Set a private key for any corpus that will be shared.
PUBLIC_SURROGATE_KEY = "pairwell"


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the credentials in each document by kind, and list them as ``kind:start:end``.

    ``base_sha256`` hashes only the pattern-matched spans, which do not depend on entropy thresholds or allow-lists.
    """

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_secrets(kind) for kind in SECRET_KINDS if kind != ENTROPY_KIND),
        sha2(
            format_spans(F.filter("secrets", lambda span: span.kind != ENTROPY_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets(ENTROPY_KIND),
    )


def rate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. ``held_out`` flags the 20% of documents excluded from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_quality(
        docs, train_quality_model(docs, read_corpus_table(spark, data_dir, "labels"))
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def pseudonymize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the personal data in each document with surrogates, and count the replaced mentions."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, get_surrogate_key(spark))


def count_word_pieces(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Count each document's words and greedily matched word pieces."""
    docs = read_corpus_table(spark, data_dir, "documents")
    token_counts = count_tokens(
        docs, read_vocabulary(vocabulary_path or default_tokenizer_path())
    )
    return token_counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def search_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Run a top-k search by quantized inner product for each embedding whose id is divisible by ``query_every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(col("embedding")).alias("vector"))
    return top_k(vectors.where(col("vec_id") % query_every == 0), vectors, k)


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text and the DOM path where it was found."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return pages.select("page_id", "url", "text", n_chars, "path", "by_consensus")


def tokenize_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode and decode each document with SentencePiece, and return digests of the token ids and decoded text."""
    return encode_with_digests(
        read_corpus_table(spark, data_dir, "documents"), model_path
    ).drop("ids")


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark, and hash the ids of the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    return benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def detect_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. ``held_out`` flags the 25% of documents excluded from training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, 4)
    )
    model = fit_language_model(docs.where(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def read_corpus_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on all but the held-out fold. A document is trusted if it has a quality label and all its labels are 1."""
    doc_labels = (
        labels.where(~_in_fold(0, 5))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    return fit_quality_model(
        docs.where(~_in_fold(0, 5)), doc_labels.where("quality = 1")
    )


def encode_with_digests(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return ``(doc_id, n_tokens, ids_sha256, decoded_sha256, ids)``. Digests let consumers verify their tokenizer."""
    return encode(docs, model_path or default_tokenizer_path(), round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the pseudonymization key from the Spark config, falling back to the public default."""
    return spark.conf.get(SURROGATE_KEY_SETTING, PUBLIC_SURROGATE_KEY)


def default_tokenizer_path() -> str:
    """Return the path of the SentencePiece model under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)

"""From raw documents to token ids for training: filter, deduplicate, decontaminate, pseudonymize and encode.

Every stage takes the session, the previous stage's output, and the input table directory. All but the last preserve
their input columns, including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from pairwell.llm import jobs
from pairwell.llm.columns import unique_column_name
from pairwell.llm.decontamination import drop_contaminated
from pairwell.llm.quality import score_quality
from pairwell.llm.simhash import drop_near_duplicates
from pairwell.llm.surrogates import replace_personal_data
from pairwell.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on ``labels`` and drop low-scoring documents, including null and blank texts."""
    model = jobs.train_quality_model(
        docs, jobs.read_corpus_table(spark, sf_dir, "labels")
    )
    score_col = unique_column_name(docs, "score")
    return (
        score_quality(docs, model, output=score_col)
        .where(col(score_col) >= jobs.MIN_QUALITY)
        .drop(score_col)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which ``benchmark`` passages make up at least 5% of the words."""
    return drop_contaminated(docs, jobs.read_corpus_table(spark, sf_dir, "benchmark"))


def use_surrogates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymize personal data and update ``n_chars`` where the text changes. No rows are dropped."""
    count_col = unique_column_name(docs, "n_replaced")
    replaced = replace_personal_data(docs, jobs.get_surrogate_key(spark), count_col)
    n_chars = when(col(count_col) > 0, length("text")).otherwise(col("n_chars"))
    return replaced.withColumn("n_chars", n_chars).drop(count_col)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, SentencePiece ``ids``, token count and digests. Null text yields no ids."""
    return jobs.encode_with_digests(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("personal_data", use_surrogates),
    ("sentence_pieces", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet in shared storage."""
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

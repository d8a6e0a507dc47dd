"""Pipeline that turns raw documents into packed training sequences using `vendaval.llm`.

Each stage consumes the full output of the previous one. All but the last preserve the input columns.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendaval.llm import jaccard, language, mixing, packing, queries, repeats, tables
from vendaval.sources.inputs import read_input
from vendaval.sources.scratch import materialize_with_cleanup


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the documents' labels and drop low-confidence documents."""
    return language.filter_by_language_score(docs, language.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return jaccard.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte passage that occurs more than once, and drop documents left blank."""
    wrapped_df = tables.wrap_columns(docs, {"doc_id": F.col("doc_id")})
    deduped_df = repeats.remove_repeats(
        wrapped_df, whole_characters=True, text_column="row.text"
    )
    text = F.col("kept").cast("string")
    row = (
        F.col("row")
        .withField("text", text)
        .withField("n_chars", F.length(text).cast("long"))
    )
    return (
        deduped_df.filter(text.rlike(mixing.WORD_PATTERN))
        .select(row.alias("row"))
        .select("row.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source's documents to match its target weight."""
    weights = mixing.cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    wrapped_df = tables.wrap_columns(
        docs, {"doc_id": F.col("doc_id"), "source": F.col("source")}
    )
    plan = mixing.mix_sources(wrapped_df, weights, size=mixing.word_count("row.text"))
    return mixing.expand_mix_plan(plan).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents into pieces and assign each an offset in a 4,096-token sequence."""
    return packing.pack_pieces(queries.training_pieces(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing each as Parquet in shared storage."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(
            partial(stage, spark, docs, sf_dir), tables.store
        )
    return docs

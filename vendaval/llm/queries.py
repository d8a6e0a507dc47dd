"""Run the corpus operators with production settings on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendaval.llm import (
    backoff,
    extraction,
    jaccard,
    language,
    mixing,
    neighbors,
    packing,
    range_join,
    repeats,
    sharding,
    tokens,
)
from vendaval.sources.inputs import read_input

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SHARDS = 40
ROW_OVERHEAD_BYTES = 16
FOLDS, HELD_OUT_FOLD = 4, 2
QUERY_ID_STEP = 20


def remove_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 200-byte substrings and return per-document removal statistics."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return repeats.remove_repeats(docs).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "spans",
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix the size of the corpus."""
    docs = read_input(spark, data_dir, "documents")
    doc_sizes = docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    weights = mixing.cyclic_weights(docs, SOURCE_WEIGHTS)
    plan_df = mixing.mix_sources(doc_sizes, weights, size=F.col("size"))
    sampled_words = (F.size("positions") * F.col("size")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "positions"
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's sequence and offset."""
    pieces = training_pieces(read_input(spark, data_dir, "documents"))
    return packing.pack_pieces(pieces.drop("ids"))


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize `docs` into pieces with the production tokenizer and add a token id checksum."""
    tokenizer = tokens.tokenizer_file(TOKENIZER)
    pieces = tokens.token_pieces(docs, tokenizer, END_OF_DOCUMENT_ID, word_by_word=True)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 40 shuffled shards of roughly equal byte size."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    size = F.octet_length(text_bytes) + ROW_OVERHEAD_BYTES
    return sharding.assign_shards(docs, SHARDS, size=size).select(
        "doc_id",
        "size",
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on all but the held-out fold."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    docs = read_input(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", fold.eqNullSafe(HELD_OUT_FOLD).alias("held_out")
    )
    model = language.fit_language_model(docs.filter(~F.col("held_out")))
    predictions_df = language.identify_languages(docs, model)
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.8 on 5-word shingles."""
    return jaccard.near_duplicate_groups(read_input(spark, data_dir, "documents"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram language model."""
    return backoff.score_documents(read_input(spark, data_dir, "documents"))


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = read_input(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted_df = extraction.extract_main_text(
        pages, extraction.fit_token_weights(pages)
    )
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def find_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding itself."""
    embeddings = read_input(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    return neighbors.search(neighbors.build_index(embeddings), queries)


def group_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label using a cosine similarity threshold of 0.93."""
    embeddings = read_input(spark, data_dir, "embeddings")
    return range_join.near_duplicate_vectors(embeddings, label_column="label")

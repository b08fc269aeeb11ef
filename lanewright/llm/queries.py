"""Queries that run each operator on its full table in a corpus directory, with standard settings.

Large outputs, such as token ids, are reduced to counts and hashes for easy comparison.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    crc32,
    expr,
    flatten,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from lanewright.llm.bpe import encode_and_decode, encode_without_shuffle
from lanewright.llm.chat import format_conversations, extract_loss_texts, parse_turns
from lanewright.llm.frames import in_fold, read_table
from lanewright.llm.jaccard import cluster_by_jaccard
from lanewright.llm.language_model import score_texts, train_language_model
from lanewright.llm.packing import split_into_pieces, pack_pieces
from lanewright.llm.secrets import BASE_RULES, find_secrets
from lanewright.llm.toxicity import score_toxicity, train_toxicity
from lanewright.llm.vector_dedup import cluster_embeddings
from lanewright.llm.vector_search import quantize_embeddings, top_k
from lanewright.llm.wrappers import extract_articles


def near_copy_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster near-duplicate documents whose three-word shingles have Jaccard similarity >= 0.9."""
    return cluster_by_jaccard(
        read_table(spark, corpus_dir, "documents"), width=3, threshold=0.9
    )


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score all documents with a language model trained on an 80% split."""
    documents = read_table(spark, corpus_dir, "documents")
    held_out = in_fold(1)
    model = train_language_model(documents.where(~held_out))
    return score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def token_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Encode and decode every document, then hash the token ids and the decoded text."""
    return encode_and_decode(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        _sha256(expr("replace(btrim(to_json(ids), '[]'), ',', ' ')")).alias(
            "ids_sha256"
        ),
        _sha256(col("decoded")).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packing_plan(read_table(spark, corpus_dir, "documents"))


def packing_plan(documents: DataFrame) -> DataFrame:
    """Return each document piece's placement and the CRC-32 of its little-endian 32-bit ids."""
    pieces = split_into_pieces(encode_without_shuffle(documents))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score all documents with a toxicity classifier trained on 80% of the labels."""
    documents = read_table(spark, corpus_dir, "documents")
    held_out = in_fold(0)
    model = train_toxicity(
        documents, read_table(spark, corpus_dir, "labels").where(~held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def near_copy_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings with cosine similarity >= 0.9."""
    return cluster_embeddings(
        read_table(spark, corpus_dir, "embeddings"), threshold=0.9
    )


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of each whose id is divisible by 100."""
    vectors = quantize_embeddings(read_table(spark, corpus_dir, "embeddings"))
    return top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and parse them back, then count and hash the turns and loss text."""
    formatted = col("formatted")
    # Hashing needs each conversation in one partition, so both aggregations can share one shuffle.
    segments = format_conversations(turns.repartition("conv_id")).select(
        "conv_id",
        length(formatted).alias("chars"),
        struct(
            "segment",
            parse_turns(formatted).alias("turns"),
            extract_loss_texts(formatted, col("loss_spans")).alias("loss"),
        ).alias("read"),
    )
    conversations = segments.groupBy("conv_id").agg(
        sort_array(collect_list("read")).alias("read"),
        F.sum("chars").alias("formatted_chars"),
    )
    parsed_turns = flatten("read.turns")
    loss_text = array_join(flatten("read.loss"), "")
    lines = transform(
        parsed_turns, lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    return conversations.select(
        "conv_id",
        size(parsed_turns).cast("bigint").alias("n_turns"),
        _sha256(array_join(lines, "")).alias("turns_sha256"),
        length(loss_text).cast("bigint").alias("loss_chars"),
        _sha256(loss_text).alias("loss_sha256"),
        "formatted_chars",
    )


def secret_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """List the secrets in every document, with counts and a hash of the base rule matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        _sha256(format_spans(filter_spans(*base_kinds))).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def page_articles(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    articles = extract_articles(read_table(spark, corpus_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("bigint"))


def _sha256(text: Column) -> Column:
    return sha2(text, 256)

"""One job per operator: read its table, apply it to every row, return a compact result.

Texts, spans and token ids are reduced to counts and digests, so that results
of two runs, or of two engines, can be compared row by row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultkit.llm import (
    byte_encoding,
    language_id,
    near_dedup,
    packing,
    passage_dedup,
    piece_encoding,
    secret_scan,
    token_alignment,
    toxicity,
    url_filter,
    vector_dedup,
    vector_search,
)


def _read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in each document: counts per kind, all spans, and their digest."""
    found = secret_scan.scan(_read(spark, source_dir, "documents").select("doc_id", "text"), out="found")
    spans = F.array_join(F.transform("found", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def document_pieces(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Number and digest of each document's SentencePiece ids, and the digest of the text they decode to."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_encoding.encode_documents(_read(spark, source_dir, "documents"), piece_encoding.PieceModel.load(path))


def document_tokens(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Number and digest of each document's byte-level BPE ids, and the digest of the text they decode to."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return byte_encoding.encode_documents(_read(spark, source_dir, "documents"), byte_encoding.ByteModel.load(path))


def aligned_tokens(spark: SparkSession, source_dir: str, model_path: str | None = None, pieces_path: str | None = None) -> DataFrame:
    """How each document's byte-level BPE tokens and SentencePiece tokens cover one another."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    model = byte_encoding.ByteModel.load(model_path or os.path.join(folder, "byte_bpe_50k.json"))
    return token_alignment.align_documents(_read(spark, source_dir, "documents"), model,
                                           pieces_path or os.path.join(folder, "piece_bpe_32k.model"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of each document, by models of the three quarters of the labelled documents that aren't held out."""
    docs = _read(spark, source_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = language_id.train(docs.where(~held_out))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
                        F.col("lang_rejected").alias("rejected"))


def packed_sequences(spark: SparkSession, source_dir: str, ranks_path: str | None = None) -> DataFrame:
    """All documents in as few sequences of 2048 tokens as found: where each piece lies."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack(packing.token_pieces(_read(spark, source_dir, "documents"), path))


def document_toxicity(spark: SparkSession, source_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of each document, learned from the two thirds of the labelled documents that aren't held out."""
    docs = _read(spark, source_dir, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    labels = _read(spark, source_dir, "labels").select("doc_id", "toxic")
    network = toxicity.train(docs, labels.where(~held_out))
    return toxicity.score(docs, network, out="score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_dedup.components(_read(spark, source_dir, "documents"), words=2)


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest embeddings found for every fiftieth one."""
    return vector_search.nearest(_read(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page may be used, by its URL and its aliases."""
    return url_filter.judge(_read(spark, source_dir, "pages"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document, and how many go because a window of 35 words with them occurs elsewhere."""
    return passage_dedup.digests(_read(spark, source_dir, "documents"))


def embedding_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.93."""
    return vector_dedup.components(_read(spark, source_dir, "embeddings"))

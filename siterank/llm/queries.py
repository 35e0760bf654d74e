"""The corpus operators applied to whole tables of a folder, with production settings."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siterank.llm import chat, decontaminate, languages, licenses, neighbours, ngrams, repeats, secrets
from siterank.llm import near_duplicates as copies
from siterank.llm import sentencepiece as pieces
from siterank.llm import token_files, vector_codes
from siterank.session import work_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds, a digest and all spans."""
    found = secrets.scan_versions(_table(spark, folder, "documents"),
                                  ledger=work_folder(spark, "secret-ledger"))
    kinds = [rule.kind for rule in secrets.BASE_RULES]
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(secrets.spans_text(base), 256).alias("base_sha256"),
        secrets.spans_text(F.col("spans")).alias("spans"),
    )


def conversation_events(conversations: DataFrame) -> DataFrame:
    """One complete message per row of ``conversations``; rows of one turn stay apart."""
    same_turn = F.row_number().over(
        chat.Window.partitionBy("conv_id", "turn").orderBy("role", "text"))
    return conversations.select(
        "conv_id", F.struct("turn", same_turn.alias("n")).alias("message_id"),
        F.col("turn").alias("seq"), F.lit("message").alias("kind"), "role", "text")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Every conversation rendered, with digests of what can be read back from it."""
    rendered = chat.render(chat.final_messages(conversation_events(conversations)))
    read = rendered.select(
        "conv_id", chat.formatted(F.col("segments")).alias("formatted"),
        chat.trained_text(F.col("segments")).alias("loss"),
    ).withColumn("turns", chat.read_turns(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.license_notices(_table(spark, folder, "documents"))


def _digest(items: Column) -> Column:
    return F.sha2(F.array_join(items, ","), 256)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in passages shared with the benchmark."""
    found = decontaminate.contamination(_table(spark, folder, "documents"),
                                        _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        _digest(F.col("items")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs; one of each is kept."""
    found = copies.near_duplicates(_table(spark, folder, "documents"), width=2, percent=80)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _share(id_col: str, parts: int) -> Column:
    """The part of ``parts`` that a row falls into by its id."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % parts


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probabilities of every document; a seventh of them is held out of the training."""
    held_out = _share("doc_id", 7) == 2
    scored = ngrams.score_texts(_table(spark, folder, "documents"), training=~held_out)
    return scored.withColumn("held_out", held_out)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a fifth of them is held out of the training."""
    documents = _table(spark, folder, "documents")
    held_out = _share("doc_id", 5) == 0
    langs, weights = languages.learn_languages(documents.where(~held_out))
    return languages.predict_languages(documents, langs, weights).withColumn("held_out", held_out)


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that repeat."""
    return repeats.repeated_spans(_table(spark, folder, "documents"))


def tokenizer_file(name: str) -> str:
    """A file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenizer_model() -> str:
    """The SentencePiece model of that folder."""
    return tokenizer_file("piece_bpe_32k.model")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to."""
    vocabulary = pieces.load_vocabulary(tokenizer_model())
    encoded = pieces.encode(_table(spark, folder, "documents"), vocabulary)
    return pieces.decode(encoded, vocabulary).withColumn("n_tokens", F.size("token_ids"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tokens of all documents to compressed files; where each one stands in them."""
    read = token_files.compressed_tokens(
        _table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"),
        work_folder(spark, "token-files"))
    return read.select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as eight codes, its error and that of all vectors with its label."""
    coded, books = vector_codes.compress_vectors(_table(spark, folder, "embeddings"))
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))

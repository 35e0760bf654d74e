"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the one before kept and returns documents;
the last returns token ids. Stages can be run one by one, with their results
stored in between, or all together with ``run``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siterank.llm import decontaminate, languages, near_duplicates, secrets, sentencepiece
from siterank.llm.queries import tokenizer_model
from siterank.session import materialize, work_folder

# The number of a stored row, where ids may be missing or repeated.
ROW = "_row"


def _by_row(docs: DataFrame) -> DataFrame:
    """Each text with its whole row in the place of an id."""
    return docs.select(F.struct(*docs.columns).alias("doc"), "text")


# Above this probability the network's language replaces the given one.
SURE_LANGUAGE = 0.9


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognizable language; correct and complete the languages.

    Null texts and texts without letters go. The given language stays only where the
    network is unsure. If no document names its language, none can be learned and all stay.
    """
    langs, weights = languages.learn_languages(docs)
    if not langs:
        return docs
    found = docs.withColumn("_found", languages.language(F.col("text"), langs, weights)).where(
        F.col("_found.lang_pred") != languages.UNKNOWN)
    given = F.when(F.col("_found.score") < SURE_LANGUAGE, F.col("lang"))
    return found.withColumn("lang", F.coalesce(given, "_found.lang_pred")).select(docs.columns)


def _flagged(rows: DataFrame, wanted: DataFrame, number: Column) -> DataFrame:
    """Add ``_wanted``: whether the row's ``number`` is one of ``wanted``; texts stay where they are.

    Every task gets one bit per number, in blocks of 32,768.
    """
    block, place = F.bitmap_bucket_number(number), F.bitmap_bit_position(number)
    marks = wanted.groupBy(block.alias("_block")).agg(F.bitmap_construct_agg(place).alias("_marks"))
    byte = F.conv(F.hex(F.substring("_marks", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bit = F.getbit(byte, (place % 8).cast("int")) == 1
    return rows.join(F.broadcast(marks), block == F.col("_block"), "left").select(
        *rows.columns, F.coalesce(bit, F.lit(False)).alias("_wanted"))


def _only_rows(numbered: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of ``numbered`` whose number is in ``rows``."""
    return _flagged(numbered, rows, F.col(ROW)).where("_wanted").select(numbered.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates.

    Rows are numbered and stored first, so those with repeated or null ids are grouped like
    any other; a null id counts as the largest. Null and empty texts stay.
    """
    path = work_folder(spark, "numbered-documents")
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    groups = near_duplicates.near_duplicates(numbered, id_col=ROW).select(ROW, "component_id")
    smallest = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    kept = numbered.select(ROW, "doc_id").join(groups, ROW).groupBy("component_id").agg(
        F.min_by(ROW, smallest).alias(ROW))
    return _only_rows(numbered, kept).select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark.

    Every row is judged by its own text, whatever its id. Null and empty texts stay.
    """
    found = decontaminate.contamination(
        _by_row(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col="doc")
    return found.where("n_hit = 0").select("doc.*")


# Texts with secrets are told to all tasks by this many bits, 16 MB.
SECRET_MARKS = 1 << 27


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; null texts stay null.

    Only texts with secrets, and the few that share a bit with one, are shuffled to
    meet their findings.
    """
    found = secrets.scan_versions(docs, work_folder(spark, "secret-ledger"))
    # Findings belong to a text, so rows with a repeated or null id get their own.
    spans = materialize(found.where(F.size("spans") > 0).select(
        F.col("blob").alias("_blob"), F.col("spans").alias("_spans")).dropDuplicates(["_blob"]))
    blob = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    marked = _flagged(docs.withColumn("_blob", blob), spans,
                      F.pmod(F.xxhash64("_blob"), F.lit(SECRET_MARKS)))
    clean = marked.where("not _wanted")
    joined = clean.unionByName(marked.where("_wanted").join(spans, "_blob", "left"), allowMissingColumns=True)
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(
        secrets.redact(F.col("text"), F.col("_spans")))
    return joined.withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast("long")).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document; null and empty texts have none."""
    return sentencepiece.encode(docs, sentencepiece.load_vocabulary(tokenizer_model()))


STAGES = [
    ("language", keep_languages),
    ("near-duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_copies),
    ("secrets", redact_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, storing what each one keeps."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_folder(spark, "corpus")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)

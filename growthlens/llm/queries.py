"""The operators applied to a folder of tables, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.llm import alignment, chat, contamination, language, leaks, licenses, markup, minhash, packing, quality, tokenfiles, vectors
from growthlens.session import bound_batches, scratch_dir

#: Parts of the labelled documents: one in five is held out of every fit.
FOLDS = 5


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder; its rows reach Python in small batches from now on."""
    return bound_batches(spark).read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(id_col: str = "doc_id"):
    """Whether a document belongs to the part that no classifier learns from."""
    return F.crc32(F.col(id_col).cast("string")) % FOLDS == 0


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Format whole-message rows by turn and describe each conversation as read back from the output."""
    events = conversations.select("conv_id", "turn", F.lit(0).alias("seq"), F.lit("message").alias("kind"), "role", "text")
    out = chat.format_conversations(chat.fold_events(events)).withColumn("turns", chat.parse_formatted(F.col("formatted")))
    out = out.withColumn("learnt", chat.learnt_text(F.col("formatted"), F.col("loss_spans")))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def good_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Documents fit for training (good and not toxic) and unfit ones, less those held out."""
    labels = table(spark, folder, "labels").where(~held_out())
    return labels.select("doc_id", F.expr("int(quality = 1 and coalesce(toxic, 0) = 0)").alias("good"))


def run_score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the labels that aren't held out."""
    docs = table(spark, folder, "documents")
    return quality.score_quality(docs, quality.fit_quality(docs, good_labels(spark, folder)))


def run_identify_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from the labelled documents that aren't held out."""
    docs = table(spark, folder, "documents")
    model = language.fit_languages(docs.where(~held_out()))
    found = language.identify_language(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def run_pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in training sequences of 4,096 tokens."""
    return pack_documents(table(spark, folder, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def run_extract_text(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every page."""
    return markup.extract_text(table(spark, folder, "pages"))


def run_near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return vectors.near_duplicate_vectors(table(spark, folder, "embeddings"))


def run_find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document, and whether they contaminate it."""
    found = contamination.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    items = F.sha2(F.array_join("item_ids", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), items.alias("items_sha256"), "contaminated", "spans")


def run_write_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as binary token files and read each document's tokens back."""
    target = scratch_dir(spark, "token-files")
    tokenfiles.write_token_files(table(spark, folder, "documents"), target, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return tokenfiles.read_token_files(spark, target).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def run_find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.find_licenses(table(spark, folder, "documents"))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents and the one of each group to keep."""
    return minhash.near_duplicates(table(spark, folder, "documents"))


def run_find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, with a new ledger of scanned texts."""
    docs = table(spark, folder, "documents")
    found = leaks.scan_versions(docs, f"{scratch_dir(spark, 'secret-ledger')}/ledger", path_cols=("doc_id",))

    def places(findings):
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    def of(*kinds):
        return F.filter("findings", lambda f: f["kind"].isin(*kinds))

    base = [rule.kind for rule in leaks.BASE_RULES]
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(places(of(*base)), 256).alias("base_sha256"), places(F.col("findings")).alias("spans"))


def run_align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public vocabularies correspond in every document."""
    docs = table(spark, folder, "documents")
    return alignment.align_tokenizers(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")).documents

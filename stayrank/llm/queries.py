"""The operators applied to whole tables: each function takes the session and the source folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrank.llm.embeddings import near_duplicate_vectors
from stayrank.llm.identifiers import KINDS, find_identifiers
from stayrank.llm.infilling import fill_in_middle
from stayrank.llm.line_frequency import quality_verdicts
from stayrank.llm.packing import pack_documents
from stayrank.llm.pieces import decode_pieces, encode_pieces
from stayrank.llm.repeats import remove_repeats
from stayrank.llm.simhash import simhash_groups
from stayrank.llm.token_files import read_token_files, write_token_files
from stayrank.llm.toxicity import fit_toxicity, score_toxicity
from stayrank.llm.url_filter import Rule, hosts_named, judge_urls
from stayrank.session import new_run_folder


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints of 4-word shingles are within 4 bits."""
    return simhash_groups(_table(spark, source_dir, "documents"), shingle_words=4, radius=4)


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove every word inside a 20-word run that started earlier; show what is left as a digest."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs, window=20, layout=False).select(
        "row.doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word and repetition counts of every document, and whether the quality rules keep it."""
    return quality_verdicts(_table(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.coalesce(F.size("removed_lines"), F.lit(0)).alias("n_removed_lines"))


def personal_identifiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document holds e-mail and IP addresses, card and phone numbers, disguised ones included."""
    found = find_identifiers(_table(spark, source_dir, "documents").select("doc_id", "text"))
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(number: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == number)).cast("long").alias(f"n_{KINDS[number]}")

    return found.select(
        "row.doc_id", *map(count, range(len(KINDS))),
        F.sha2(listed(F.filter("spans", lambda s: s["plain"])), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def tokenizer_file(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token files, read the files back and show what each document holds there."""
    folder = new_run_folder(spark, "token-files")
    write_token_files(_table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), folder, end_id=2)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    pieces = pack_documents(_table(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json"), 2048, end_id=0)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link all embeddings with a cosine of 0.9 or more and keep one of each group."""
    return near_duplicate_vectors(_table(spark, source_dir, "embeddings"), threshold=0.9)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of all documents; a fifth of the labelled ones, chosen by checksum, is held out from learning."""
    docs, labels = _table(spark, source_dir, "documents").select("doc_id", "text"), _table(spark, source_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_toxicity(docs, labels.filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def sentencepiece_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode all documents with a SentencePiece model, decode the ids and tell whether the text came back."""
    docs, model = _table(spark, source_dir, "documents"), tokenizer_file("piece_bpe_32k.model")
    decoded = decode_pieces(encode_pieces(docs, model), model)
    back = decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.crc32("ids").alias("ids_crc32"), F.xxhash64("text").alias("decoded"))
    source = docs.select("doc_id", F.xxhash64("text").alias("source")).distinct()
    return back.join(source, "doc_id").select("doc_id", "n_tokens", "ids_crc32", (F.col("decoded") == F.col("source")).alias("restored"))


def infilling_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rearrange all documents for fill-in-the-middle training and rebuild each from what was made of it."""
    return fill_in_middle(_table(spark, source_dir, "documents"), write_text=False)


URL_RULES = [
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
]
#: A host named so offers gambling, pills, adult content or advertising.
BLOCKED_WORDS = ["ads", "adult", "bet", "bets", "betting", "casino", "pills", "poker", "porn", "sex", "viagra", "xxx"]


def judged_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page by its url: by a written rule, else by the list of hosts with a telling name."""
    pages = _table(spark, source_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES, hosts_named(pages, BLOCKED_WORDS))

"""The corpus operators applied to whole tables: ``(spark, root) -> DataFrame``.

``root`` is the folder that holds ``documents``, ``pages``, ``labels``,
``benchmark`` and ``conversations`` as Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.llm.chat_format import format_chats
from ticketflow.llm.decontamination import find_leaks
from ticketflow.llm.exact_dedup import exact_duplicates
from ticketflow.llm.language import identify_language, learn_profiles
from ticketflow.llm.licenses import scan_licenses
from ticketflow.llm.mixing import mix_sources
from ticketflow.llm.near_dedup import near_duplicates
from ticketflow.llm.prefix_trie import conversation_paths, prefix_trie, regrouped
from ticketflow.llm.quality import score_quality
from ticketflow.llm.secret_scan import scan_secrets
from ticketflow.llm.token_alignment import align_tokens
from ticketflow.llm.token_files import read_tokens, write_tokens
from ticketflow.llm.tokens import tokenizer_folder
from ticketflow.llm.url_filter import filter_urls
from ticketflow.session import new_run_folder

#: Weights that sources take in turn, by name.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of the sources takes, with each source's target."""
    return mix_sources(_table(spark, root, "documents"), SOURCE_WEIGHTS)


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Documents with the same text; of each group the newest, with the largest id, stays."""
    return exact_duplicates(_table(spark, root, "documents"), keep="largest")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document. Good documents are labelled of good quality and not toxic."""
    good = ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int")
    return score_quality(_table(spark, root, "documents"), _table(spark, root, "labels").select("doc_id", good.alias("label")))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices in every document."""
    return scan_licenses(_table(spark, root, "documents"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document. The places of known forms are given as a digest, to compare scans by."""
    found = scan_secrets(_table(spark, root, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("known", 256).alias("base_sha256"), "spans")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked."""
    return filter_urls(_table(spark, root, "pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items that documents hold."""
    return find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document. A fifth of the documents is held out from learning, to measure accuracy on."""
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    profiles = learn_profiles(docs.where(~held_out))
    return identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), profiles).drop("text")


def rendered_chats(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation with legal turns, rendered for training."""
    return format_chats(_table(spark, root, "conversations"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates(_table(spark, root, "documents"), words=2)


def conversation_trie(spark: SparkSession, root: str) -> DataFrame:
    """The prefix trie of conversations that share openings: every five consecutive ids begin with up to eight turns of the first."""
    paths = conversation_paths(_table(spark, root, "conversations"))
    return prefix_trie(regrouped(paths, 5, F.crc32(F.col("conv_id").cast("string")) % 9))


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place and length in new token files, with a checksum of the ids read back from them."""
    folder = new_run_folder(spark, "stored_tokens")
    write_tokens(_table(spark, root, "documents"), folder, f"{tokenizer_folder()}/byte_bpe_50k.json", end_id=2)
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    folder = tokenizer_folder()
    return align_tokens(_table(spark, root, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")

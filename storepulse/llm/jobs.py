"""Corpus jobs: each applies one operator to a whole table in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm import bpe, language, lattice, lines, main_text, mixing, near_duplicates, phrases, ranking, repeats, search, warc
from storepulse.llm.shared import read_table
from storepulse.session import prepare, run_folder


def documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, "documents").select("doc_id", *columns)


def page_archive_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back from them."""
    folder = run_folder(prepare(spark), "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    records = warc.read_archives(spark, folder, payloads=False)
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).cast("long")
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", F.coalesce("payload_digest", "digest").alias("payload_digest"),
        F.col("type").alias("record_type"), page("refers_to").alias("refers_to"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten embeddings with the highest inner product for every hundredth embedding."""
    vectors = search.whole_vectors(read_table(prepare(spark), data_dir, "embeddings"))
    return search.top_k(vectors, vectors.filter("vec_id % 100 = 0"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, learned without the held-out third of them."""
    docs = documents(spark, data_dir, "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    prototypes = language.learn_prototypes(docs.filter(~held_out))
    found = language.identify_language(docs.select("doc_id", "text"), prototypes)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their word pairs."""
    return near_duplicates.near_duplicates(documents(spark, data_dir, "text"), words=2)


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the strings of 100 bytes that occur earlier in the corpus."""
    kept = repeats.remove_repeats(documents(spark, data_dir, "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document after lines that earlier documents hold are dropped."""
    cleaned = lines.drop_repeated_lines(documents(spark, data_dir, "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    texts = main_text.main_texts(read_table(prepare(spark), data_dir, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2, 3 in turn, takes from each document."""
    return mixing.mix_sources(documents(spark, data_dir, "source", "text").select("doc_id", "source", "text"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the bytes they decode to, as digests."""
    tokens = bpe.decode(bpe.encode(documents(spark, data_dir, "text")))
    return tokens.select(
        "doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with the same label and a cosine of at least 0.93."""
    return lattice.near_vectors(read_table(prepare(spark), data_dir, "embeddings"))


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of two or three words that hold together best in each language."""
    return phrases.collocations(documents(spark, data_dir, "lang", "text"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their terms."""
    return ranking.rank_documents(documents(spark, data_dir, "text"), read_table(spark, data_dir, "benchmark"))

"""The corpus operations, each over the whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.decontamination import contamination
from flowlens.llm.fingerprints import edit_robustness
from flowlens.llm.licenses import license_notices
from flowlens.llm.line_dedup import without_shared_lines
from flowlens.llm.packing import pack_documents
from flowlens.llm.phrases import collocations
from flowlens.llm.pieces import with_pieces
from flowlens.llm.quality import document_quality
from flowlens.llm.sharding import interleaved_shards
from flowlens.llm.similarity import near_duplicates
from flowlens.llm.tables import passing_folder
from flowlens.llm.token_files import ids_crc32, read_token_files, write_token_files
from flowlens.llm.tokens import tokenizer_file
from flowlens.llm.toxicity import fit as fit_toxicity
from flowlens.llm.toxicity import toxicity

#: Documents less likely to be good than this are rejected.
KEPT_PROBABILITY = 0.5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens: one row per piece."""
    pieces = pack_documents(
        _table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2
    )
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token ids in ORC files, summed up per document from the files."""
    files = f"{passing_folder(spark, 'tokens')}/orc"
    documents = _table(spark, folder, "documents")
    write_token_files(documents, files, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return read_token_files(spark, files).select(
        "doc_id", "start", "n_tokens", ids_crc32("tokens").alias("ids_crc32")
    )


def mixed_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to eight shards of equal row counts and equal mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, folder, "documents").select(
        "doc_id", "source",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return interleaved_shards(rows, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source",
    )


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that five or more of them hold."""
    kept = without_shared_lines(_table(spark, folder, "documents"), min_docs=5, min_chars=40, counts=True)
    return kept.select(
        "doc_id", "n_lines", "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"),
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the share of their words that benchmark items hold."""
    found = contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"].cast("string"))))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "contaminated",
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents scored for toxicity; one in three is held out from learning."""
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_toxicity(documents, _table(spark, folder, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity(documents, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their probability of being good, and whether to keep them."""
    judged = document_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return judged.select(
        "doc_id", "source", "lang", "quality.evidence", "quality.site", "quality.probability",
        (F.col("quality.probability") >= KEPT_PROBABILITY).alias("keep"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, of the same texts with half of them edited, and their likeness."""
    return edit_robustness(_table(spark, folder, "documents")).select(
        "doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next",
    )


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their licence notices; ``license`` is the most similar one's, or null."""
    documents = _table(spark, folder, "documents")
    found = documents.select("doc_id", license_notices(documents).alias("notices"))
    best = F.array_max(F.transform("notices", lambda n: F.struct(n["dice"], n["license"])))
    return found.select(
        "doc_id", best["license"].alias("license"), best["dice"].alias("dice"),
        F.size("notices").alias("n_notices"), "notices",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the group of near-duplicates that each belongs to."""
    return near_duplicates(_table(spark, folder, "documents"), percent=80, width=5)


def piece_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded by a merge-type piece vocabulary and decoded again, as digests."""
    coded = with_pieces(_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def word_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Per language, the 2000 phrases of all documents whose words belong together most."""
    return collocations(_table(spark, folder, "documents"), least=30, top=2000)

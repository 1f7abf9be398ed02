"""Predefined corpus jobs that read ``<name>.parquet`` tables from a single directory."""

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.llm.byte_bpe import TOKEN_IDS, BytePairCodec, encode_text_column
from clickrank.llm.chat_layouts import normalize_turns
from clickrank.llm.chat_template import FORMATTED, LOSS_SPANS, ChatTemplate
from clickrank.llm.example_pages import generate_example_pages
from clickrank.llm.main_text import extract_main_text, fit_block_tree
from clickrank.llm.neighbours import VEC_ID, VectorIndex
from clickrank.llm.packing import pack_documents
from clickrank.llm.quality_classifier import fit_quality_model, compute_text_statistics
from clickrank.llm.quality_rules import (
    apply_rules,
    calibrate_rules,
    compute_text_counts,
)
from clickrank.llm.texts import DOC_ID, TEXT
from clickrank.llm.token_files import read_token_files, write_token_files
from clickrank.llm.tokens import DocumentTokenizer, vocabulary_path
from clickrank.llm.toxicity import fit_toxicity_model
from clickrank.llm.workers import make_arrow_udf
from clickrank.operators.lookup import look_up
from clickrank.runtime.scratch import store, new_temporary_path

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
END_ID = 2

# Every Nth vector is used as a query in the nearest-neighbour search.
QUERY_SPACING = 50

# Toxic documents are mild by default, moderate at 3+ distinct abusive words, and severe at 6+.
SEVERITY_STEPS = (3, 6)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def word_tokenizer() -> DocumentTokenizer:
    """Load the tokenizer used for token files and sequence packing."""
    return DocumentTokenizer.from_file(vocabulary_path(WORD_VOCABULARY), END_ID)


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by cosine similarity."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    queries = embeddings.filter(F.col(VEC_ID) % QUERY_SPACING == 0)
    return VectorIndex.build(embeddings).neighbours(queries)


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    tree = fit_block_tree(generate_example_pages(spark))
    articles = extract_main_text(read_table(spark, sf_dir, "pages"), tree)
    return articles.select(
        "page_id", "url", TEXT, F.length(TEXT).cast("long").alias("n_chars")
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality.

    A third of the documents are marked ``held_out``, and their labels are excluded from training.
    """
    held_out = F.crc32(F.col(DOC_ID).cast("string")) % 3 == 1
    features = compute_text_statistics(read_table(spark, sf_dir, "documents"))
    model = fit_quality_model(
        features, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    return model.score(features).select(
        DOC_ID, held_out.alias("held_out"), "score", "predicted"
    )


def toxicity_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's expected severity and grade, from 0 (non-toxic) to 3 (severe)."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    model = fit_toxicity_model(docs, labels, severity_steps=SEVERITY_STEPS)
    return model.score(docs).select(DOC_ID, "expected_severity", "grade", "toxic")


def token_file_checksums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip all documents through Simple-8b files and return their positions and checksums."""
    path = new_temporary_path(spark, "token-files")
    write_token_files(read_table(spark, sf_dir, "documents"), path, word_tokenizer())
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return read_token_files(spark, path).select(DOC_ID, "start", "n_tokens", checksum)


def _sha256(strings: pa.Array) -> pa.Array:
    return pa.array(
        [hashlib.sha256(text.as_buffer()).hexdigest() for text in strings], pa.string()
    )


def byte_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip each document through byte-level BPE and hash its token ids and decoded text."""
    codec = spark.sparkContext.broadcast(
        BytePairCodec.from_file(vocabulary_path(BYTE_VOCABULARY))
    )

    def decode_and_hash(encoded: pa.Array) -> pa.Array:
        ids = encoded.field(TOKEN_IDS)
        ids_csv = pc.binary_join(ids.cast(pa.list_(pa.string())), ",")
        digests = map(_sha256, (ids_csv, codec.value.decode(ids)))
        return pa.StructArray.from_arrays(
            [ids.value_lengths().cast(pa.int64()), *digests], names
        )

    names = ["n_tokens", "ids_sha256", "decoded_sha256"]
    schema = "{} long, {} string, {} string".format(*names)
    digest_udf = make_arrow_udf(spark, decode_and_hash, schema)
    result = digest_udf(encode_text_column(spark, codec)).alias("result")
    return (
        read_table(spark, sf_dir, "documents")
        .select(DOC_ID, result)
        .select(DOC_ID, "result.*")
    )


def _compute_digests(turns: Column, loss_text: Column) -> Column:
    lines = F.transform(
        turns, lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    return F.struct(
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
    )


def compute_chat_digests(
    records: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format JSON chats (``conv_id``, ``part``, ``record``), parse them back and hash the result.

    Each part is formatted independently, and single-part conversations are hashed before the
    shuffle. Text is shuffled only for multi-part conversations, because partial SHA-256 digests
    cannot be merged. Records with a null id are treated as parts of one conversation.
    """
    part_counts = records.groupBy("conv_id").agg(F.count("*").alias("n_parts"))
    multipart_chats = store(part_counts.filter(F.col("n_parts") > 1), "long-chats")
    with_counts = look_up(
        records.select("conv_id", "part", "record"), multipart_chats, ["conv_id"]
    )
    is_single_part = F.isnull("n_parts") & F.isnotnull("conv_id")

    formatted = F.col(FORMATTED)
    turns = template.parse(formatted).alias("turns")
    loss_text = template.learned_text(formatted, F.col(LOSS_SPANS)).alias("learned")
    parts = template.format(normalize_turns(with_counts)).select(
        "conv_id",
        F.when(is_single_part, _compute_digests(turns, loss_text)).alias("digests"),
        F.when(~is_single_part, F.struct("part", turns, loss_text)).alias("piece"),
        F.length(formatted).alias("chars"),
    )
    chats = parts.groupBy("conv_id").agg(
        F.max("digests").alias("digests"),
        F.sort_array(F.collect_list("piece")).alias("pieces"),
        F.sum("chars").alias("formatted_chars"),
    )
    multipart_digests = _compute_digests(
        F.flatten("pieces.turns"), F.array_join("pieces.learned", "")
    )
    with_digests = chats.withColumn("digests", F.coalesce("digests", multipart_digests))
    return with_digests.select("conv_id", "digests.*", "formatted_chars")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each chunk's position and checksum."""
    chunks = pack_documents(read_table(spark, sf_dir, "documents"), word_tokenizer())
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        DOC_ID, "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts and rule results, using thresholds calibrated per language."""
    counts = compute_text_counts(read_table(spark, sf_dir, "documents"))
    results = apply_rules(
        counts, calibrate_rules(counts, read_table(spark, sf_dir, "labels"))
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select(
        DOC_ID, *metric_columns, "base_failed", "kept", "failed_rules"
    )

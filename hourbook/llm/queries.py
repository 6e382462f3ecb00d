"""Jobs that run each operator with its production settings on a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, size

from hourbook.folders import new_shared_path
from hourbook.jobs import job
from hourbook.llm.bpe import Tokenizer, encode_and_decode
from hourbook.llm.corpus import ROW_KEY, in_fold, read_corpus_table
from hourbook.llm.embeddings import find_similar_vectors
from hourbook.llm.language import fit_language_model, identify_languages
from hourbook.llm.minhash import find_near_duplicates
from hourbook.llm.packing import plan_batches
from hourbook.llm.quality_rules import evaluate_document_quality
from hourbook.llm.ranking import (
    best_drop_share,
    apply_quantile_threshold,
    fit_ranker,
    preference_pairs,
    with_strength,
)
from hourbook.llm.urls import ALLOW, BLOCK, apply_url_rules
from hourbook.llm.warc import (
    deduplicate_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from hourbook.llm.winnowing import remove_repeated_lines
from hourbook.operators.lineage import materialise, create_scratch_folder

URL_RULES = [
    ("com/", ALLOW),
    ("example.com/en/", BLOCK),
    ("www.example.com/en/", ALLOW),
    ("net/es/", BLOCK),
    ("net/fr/", BLOCK),
]
_URL_RULES_TABLE = f"(VALUES {', '.join(map(str, URL_RULES))}) AS rules (rule, verdict)"

URL_VERDICTS_SQL = f"""
WITH places AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), winners AS (
    SELECT host, path, arg_max(rule, length(rule)) AS rule, arg_max(verdict, length(rule)) AS verdict
    FROM places JOIN {_URL_RULES_TABLE}
      ON ends_with('.' || host, '.' || split_part(rule, '/', 1)) AND starts_with(path, substr(rule, instr(rule, '/')))
    GROUP BY host, path
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict FROM places LEFT JOIN winners USING (host, path)
"""


@job
def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with a model trained on 75% of them. The rest are flagged as held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = fit_language_model(docs.filter(~held_out))
    return identify_languages(
        docs.select("doc_id", held_out.alias("held_out"), "text"), model
    ).drop("text")


@job
def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a ranker trained on 80% of the labels. The rest are flagged as held out.

    The threshold is the quantile that best fits the training labels, and a document at the threshold scores 0.3.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold(0, 5)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scored = materialise(
        with_strength(docs, fit_ranker(preference_pairs(docs, labels))).drop("text")
    )
    return apply_quantile_threshold(
        scored, best_drop_share(scored, labels), score_at_cut=0.3
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        col("kept").cast("int").alias("predicted"),
        "strength",
    )


@job
def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's number of neighbours with cosine similarity of at least 0.95, and its cluster."""
    return find_similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))


@job
def archive_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives deduplicated by payload, then read them back and list the records.

    The archives are written to the new directory `archive_dir`, which defaults to a new path in the shared folder.
    """
    staging_dir = create_scratch_folder(spark)
    output_dir = archive_dir or new_shared_path(spark)
    write_archives(read_corpus_table(spark, data_dir, "pages"), staging_dir)
    deduplicate_archives(spark, staging_dir, output_dir)
    records = resolve_revisits(read_archives(spark, output_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


@job
def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest rule in `URL_RULES` that matches its URL. Unmatched pages are allowed."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, spark.sql(f"SELECT * FROM {_URL_RULES_TABLE}")).drop(
        "url"
    )


@job
def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen runs of lines removed, and which runs were removed."""
    return remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


@job
def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a bucket, batch and slot to every document sequence, counting words as tokens."""
    return plan_batches(read_corpus_table(spark, data_dir, "documents"))


@job
def token_round_trip(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return its token count and digests of the token ids and decoded text.

    `vocabulary` is the path to a `tokenizer.json` file. If omitted, the default file in TOKENIZER_DIR is used.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_and_decode(docs, Tokenizer.from_file(vocabulary)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


@job
def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs with a Jaccard similarity of at least 75% over five-word shingles."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents")).drop(
        *ROW_KEY
    )


@job
def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document is long enough, not repetitive, and not an outlier for its language and source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = evaluate_document_quality(
        read_corpus_table(spark, data_dir, "documents")
    )
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "distance")

"""Queries that run each corpus operator on a dataset's full tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import recipe
from panelcast.llm.jaccard_join import JaccardJoin
from panelcast.llm.language import LanguageModel
from panelcast.llm.lexical_search import rank_documents
from panelcast.llm.nearest import top_k_inner_products
from panelcast.llm.simhash import HammingJoin, as_hex, compute_simhashes
from panelcast.llm.suffix_dedup import remove_repeats
from panelcast.llm.token_files import read_token_files, write_token_files
from panelcast.llm.tokenizing import tokenizer_path
from panelcast.llm.toxicity import ToxicityModel
from panelcast.llm.url_templates import (
    longest_matching_rule,
    extract_host,
    classify_urls,
    extract_path,
)
from panelcast.sources.folders import new_run_folder
from panelcast.sources.tables import read_table

QUANTIZATION_STEPS = 256
QUERY_ID_STEP = 50
NEIGHBOURS = 5
MATCHES_PER_ITEM = 10
MAX_HAMMING_DISTANCE = 3


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word count in the mix, with its source's size and target."""
    return recipe.build_mix_plan(read_table(spark, sf_dir, "documents"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantize embeddings to integers and find the top 5 inner products for every 50th id."""

    def quantize(value: Column) -> Column:
        # Round down while preserving NaN and infinity, which ``floor`` does not.
        scaled = value.cast("double") * QUANTIZATION_STEPS
        return F.rint(scaled) - (F.rint(scaled) > scaled).cast("double")

    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", F.transform("embedding", quantize).alias("embedding")
    )
    queries = vectors.where(F.col("vec_id") % QUERY_ID_STEP == 0)
    neighbours = top_k_inner_products(vectors, queries, NEIGHBOURS)
    return neighbours.withColumn("score", F.col("score").try_cast("long"))


def token_file_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus to token files and return each document's offset, length and checksum."""
    output_dir = new_run_folder(spark, "token_files")
    docs = read_table(spark, sf_dir, "documents")
    write_token_files(
        docs, output_dir, tokenizer_path(recipe.TOKENIZER_FILE), recipe.EOS_TOKEN_ID
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return per-document removal counts and output digests."""
    deduped = remove_repeats(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    n_removed = F.aggregate(
        "removed.length", F.lit(0).cast("long"), lambda acc, n: acc + n
    )
    return deduped.select(
        "doc_id",
        (F.length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.array_size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences of the allowed lengths."""
    return recipe.build_training_sequences(read_table(spark, sf_dir, "documents"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify every page as allowed or blocked.

    URL templates are learned from two label sources. Pages blocked by a rule are labelled bad. Any
    other page whose path ends in a labelled document's id is bad if that document is toxic or low
    quality.
    """
    labels = (
        read_table(spark, sf_dir, "labels")
        .groupBy("doc_id")
        .agg(
            F.bool_or(F.greatest(F.col("quality") == 0, F.col("toxic") == 1)).alias(
                "is_poor"
            )
        )
    )
    doc_id = F.regexp_extract(extract_path("url"), r"/([0-9]+)[^/0-9]*/?$", 1).try_cast(
        "long"
    )
    pages = read_table(spark, sf_dir, "pages").select(
        "page_id", "url", doc_id.alias("doc_id")
    )
    labelled = pages.where(F.col("doc_id").isNotNull()).join(labels, "doc_id", "left")
    pages = labelled.unionByName(
        pages.where(F.col("doc_id").isNull()), allowMissingColumns=True
    )
    rule = longest_matching_rule(
        extract_host("url"), extract_path("url"), recipe.URL_RULES
    )
    is_bad = F.when(rule["verdict"] == "block", True).otherwise(F.col("is_poor"))
    return classify_urls(pages, is_bad, recipe.URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language with a model fitted on the 75% training split."""
    docs = read_table(spark, sf_dir, "documents")
    model = LanguageModel.fit(docs.where(~_is_holdout()))
    return docs.select("doc_id", model.identify("text").alias("found")).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.likeness",
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of documents with 5-word shingle Jaccard similarity >= 0.75."""
    return JaccardJoin(read_table(spark, sf_dir, "documents")).classes()


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's toxicity with a model fitted on the training split's labels."""
    docs = read_table(spark, sf_dir, "documents")
    model = ToxicityModel.fit(
        docs, read_table(spark, sf_dir, "labels").where(~_is_holdout())
    )
    return docs.select(
        "doc_id", _is_holdout().alias("held_out"), model.score("text").alias("score")
    ).withColumn("predicted", (F.col("score") >= recipe.TOXICITY_THRESHOLD).cast("int"))


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    docs, items = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return rank_documents(docs, items, MATCHES_PER_ITEM)


def simhash_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and its connected component at Hamming distance <= 3."""
    join = HammingJoin(
        compute_simhashes(read_table(spark, sf_dir, "documents")), MAX_HAMMING_DISTANCE
    )
    return join.classes().withColumn("fingerprint", as_hex("fingerprint"))


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2

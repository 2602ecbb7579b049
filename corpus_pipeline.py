"""Corpus preprocessing pipeline from raw documents to packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages except the last return only the columns of ``documents``. Every stage processes texts without
truncation, accepts nulls in any column, and returns an empty DataFrame for empty input.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import recipe
from panelcast.llm.jaccard_join import JaccardJoin
from panelcast.llm.language import LanguageModel
from panelcast.llm.mixing import apply_mix
from panelcast.llm.suffix_dedup import remove_repeats
from panelcast.llm.token_files import (
    fill_sequences,
    read_token_files,
    write_token_files,
)
from panelcast.llm.tokenizing import tokenizer_path
from panelcast.llm.toxicity import ToxicityModel
from panelcast.sources.folders import new_run_folder, save_table
from panelcast.sources.tables import read_table

logger = logging.getLogger(__name__)

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Drop texts that are null, contain no letters or match none of the labelled languages.

    Similarity is normalized for text length, so short texts are not penalized. Rows with a null
    ``lang`` are excluded from training but are filtered like any other row.

    If no ``model`` is given, one is fitted on ``docs``. If no row has a label, no language can be
    rejected, so all texts containing a letter are kept and a warning is logged.
    """
    model = model or LanguageModel.fit(docs)
    if not model.languages:
        logger.warning(
            "No document has a language label, so none is rejected for its language"
        )
        return docs.select(COLUMNS).where(F.col("text").rlike(r"\p{L}"))
    similarity = model.identify("text")["likeness"]
    return docs.select(COLUMNS).where(similarity >= recipe.MIN_LANGUAGE_SIMILARITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster.

    Identical rows are deduplicated and rows with a null ID are dropped. Null or blank texts never
    match another document.
    """
    representatives = (
        JaccardJoin(docs).classes().where(F.col("doc_id") == F.col("component_id"))
    )
    return (
        docs.select(COLUMNS)
        .join(representatives.hint("merge"), "doc_id", "left_semi")
        .distinct()
    )


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier passages, dropping rows with a null ID or no remaining text."""
    cleaned = remove_repeats(docs.select(COLUMNS)).where(F.col("text") != "")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target source weights.

    Upsampled rows keep their ID, and null is treated as a source of its own. Rows with a null ID or
    no words are never sampled.
    """
    return apply_mix(
        docs.select(COLUMNS), recipe.build_mix_plan(docs.dropna(subset=["doc_id"]))
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences. Null or empty text is one EOS token."""
    return recipe.build_training_sequences(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    run_dir = new_run_folder(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), f"{run_dir}/{name}")
    return docs


def export(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str,
    language_model: LanguageModel | None = None,
) -> DataFrame:
    """Write training data to a new ``output_dir`` and return the sequences with their token ``ids``.

    Toxic texts are filtered out first, using a model fitted on the ``labels`` table. Each stage then
    writes to a subdirectory of the same name, and the token files for the texts referenced by
    ``packing`` are written to ``tokens``.

    Raises ``ValueError`` if the corpus has no language labels and no fitted ``language_model`` is
    given.
    """
    docs = read_table(spark, sf_dir, "documents")
    language_model = language_model or LanguageModel.fit(docs)
    if not language_model.languages:
        raise ValueError(
            "No document has a language label; pass a model that was fitted elsewhere"
        )
    toxicity = ToxicityModel.fit(docs, read_table(spark, sf_dir, "labels")).score(
        "text"
    )
    docs = save_table(
        docs.where(toxicity < recipe.TOXICITY_THRESHOLD), f"{output_dir}/toxicity"
    )

    stages = dict(
        STAGES, language_id=partial(keep_known_languages, model=language_model)
    )
    outputs = {}
    for name, stage in stages.items():
        docs = outputs[name] = save_table(
            stage(spark, docs, sf_dir), f"{output_dir}/{name}"
        )
    sampled_ids = outputs["source_mix"].select("doc_id")
    tokens_dir = f"{output_dir}/tokens"
    texts = outputs["repeated_passages"].join(
        sampled_ids.hint("merge"), "doc_id", "left_semi"
    )
    write_token_files(
        texts, tokens_dir, tokenizer_path(recipe.TOKENIZER_FILE), recipe.EOS_TOKEN_ID
    )
    return fill_sequences(outputs["packing"], read_token_files(spark, tokens_dir))

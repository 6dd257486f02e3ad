"""Jobs with the signature ``(spark, data_dir)`` that run the operators over the full tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    crc32,
    length,
    lit,
    monotonically_increasing_id,
    nullifzero,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from flowwarden.llm import (
    decontamination,
    extraction,
    line_dedup,
    minhash,
    mixing,
    pii,
    quality,
    secrets,
    toxicity,
)
from flowwarden.llm.graph_search import find_nearest_neighbours
from flowwarden.llm.neighbour_graph import build_graph
from flowwarden.sources.tables import read_table
from flowwarden.workspace import checkpoint


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", spread=True)


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``benchmark`` table and split its items into questions and answers."""
    return decontamination.split_items(read_table(spark, data_dir, "benchmark"))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the ``labels`` table, excluding the 20% holdout set."""
    return toxicity.train(
        _read_documents(spark, data_dir),
        read_table(spark, data_dir, "labels").filter(~_is_held_out()),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to 150% of the corpus, cycling through source weights 3, 1 and 2, with at most two copies per document.

    Returns each document's ``size`` in words, its source's size and ``target``, its sampled word count (``taken``) and
    its number of ``copies``. Copies are counted per row, even for duplicate or null ids.
    """
    sizes = mixing.compute_document_sizes(_read_documents(spark, data_dir))
    rates = mixing.compute_sampling_rates(sizes)
    sizes = checkpoint(sizes.withColumn("row_no", monotonically_increasing_id()))
    copy_counts = (
        mixing.resample(sizes, rates)
        .groupBy("row_no")
        .agg(F.max("copy").alias("copies"))
    )
    return (
        mixing.with_rates(sizes, rates)
        .join(copy_counts, "row_no", "left")
        .fillna({"copies": 0})
        .withColumn("taken", col("size") * col("copies"))
        .select("doc_id", "size", "source_size", "target", "taken", "copies", "source")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a test item from the ``benchmark`` table.

    Returns each document's ``contaminated`` flag, matched item count, and maximum score and overlaps (0 if no match).
    """
    docs = _read_documents(spark, data_dir)
    metric_cols = "score", "question_overlap", "answer_overlap"
    leaks = (
        decontamination.find_leaks(docs, read_benchmark_items(spark, data_dir))
        .groupBy("doc_id")
        .agg(
            count("*").alias("n_items"),
            *(F.max(name).alias(name) for name in metric_cols),
        )
    )
    return (
        docs.select("doc_id")
        .join(leaks, "doc_id", "left")
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            "n_items",
            *metric_cols,
        )
        .fillna(0, ["n_items", *metric_cols])
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main ``text`` of every page, and count its code points as ``n_chars``."""
    pages = extraction.extract_text(read_table(spark, data_dir, "pages", spread=True))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping one occurrence of each.

    Returns each document's remaining ``text`` and its number of removed lines (``n_removed``).
    """
    docs = line_dedup.remove_repeated_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    return docs.select(
        "doc_id", "text", size("removed_lines").cast("long").alias("n_removed")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively cluster documents that share 80% of their word bigrams, keeping the first of each cluster."""
    return minhash.find_near_duplicates(
        _read_documents(spark, data_dir), minhash.MinHash(shingle_words=2)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a lexicon trained on the labelled documents that are not ``held_out``.

    Returns each document's ``score`` from 0 to 1, ``predicted`` label (1 if ``score >= 0.5``) and matched ``terms``.
    """
    toxicity_col = toxicity.score_toxicity(train_toxicity_model(spark, data_dir))
    scored = (
        _read_documents(spark, data_dir)
        .select("doc_id", toxicity_col.alias("verdict"))
        .select("doc_id", "verdict.*")
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    terms = concat_ws(",", "terms").alias("terms")
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, terms
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose id is a multiple of 20.

    Searches all embeddings and returns the neighbour's ``vec_id`` and ``score`` for each query and ``rank``.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_graph(embeddings), embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality from 0 to 1 without manual labels. ``kept`` is true if ``score >= 0.5``."""
    docs = _read_documents(spark, data_dir)
    scored = docs.select(
        "doc_id", F.round(quality.quality(quality.train(docs)), 4).alias("score")
    )
    return scored.withColumn("kept", col("score") >= 0.5)


def _build_span_report(
    docs: DataFrame, spans: DataFrame, kinds: Sequence[str], sort_cols: Sequence[str]
) -> DataFrame:
    """Report per-kind counts and a hash of each document's ``by_rule`` spans, plus all its spans as kind:start:end."""
    kind_rank = coalesce(
        nullifzero(array_position(lit(list(kinds)), col("kind"))), lit(len(kinds) + 1)
    )
    span = struct(*sort_cols, concat_ws(":", "kind", "start", "end").alias("text"))
    by_rule = col("by_rule")

    def concat_spans(span_col: Column) -> Column:
        return array_join(sort_array(collect_list(span_col))["text"], ",")

    counts = {f"n_{kind}": count_if(by_rule & (col("kind") == kind)) for kind in kinds}
    agg_exprs = counts | {
        "base": concat_spans(when(by_rule, span)),
        "spans": concat_spans(span),
        "n_added": count_if(~by_rule),
    }
    summary = spans.withColumn("listed", kind_rank).groupBy("doc_id")
    summary = summary.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    return (
        docs.select("doc_id")
        .join(summary, "doc_id", "left")
        .fillna(dict.fromkeys([*counts, "n_added"], 0) | {"base": "", "spans": ""})
        .select(
            "doc_id",
            *counts,
            sha2("base", 256).alias("base_sha256"),
            "spans",
            "n_added",
        )
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find email and IP addresses, card and phone numbers, and other identifiers that appear in the same contexts.

    Returns each document's rule match counts and hash, all ``spans`` sorted by kind and start, and ``n_added``.
    """
    docs = _read_documents(spark, data_dir)
    return _build_span_report(
        docs, pii.find_personal_data(docs), [*pii.RULES], ["listed", "start"]
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find password assignments, access keys, long hexadecimal strings and other high-entropy strings.

    Returns each document's rule match counts and hash, all ``spans`` sorted by start and kind, and ``n_added``.
    """
    docs = _read_documents(spark, data_dir)
    spans = secrets.find_secrets(docs).withColumn(
        "by_rule", col("kind") != secrets.ENTROPY
    )
    return _build_span_report(docs, spans, [*secrets.RULES], ["start", "listed"])

"""Plans that apply the corpus operators to the tables in a data directory (see ``SCHEMAS``)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    expr,
    get,
    lit,
    posexplode,
    regexp_replace,
    sha2,
    trim,
)

from fourmill.functions.literals import double_array
from fourmill.llm.chat_audit import digest_conversations
from fourmill.llm.chat_windows import format_conversations
from fourmill.llm.collocations import mine_collocations, top_collocations
from fourmill.llm.corpus import deduplicate_by_id
from fourmill.llm.decontamination import flag_contaminated
from fourmill.llm.exact_duplicates import group_exact_duplicates
from fourmill.llm.fuzzy_lines import remove_similar_lines
from fourmill.llm.language import fit_language_filters
from fourmill.llm.mixing import assign_round_robin_weights, mix_sources
from fourmill.llm.near_duplicates import group_near_duplicates
from fourmill.llm.quality import QualityModel, fit_quality_model
from fourmill.llm.substrings import remove_repeated_passages
from fourmill.llm.toxicity import fit_toxicity_model
from fourmill.llm.whitening import fit_whitening
from fourmill.sources.scratch import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

# Classification threshold: scores at or above this value predict label 1.
DECISION_SCORE = 0.3


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return a predicate for rows in ``fold``, assigning folds by the CRC32 of ``doc_id``."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    prediction = fit_language_filters(docs.where(~held_out)).identify("text")
    predictions_df = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return predictions_df.select("doc_id", "held_out", "guess.*")


def texts_without_similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line in the corpus."""
    return remove_similar_lines(read(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    return group_near_duplicates(read(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage."""
    return flag_contaminated(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def repeated_passage_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed by passage deduplication and hash the remaining words."""
    deduplicated = remove_repeated_passages(read(spark, data_dir, "documents"))
    normalized_text = trim(regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the SHA-256 digest of its text."""
    docs = read(spark, data_dir, "documents")
    digest_sql = "sha2(coalesce(text, ''), 256) AS text_sha256"
    digests = deduplicate_by_id(docs, "text").selectExpr("doc_id", digest_sql)
    return group_exact_duplicates(docs).join(digests, "doc_id")


def standard_mix(docs: DataFrame) -> DataFrame:
    """Sample 150% of the words with round-robin source weights 3, 1, 2 and at most two copies."""
    return mix_sources(
        docs, assign_round_robin_weights(docs, (3, 1, 2)), budgets=[1.5], max_copies=2
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    mix = standard_mix(read(spark, data_dir, "documents"))
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 25% of the labels from training."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    labels = (
        read(spark, data_dir, "labels")
        .where(~held_out)
        .selectExpr("doc_id", "toxic AS label")
    )
    return _predict_held_out(
        docs, held_out, fit_toxicity_model(docs, labels).score("text")
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit a quality model, holding out 20% of the labels from training."""
    labels = read(spark, data_dir, "labels").where(~in_fold(5, 0))
    docs = read(spark, data_dir, "documents")
    return fit_quality_model(docs, labels.selectExpr("doc_id", "quality AS label"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using ``quality_model``."""
    score = quality_model(spark, data_dir).score("text")
    return _predict_held_out(read(spark, data_dir, "documents"), in_fold(5, 0), score)


def formatting_report(conversations: DataFrame) -> DataFrame:
    """Format conversations as training windows and compute digests of their decoded contents."""
    return digest_conversations(format_conversations(conversations))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's top 32 whitened components, one per row, with quality metrics.

    Values are first quantized to fixed point as ``floor(64 * x) + 1000000``. Vectors with a value
    that is non-finite or would overflow a long are dropped.
    """
    fixed_point_sql = "if(abs(c) < 1.44e17D, floor(64 * double(c)) + 1000000, NULL)"
    vectors = read(spark, data_dir, "embeddings").selectExpr(
        "vec_id", f"transform(embedding, c -> {fixed_point_sql}) AS embedding"
    )
    # Materialize to avoid repeating the conversion for every predicate in every downstream scan.
    vectors = materialize(vectors)
    model = fit_whitening(vectors, components=32)
    vectors = vectors.where(model.accepts("embedding"))
    whitened = vectors.select(
        "vec_id",
        _deviation(vectors).alias("deviation"),
        model.whiten("embedding").alias("vector"),
    )
    explained = double_array(model.explained.tolist()).cast("array<double>")
    return whitened.select("vec_id", "deviation", posexplode("vector")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.count).cast("bigint").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(explained, "pos").alias("explained"),
        lit(model.identity_error(vectors)).alias("identity_error"),
    )


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language, with the counts used to score them."""
    top_phrases = top_collocations(
        mine_collocations(read(spark, data_dir, "documents")), 2000
    )
    return top_phrases.selectExpr(
        *("group AS lang", "bigint(place) AS rank", "phrase"),
        *("count AS a", "left_count AS l", "right_count AS r", "n_words AS n", "score"),
    )


def _deviation(vectors: DataFrame) -> Column:
    """Compute an integer vector's exact squared distance from the mean, scaled by n squared.

    The result is null if it would overflow a long.
    """
    by_dimension = vectors.select(posexplode("embedding")).groupBy("pos")
    totals = sorted(
        by_dimension.agg(count("*"), F.sum(col("col").cast("decimal(28)"))).collect()
    )
    n = totals[0][1] if totals else 1
    mean_parts = [divmod(int(total), n) for _, _, total in totals] or [(0, 0)]
    means_sql = ", ".join(
        f"struct({quotient}L AS whole, {remainder}L AS rest)"
        for quotient, remainder in mean_parts
    )
    diff_sql = (
        f"try_subtract(try_multiply({n}L, try_subtract(x, mean.whole)), mean.rest)"
    )
    diffs_sql = f"zip_with(embedding, array({means_sql}), (x, mean) -> {diff_sql})"
    return expr(
        f"aggregate({diffs_sql}, 0L, (total, gap) -> try_add(total, try_multiply(gap, gap)))"
    )


def _predict_held_out(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= DECISION_SCORE).cast("int"))

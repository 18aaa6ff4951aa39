"""Keyword and genre jobs for the ``movies`` catalogue, its change feed and long ``documents``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
)

from fourmill.functions.fields import split_fields
from fourmill.functions.text import release_year
from fourmill.incremental import catalogue, history
from fourmill.operators.lists import sorted_chunks
from fourmill.operators.text import keywords, naive_bayes, search, statistics
from fourmill.operators.text.similar_sets import suggest_labels
from fourmill.operators.text.spelling import suggest_spellings
from fourmill.operators.text.topics import learn_topics
from fourmill.plans.outputs import open_output_store, output_path, publish_tables
from fourmill.sources.scratch import checkpoint
from fourmill.sources.store import Dataset
from fourmill.sources.tables import read_table
from fourmill.streaming import keywords as streams
from fourmill.streaming.replay import replay

# The placeholder that the catalogue uses for a movie without a genre.
NO_GENRE = "(no genres listed)"

# Posting lists are chunked so that a frequent word cannot produce a row too large for one task.
KEYWORD_INDEX = Dataset(
    "keyword_index", "word string, chunk_no int, movie_ids array<bigint>"
)
IDS_PER_CHUNK = 100_000

SEARCH_INDEX = Dataset("search_index", search.INDEX_SCHEMA)
MATCHES = Dataset(
    "matches", "query_title string, place int, movie_id bigint, score double"
)


def _read_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words")


def _read_genre_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one ``genre, word`` row per keyword occurrence and genre entry."""
    movies = read_table(spark, data_dir, "movies", spread=True)
    stop_words = _read_stop_words(spark, data_dir)
    return keywords.tagged_keywords(movies, "title", "genres", "genre", stop_words)


def _read_movie_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the movies, replacing each title with a ``keywords`` array."""
    movies = read_table(spark, data_dir, "movies", spread=True)
    return keywords.with_keywords(movies, "title", _read_stop_words(spark, data_dir))


def _read_labelled_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``id, keywords, labels``, using distinct non-placeholder genres as the labels."""
    genres = split_fields(coalesce("genres", lit("")), "|")
    labels = array_except(genres, lit(["", NO_GENRE]))
    return _read_movie_keywords(spark, data_dir).select(
        col("movie_id").alias("id"), "keywords", labels.alias("labels")
    )


def title_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's keywords in title order: cleaned, lower-cased and without stop words."""
    return _read_movie_keywords(spark, data_dir).selectExpr(
        "movie_id",
        "array_join(keywords, ' ') AS keywords",
        "size(keywords) AS keyword_count",
    )


def genre_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences and distinct movies for each genre and keyword."""
    movies = read_table(spark, data_dir, "movies", spread=True)
    counts = keywords.keyword_counts(
        movies, "title", "genres", _read_stop_words(spark, data_dir)
    )
    return counts.toDF("genre", "word", "occurrences", "movie_count")


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's top ten title keywords in descending order of frequency."""
    movies = read_table(spark, data_dir, "movies", spread=True)
    top = keywords.top_keywords(
        movies, "title", "genres", stop_words=_read_stop_words(spark, data_dir)
    )
    return top.selectExpr("tag AS genre", "array_join(keywords, ' ') AS keywords")


def document_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent keywords in long documents, per language and per source."""
    documents = read_table(spark, data_dir, "documents", spread=True)
    words = keywords.explode_keywords(
        documents, "text", _read_stop_words(spark, data_dir)
    )
    unpivot_expr = "stack(2, 'lang', lang, 'source', source) AS (tag_kind, tag)"
    tagged_words = words.selectExpr(unpivot_expr, "word").where("tag IS NOT NULL")
    return keywords.top_terms(tagged_words, ["tag_kind", "tag"])


def genre_distinctive_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's ten most distinctive keywords relative to the whole catalogue."""
    counts = keywords.count_terms(_read_genre_keywords(spark, data_dir), ["genre"])
    return statistics.distinctive_terms(counts, "genre")


def genre_top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's ten most frequent keyword bigrams."""
    movies = read_table(spark, data_dir, "movies", spread=True)
    phrases = keywords.explode_phrases(
        movies, "title", _read_stop_words(spark, data_dir)
    )
    genre_phrases = keywords.explode_tags(phrases, "genres", "genre")
    return keywords.top_terms(genre_phrases, ["genre"], "phrase")


def decade_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent keywords per genre and decade, for titles ending in a year."""
    dated_movies = (
        read_table(spark, data_dir, "movies", spread=True)
        .withColumn("decade", (floor(release_year("title") / 10) * 10).cast("int"))
        .where("decade IS NOT NULL")
    )
    stop_words = _read_stop_words(spark, data_dir)
    words = keywords.tagged_keywords(
        dated_movies, "title", "genres", "genre", stop_words
    )
    return keywords.top_terms(words, ["genre", "decade"])


def keyword_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift of keyword pairs that co-occur in at least three titles."""
    pairs = statistics.item_lift(
        _read_movie_keywords(spark, data_dir), "keywords", min_count=3
    )
    return pairs.toDF("word_a", "word_b", "movie_count", "lift")


def keyword_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and publish an inverted index from keywords to movie ids."""
    postings = _read_movie_keywords(spark, data_dir).selectExpr(
        "explode(array_distinct(keywords)) AS word", "movie_id"
    )
    index = sorted_chunks(
        checkpoint(postings), "word", "movie_id", "movie_ids", IDS_PER_CHUNK
    )
    stored_index = publish_tables(
        open_output_store(spark, output_dir), {KEYWORD_INDEX: index}
    ).read(KEYWORD_INDEX)
    chunk_expr = (
        "struct(chunk_no, array_join(cast(movie_ids AS array<string>), ' ') AS ids)"
    )
    return stored_index.groupBy("word").agg(
        expr(
            f"array_join(sort_array(collect_list({chunk_expr})).ids, ' ') AS movie_ids"
        ),
        expr("sum(size(movie_ids)) AS movie_count"),
    )


def keyword_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a more frequent spelling for each keyword to find variants that split its count."""
    words = _read_movie_keywords(spark, data_dir).selectExpr(
        "explode(keywords) AS word"
    )
    return suggest_spellings(words.groupBy("word").agg(count("*").alias("occurrences")))


def search_titles_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a catalogue search index and the top ten matches for each change feed title."""
    index = search.build_index(
        _read_movie_keywords(spark, data_dir).withColumnRenamed("movie_id", "id")
    )
    store = publish_tables(open_output_store(spark, output_dir), {SEARCH_INDEX: index})
    query_titles = (
        read_table(spark, data_dir, "movie_changes").select("title").dropna().distinct()
    )
    query_titles = query_titles.withColumns(
        {"query": monotonically_increasing_id(), "query_title": col("title")}
    )
    queries = checkpoint(
        keywords.with_keywords(query_titles, "title", _read_stop_words(spark, data_dir))
    )
    matches = search.best_matches(
        queries.select("query", "keywords"), store.read(SEARCH_INDEX)
    )
    matches = matches.join(queries, "query").withColumnRenamed("id", "movie_id")
    return publish_tables(store, {MATCHES: matches}).read(MATCHES)


def genre_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence count and Jaccard similarity of genres that share a movie."""
    movies = read_table(spark, data_dir, "movies")
    overlap = statistics.item_overlap(movies, split_fields("genres", "|"))
    return overlap.toDF("genre_a", "genre_b", "movie_count", "overlap_share")


def genre_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity of keyword counts for each pair of genres."""
    counts = keywords.count_terms(_read_genre_keywords(spark, data_dir), ["genre"])
    similarity = statistics.tag_similarity(counts, "genre")
    return similarity.toDF("genre_a", "genre_b", "shared_words", "cosine")


def approx_frequent_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keywords above 0.5% of a genre's total, using sketches instead of exact counts."""
    words = _read_genre_keywords(spark, data_dir)
    frequent_words = statistics.frequent_terms(
        words, "genre", share=0.005, tolerance=0.001
    )
    return frequent_words.withColumnRenamed("total", "genre_total")


def knn_genre_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre for each unlabelled movie by a vote of the 15 most similar titles."""
    suggestions = suggest_labels(_read_labelled_keywords(spark, data_dir))
    return suggestions.toDF("movie_id", "genre", "votes", "neighbour_count")


def genre_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a genre model, then predict for unlabelled movies and a 20% holdout set."""
    movies = checkpoint(_read_labelled_keywords(spark, data_dir))
    is_training = expr("size(labels) > 0 AND id % 5 != 0")
    model_dir = output_path(spark, output_dir)
    naive_bayes.train(movies.where(is_training), model_dir)
    return naive_bayes.predict(movies.where(~is_training), model_dir).selectExpr(
        "id AS movie_id",
        "label AS genre",
        "if(size(labels) > 0, array_contains(labels, label), NULL) AS hit",
    )


def title_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten topics on title keywords only and return each topic's ten most probable words."""
    return learn_topics(_read_movie_keywords(spark, data_dir))


def merge_movie_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes from the change feed into the stored catalogue."""
    store = open_output_store(spark, output_dir)
    movies, changes = (
        read_table(spark, data_dir, name) for name in ("movies", "movie_changes")
    )
    catalogue.merge_changes(store, movies, changes)
    return catalogue.read_current_movies(store)


def movie_history_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored movie version history (SCD Type 2), one change batch at a time."""
    movies, changes = (
        read_table(spark, data_dir, name) for name in ("movies", "movie_changes")
    )
    return history.update_history(open_output_store(spark, output_dir), movies, changes)


def refresh_top_keywords(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh each genre's top ten keywords from stored counts after every change batch."""
    store = open_output_store(spark, output_dir)
    movies = read_table(spark, data_dir, "movies", spread=True)
    changes = read_table(spark, data_dir, "movie_changes")
    catalogue.refresh_keywords(
        store, movies, changes, _read_stop_words(spark, data_dir)
    )
    return store.read(catalogue.RANKINGS)


def stream_genre_keywords(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the movies through a streaming job that maintains each genre's top ten keywords."""
    movies = read_table(spark, data_dir, "movies", spread=True)
    job = partial(
        streams.track_genre_keywords, stop_words=_read_stop_words(spark, data_dir)
    )
    return replay(movies, job, output_path(spark, output_dir)).read(
        streams.GENRE_TOP_KEYWORDS
    )


def stream_trending_keywords(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the change feed as a stream and rank title keywords over a 7-day sliding window."""
    changes = read_table(spark, data_dir, "movie_changes", spread=True)
    job = partial(
        streams.track_trending_keywords, stop_words=_read_stop_words(spark, data_dir)
    )
    return replay(changes, job, output_path(spark, output_dir)).read(
        streams.TRENDING_KEYWORDS
    )

"""Short-text topic modelling by Gibbs sampling of a mixture of unigrams (Yin and Wang, KDD 2014).

Titles are too short to model as a mixture of topics, so each text is assigned a single topic. Each
pass counts words by topic, then resamples each text's topic from the counts of all other texts. The
counts stay in a DataFrame, so no words or texts are dropped regardless of vocabulary size.

Texts are partitioned into blocks once and keep that partitioning. In each pass, a block shuffles
one row of counts per distinct word, regardless of how many of its texts contain the word.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
)

from fourmill.functions.literals import double_array
from fourmill.operators.text.statistics import distinctive_terms
from fourmill.settings import configured, estimate_aggregation_partitions
from fourmill.sources.scratch import (
    cached,
    checkpoint_with_metrics,
    materialize,
    release,
)

_SMOOTHING = 0.3

# Each pass skips one in N texts. Resampling all at once would make them converge on small topics.
_RESAMPLE_SKIP_MODULUS = 4

# Lets DataFrames partitioned by block be joined on block plus other keys without a shuffle.
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": False}


def learn_topics(
    texts: DataFrame, topics: int = 10, k: int = 10, passes: int = 24
) -> DataFrame:
    """Return the ``k`` most distinctive words of each topic.

    ``texts`` must have an array column ``keywords``. Topics are numbered by descending size.
    Output columns: ``topic_no, place, word, occurrences, score``.
    """
    words = assign_topics(texts, topics, passes).selectExpr(
        "*", "explode(words) AS word"
    )
    counts = words.groupBy("topic_no", "word").agg(F.sum("copies").alias("occurrences"))
    return distinctive_terms(counts, "topic_no", k)


def assign_topics(texts: DataFrame, topics: int = 10, passes: int = 24) -> DataFrame:
    """Assign a topic to each distinct non-empty keyword set, returning ``words, copies, topic_no``.

    Keyword sets are deduplicated for training, so a title with many ``copies`` cannot dominate a
    topic. Results are deterministic because sampling is hash-based and the counts are integers.
    """
    topic_sizes = array(
        *(_sum_for_topic(topic, "size(words)") for topic in range(topics))
    )
    keyword_sets, metrics = checkpoint_with_metrics(
        texts.where("size(keywords) > 0")
        .groupBy(expr("sort_array(array_distinct(keywords)) AS words"))
        .agg(count("*").alias("copies"))
        .withColumn("text", monotonically_increasing_id())
        .withColumn("topic", expr(f"pmod(hash(words), {topics})")),
        materialize,
        sizes=topic_sizes,
    )
    vocab_size = keyword_sets.select(explode("words")).distinct().count()
    width = estimate_aggregation_partitions(texts.sparkSession, sum(metrics["sizes"]))
    with_block = keyword_sets.withColumn(
        "block", expr(f"int(pmod(xxhash64(words), {width}))")
    )
    assignments = with_block.select("block", "text", "topic")

    def materialize_assignments(state: DataFrame) -> DataFrame:
        return materialize(state.select("block", "text", "topic"))

    with (
        configured(texts.sparkSession, _COPARTITIONED_JOIN_CONF),
        cached(with_block.drop("topic").repartitionById(width, col("block"))) as blocks,
    ):
        # Populate the cache first; Spark only uses its partitioning once it is materialized.
        blocks.count()
        for pass_no in range(1, passes + 1):
            smoothed_sizes = [
                size + _SMOOTHING * vocab_size for size in metrics["sizes"]
            ]
            state = _join_within_blocks(blocks, assignments, "text", width)
            # Anneal the temperature to zero, so the last pass picks the most likely topic.
            resampled = _resample_topics(
                state, width, smoothed_sizes, pass_no, temperature=1 - pass_no / passes
            )
            previous, (assignments, metrics) = assignments, checkpoint_with_metrics(
                resampled, materialize_assignments, sizes=topic_sizes
            )
            release(previous)
        state = materialize(
            _join_within_blocks(blocks, assignments, "text", width).drop(
                "block", "text"
            )
        )
    release(keyword_sets, assignments)
    topics_by_size = sorted(range(topics), key=lambda topic: -metrics["sizes"][topic])
    topic_no = array_position(lit(topics_by_size), col("topic")).cast("int")
    return state.select("words", "copies", topic_no.alias("topic_no"))


def _join_within_blocks(
    blocks: DataFrame, df: DataFrame, join_key: str, width: int
) -> DataFrame:
    """Co-partition ``df`` with ``blocks`` and join on ``block`` and ``join_key``."""
    copartitioned = df.repartitionById(width, col("block"))
    return blocks.join(copartitioned.hint("shuffle_hash"), ["block", join_key])


def _sum_for_topic(topic: int, value_expr: str) -> Column:
    return expr(f"coalesce(sum(if(topic = {topic}, {value_expr}, 0)), 0) AS n{topic}")


def _resample_topics(
    state: DataFrame,
    width: int,
    topic_sizes: list[float],
    seed: int,
    temperature: float,
) -> DataFrame:
    topics = range(len(topic_sizes))
    postings = state.selectExpr("*", "explode(words) AS word")
    block_counts = postings.groupBy("block", "word").agg(
        *(_sum_for_topic(t, "1") for t in topics)
    )
    global_counts = (f"sum(n{t}) OVER (PARTITION BY word) AS n{t}" for t in topics)
    log_count_sums = (
        f"sum(ln(n{t} - int(topic = {t}) + {_SMOOTHING}D))" for t in topics
    )
    size_excluding_self = "sizes[t] - if(topic = t, size(words), 0)"
    uniform = "(pmod(xxhash64(words, t, draw), 1000000007) + 0.5D) / 1000000007"
    # Gumbel-max trick: the argmax of log-probabilities plus Gumbel noise samples the distribution.
    score = f"fit - size(words) * ln({size_excluding_self}) - temperature * ln(-ln({uniform}))"
    sampled_topic = f"array_max(transform(fits, (fit, t) -> ({score}, t))).t"
    is_skipped = f"pmod(hash(words, draw), {_RESAMPLE_SKIP_MODULUS}) = 0"
    return (
        _join_within_blocks(
            postings,
            block_counts.selectExpr("block", "word", *global_counts),
            "word",
            width,
        )
        .groupBy("block", "text", "words", "topic")
        .agg(expr(f"array({', '.join(log_count_sums)}) AS fits"))
        .select(
            "*",
            double_array(topic_sizes).alias("sizes"),
            lit(seed).alias("draw"),
            lit(temperature).alias("temperature"),
        )
        .selectExpr(
            "block",
            "text",
            "words",
            f"if({is_skipped}, topic, {sampled_topic}) AS topic",
        )
    )

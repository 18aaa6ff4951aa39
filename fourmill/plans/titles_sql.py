"""DuckDB reference queries for the ``titles`` jobs, written for clarity rather than scale."""

WHITESPACE_CHARS = r"\t-\r\x{85}\pZ"


def build_keywords_cte(source_query: str) -> str:
    """Build a ``keywords`` CTE that tokenises a query's ``text`` into ``word`` and ``pos``."""
    return rf"""
tokens AS (
  SELECT * EXCLUDE (text), flatten(list_transform(
    regexp_extract_all(
      lower(regexp_replace(text, '[\x21-\x40\x5B\x5D-\x60\x7B-\x7E‘’“”…★、。《》【】！，？]', '', 'g')),
      '[«»„]|[^«»„{WHITESPACE_CHARS}]+'),
    lambda w: if(w IN ('cannot', 'gimme', 'gonna', 'gotta', 'lemme', 'wanna'), [w[:3], w[4:]], [w])
  )) AS words FROM ({source_query})),
keywords AS (
  FROM (SELECT * EXCLUDE (words), unnest(words) AS word, generate_subscripts(words, 1) AS pos
        FROM tokens)
  ANTI JOIN stop_words USING (word))"""


def build_top_ten_query(table: str, group_cols: str, term_col: str = "word") -> str:
    """Build a query for the ten most frequent terms in each group."""
    return f"""
SELECT {group_cols},
       row_number() OVER (PARTITION BY {group_cols} ORDER BY count(*) DESC, {term_col})::INTEGER AS place,
       {term_col}, count(*) AS occurrences
FROM {table} GROUP BY {group_cols}, {term_col} QUALIFY place <= 10"""


def build_keyword_lists_query(movies_table: str) -> str:
    """Build a query for each genre's top ten keywords as a space-separated string."""
    source_query = f"SELECT title AS text, {_UNNEST_GENRES} FROM {movies_table}"
    return f"""
WITH {build_keywords_cte(source_query)}
SELECT genre, string_agg(word, ' ' ORDER BY place) AS keywords
FROM ({build_top_ten_query("keywords", "genre")}) GROUP BY genre"""


_UNNEST_GENRES = "unnest(string_split(genres, '|')) AS genre"
_MOVIE_KEYWORDS_CTE = build_keywords_cte("SELECT movie_id, title AS text FROM movies")
_GENRE_KEYWORDS_CTE = build_keywords_cte(
    f"SELECT movie_id, title AS text, {_UNNEST_GENRES} FROM movies"
)
_KEYWORD_SETS_CTE = (
    f"{_MOVIE_KEYWORDS_CTE}, sets AS (SELECT DISTINCT movie_id, word FROM keywords)"
)
_KEYWORD_COUNTS_CTE = f"{_GENRE_KEYWORDS_CTE}, counts AS (SELECT genre, word, count(*) AS n FROM keywords GROUP BY ALL)"

TITLE_KEYWORDS = f"""
WITH {_MOVIE_KEYWORDS_CTE}
SELECT movie_id, coalesce(string_agg(word, ' ' ORDER BY pos), '') AS keywords,
       count(word)::INTEGER AS keyword_count
FROM movies LEFT JOIN keywords USING (movie_id) GROUP BY movie_id"""

GENRE_KEYWORD_COUNTS = f"""
WITH {_GENRE_KEYWORDS_CTE}
SELECT genre, word, count(*) AS occurrences, count(DISTINCT movie_id) AS movie_count
FROM keywords GROUP BY ALL"""

GENRE_KEYWORD_LISTS = build_keyword_lists_query("movies")

GENRE_TOP_KEYWORDS = (
    f"WITH {_GENRE_KEYWORDS_CTE} {build_top_ten_query('keywords', 'genre')}"
)

_TAGGED_DOCUMENTS = """
  SELECT text, 'lang' AS tag_kind, lang AS tag FROM documents WHERE lang IS NOT NULL
  UNION ALL SELECT text, 'source', source FROM documents WHERE source IS NOT NULL"""

DOCUMENT_TOP_KEYWORDS = f"WITH {build_keywords_cte(_TAGGED_DOCUMENTS)} {build_top_ten_query('keywords', 'tag_kind, tag')}"

DISTINCTIVE_KEYWORDS = f"""
WITH {_KEYWORD_COUNTS_CTE},
shares AS (
  SELECT *, n / sum(n) OVER (PARTITION BY genre) AS p,
         sum(n) OVER (PARTITION BY word) / sum(n) OVER () AS q
  FROM counts)
SELECT genre,
       row_number() OVER (PARTITION BY genre ORDER BY p * ln(p / q) DESC, word)::INTEGER AS place,
       word, n AS occurrences, p * ln(p / q) AS score
FROM shares QUALIFY place <= 10"""

GENRE_TOP_PHRASES = f"""
WITH {_MOVIE_KEYWORDS_CTE},
phrases AS (
  SELECT movie_id, word || ' ' || lead(word) OVER (PARTITION BY movie_id ORDER BY pos) AS phrase
  FROM keywords QUALIFY phrase IS NOT NULL),
tagged AS (SELECT phrase, {_UNNEST_GENRES} FROM phrases JOIN movies USING (movie_id))
{build_top_ten_query("tagged", "genre", "phrase")}"""

_DATED_MOVIES = rf"""
  SELECT title AS text, {_UNNEST_GENRES},
         try_cast(regexp_extract(title, '\(([0-9]{{4}})\) *$', 1) AS INTEGER) // 10 * 10 AS decade
  FROM movies WHERE decade IS NOT NULL"""

DECADE_TOP_KEYWORDS = f"WITH {build_keywords_cte(_DATED_MOVIES)} {build_top_ten_query('keywords', 'genre, decade')}"

KEYWORD_PAIRS = f"""
WITH {_KEYWORD_SETS_CTE}, sized AS (SELECT *, count(*) OVER (PARTITION BY word) AS n FROM sets)
SELECT a.word AS word_a, b.word AS word_b, count(*) AS movie_count,
       count(*) * (SELECT count(DISTINCT movie_id) FROM sets) / (a.n * b.n) AS lift
FROM sized a JOIN sized b ON a.movie_id = b.movie_id AND a.word < b.word
GROUP BY a.word, b.word, a.n, b.n HAVING count(*) >= 3"""

KEYWORD_INDEX = f"""
WITH {_KEYWORD_SETS_CTE}
SELECT word, string_agg(movie_id::VARCHAR, ' ' ORDER BY movie_id) AS movie_ids,
       count(*) AS movie_count
FROM sets GROUP BY word"""

GENRE_OVERLAP = f"""
WITH sized AS (
  SELECT *, count(*) OVER (PARTITION BY genre) AS n
  FROM (SELECT DISTINCT movie_id, {_UNNEST_GENRES} FROM movies))
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS movie_count,
       count(*) / (a.n + b.n - count(*)) AS overlap_share
FROM sized a JOIN sized b ON a.movie_id = b.movie_id AND a.genre <= b.genre
GROUP BY a.genre, b.genre, a.n, b.n"""

GENRE_SIMILARITY = f"""
WITH {_KEYWORD_COUNTS_CTE},
norms AS (SELECT genre, sqrt(sum(n * n)) AS norm FROM counts GROUP BY genre),
dots AS (
  SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS shared, sum(a.n * b.n) AS dot
  FROM counts a JOIN counts b USING (word) GROUP BY ALL)
SELECT a.genre AS genre_a, b.genre AS genre_b, coalesce(shared, 0) AS shared_words,
       coalesce(dot, 0) / (a.norm * b.norm) AS cosine
FROM norms a JOIN norms b ON a.genre < b.genre
LEFT JOIN dots ON dots.genre_a = a.genre AND dots.genre_b = b.genre"""

GENRE_FROM_SIMILAR_TITLES = f"""
WITH {_KEYWORD_SETS_CTE},
labels AS (
  SELECT DISTINCT * FROM (SELECT movie_id, {_UNNEST_GENRES} FROM movies)
  WHERE genre NOT IN ('', '(no genres listed)')),
sized AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS n FROM sets),
neighbours AS (
  SELECT a.movie_id, b.movie_id AS neighbour_id, count(*) / (a.n + b.n - count(*)) AS similarity
  FROM (FROM sized ANTI JOIN labels USING (movie_id)) a
  JOIN (FROM sized SEMI JOIN labels USING (movie_id)) b USING (word)
  GROUP BY a.movie_id, b.movie_id, a.n, b.n
  QUALIFY row_number() OVER (PARTITION BY a.movie_id ORDER BY similarity DESC, b.movie_id) <= 15),
winners AS (
  SELECT n.movie_id, genre, count(*) AS votes
  FROM neighbours n JOIN labels ON labels.movie_id = neighbour_id GROUP BY n.movie_id, genre
  QUALIFY row_number() OVER (PARTITION BY n.movie_id ORDER BY votes DESC, genre DESC) = 1)
SELECT movie_id, genre, coalesce(votes, 0)::INTEGER AS votes,
       (SELECT count(*) FROM neighbours n WHERE n.movie_id = m.movie_id)::INTEGER AS neighbour_count
FROM (FROM movies ANTI JOIN labels USING (movie_id)) m LEFT JOIN winners USING (movie_id)"""

_MOVIE_VERSIONS = """(
  SELECT *, false AS removed FROM movies UNION ALL BY NAME FROM movie_changes)"""
_NEWEST_FIRST = "ORDER BY changed_at DESC NULLS LAST, change_id DESC"

MERGED_CATALOGUE = f"""
SELECT movie_id, title, genres, change_id, changed_at FROM {_MOVIE_VERSIONS}
QUALIFY row_number() OVER (PARTITION BY movie_id {_NEWEST_FIRST}) = 1 AND NOT removed"""

_CATALOGUE_BY_BATCH = f"""
  SELECT batch_no, title AS text, {_UNNEST_GENRES} FROM (
    SELECT d.batch_no, title, genres
    FROM (SELECT DISTINCT batch_no FROM movie_changes) d
    JOIN {_MOVIE_VERSIONS} v ON v.batch_no IS NULL OR v.batch_no <= d.batch_no
    QUALIFY row_number() OVER (PARTITION BY d.batch_no, movie_id {_NEWEST_FIRST}) = 1
        AND NOT removed)"""

TOP_KEYWORDS_BY_BATCH = f"""
WITH {build_keywords_cte(_CATALOGUE_BY_BATCH)} {build_top_ten_query("keywords", "batch_no, genre")}"""

_WINDOWED_TITLES = """
  SELECT title AS text,
         to_timestamp((floor(epoch(changed_at) / 86400) - unnest(range(7))) * 86400) AS window_start
  FROM (SELECT DISTINCT * FROM movie_changes) WHERE NOT removed"""

TRENDING_KEYWORDS = f"WITH {build_keywords_cte(_WINDOWED_TITLES)} {build_top_ten_query('keywords', 'window_start')}"

_TITLES_AND_QUERIES = """
  SELECT movie_id, NULL AS query_title, title AS text FROM movies
  UNION SELECT NULL, title, title FROM movie_changes"""

TITLE_MATCHES = f"""
WITH {build_keywords_cte(_TITLES_AND_QUERIES)},
postings AS (
  SELECT movie_id, word, count(*)::DOUBLE AS f, sum(count(*)) OVER (PARTITION BY movie_id) AS size,
         count(*) OVER (PARTITION BY word) AS n
  FROM keywords WHERE movie_id IS NOT NULL GROUP BY movie_id, word),
totals AS (SELECT count(DISTINCT movie_id) AS texts, sum(f) / texts AS mean FROM postings),
scores AS (
  SELECT query_title, movie_id, sum(
    ln(1 + (texts - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * size / mean))) score
  FROM (SELECT DISTINCT query_title, word FROM keywords WHERE movie_id IS NULL)
  JOIN postings USING (word), totals GROUP BY ALL)
SELECT query_title, row_number() OVER (
    PARTITION BY query_title ORDER BY round(score, 6) DESC, movie_id)::INTEGER AS place,
  movie_id, score
FROM scores QUALIFY place <= 10"""

MOVIE_HISTORY = """
WITH log AS (
  SELECT movie_id, title, genres, removed, change_id, changed_at FROM movie_changes
  UNION SELECT movie_id, title, genres, false, NULL, NULL FROM movies),
effective AS (
  SELECT *, if(removed, NULL, [title, genres]) AS state FROM log
  QUALIFY state IS DISTINCT FROM lag(state) OVER (
    PARTITION BY movie_id ORDER BY changed_at NULLS FIRST, change_id))
SELECT movie_id, (count_if(NOT removed) OVER in_order)::INTEGER AS version_no, title, genres,
       change_id, changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to
FROM effective
WINDOW in_order AS (PARTITION BY movie_id ORDER BY changed_at NULLS FIRST, change_id)
QUALIFY NOT removed"""

# DuckDB's Levenshtein distance counts bytes, so each pair's characters are first mapped to ASCII.
KEYWORD_SPELLINGS = f"""
WITH {_MOVIE_KEYWORDS_CTE},
words AS (SELECT word, count(*) AS occurrences FROM keywords GROUP BY word),
pairs AS (
  SELECT own.word, other.word AS suggestion, other.occurrences AS n,
         list_distinct(string_split(own.word || other.word, '')) AS alphabet
  FROM words own JOIN words other
    ON other.occurrences > own.occurrences AND abs(length(own.word) - length(other.word)) <= 2
  WHERE levenshtein(own.word, other.word) <= 2
        + strlen(own.word || other.word) - length(own.word || other.word)),
measured AS (
  SELECT *, levenshtein(
    array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(word, '')], ''),
    array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(suggestion, '')], '')
  )::INTEGER AS distance FROM pairs),
best AS (
  FROM measured WHERE distance <= 2 AND 2 * distance < length(word)
  QUALIFY row_number() OVER (PARTITION BY word ORDER BY distance, n DESC, suggestion) = 1)
SELECT word, occurrences, suggestion, distance FROM words LEFT JOIN best USING (word)"""

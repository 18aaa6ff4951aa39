"""DuckDB reference queries for ``flowers``, using brute-force search over all pairs."""


def scaled_cte(width: int, bounds_filter: str = "true") -> str:
    """Build the ``scaled`` CTE, which adds min-max scaled features ``z`` to ``samples``.

    The bounds are computed from the rows matching ``bounds_filter``.
    """
    indices = range(1, width + 1)
    bounds = ", ".join(
        f"min(features[{i}]) AS lo{i}, max(features[{i}]) AS hi{i}" for i in indices
    )
    scaled_features = ", ".join(
        f"printf('%.4f', if(lo{i} = hi{i}, 0, (features[{i}] - lo{i}) / (hi{i} - lo{i})))::DOUBLE"
        for i in indices
    )
    return f"""
scaled AS MATERIALIZED (
  SELECT samples.*, [{scaled_features}] AS z
  FROM samples, (SELECT {bounds} FROM samples WHERE {bounds_filter}))"""


def distance(width: int) -> str:
    """Build SQL for the Euclidean distance from ``q.z`` to ``p.z``, summing in feature order."""
    squared_diffs = (
        f"(q.z[{i}] - p.z[{i}]) * (q.z[{i}] - p.z[{i}])" for i in range(1, width + 1)
    )
    return f"sqrt({' + '.join(squared_diffs)})"


def nearest(
    width: int,
    join_condition: str = "q.label IS NULL AND p.label IS NOT NULL",
    k: int = 15,
) -> str:
    """Build the ``nearest`` CTE, which selects the ``k`` nearest points ``p`` per query ``q``.

    Only pairs matching ``join_condition`` are considered.
    """
    return f"""
nearest AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY distance, neighbour_id, label) AS place
  FROM (SELECT q.id, q.label AS own_label, p.id AS neighbour_id, p.label,
               {distance(width)} AS distance
        FROM scaled q JOIN scaled p ON {join_condition})
  QUALIFY place <= {k})"""


VOTES_CTE = """
votes AS (
  SELECT id, own_label, label, count(*) AS votes,
         row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, label DESC) = 1 AS winner
  FROM nearest GROUP BY id, own_label, label)"""

_FINITE_CELL_COUNT = "len(list_filter(features, lambda x: isfinite(x)))"
_SAMPLES_CTE = f"""
samples AS (
  SELECT flower_id AS id, features, nullif(species, '') AS label FROM flowers
  WHERE len(features) = 4 AND {_FINITE_CELL_COUNT} = 4)"""
_SCALED_CTES = f"{_SAMPLES_CTE}, {scaled_cte(4)}"
_BOTH_LABELLED = "q.label IS NOT NULL AND p.label IS NOT NULL"

FEATURE_BOUNDS = f"""
WITH {_SAMPLES_CTE}
SELECT i::INTEGER AS feature_no, min(features[i]) AS min_val, max(features[i]) AS max_val,
       count(*) AS flower_count
FROM samples, range(1, 5) places(i) GROUP BY i"""

SCALED_FEATURES = f"""
WITH {_SCALED_CTES}
SELECT id AS flower_id, z[1] AS sepal_length, z[2] AS sepal_width, z[3] AS petal_length,
       z[4] AS petal_width, label AS species, label IS NOT NULL AS labelled
FROM scaled"""

NEAREST_NEIGHBOURS = f"""
WITH {_SCALED_CTES}, {nearest(4)}
SELECT id AS flower_id, place::INTEGER AS place, neighbour_id, label AS species, distance
FROM nearest"""

NEIGHBOUR_VOTES = f"""
WITH {_SCALED_CTES}, {nearest(4)}, {VOTES_CTE}
SELECT id AS flower_id, label AS species, votes::INTEGER AS votes, winner FROM votes"""

ELECTED_SPECIES = (
    f"SELECT flower_id, species, votes FROM ({NEIGHBOUR_VOTES}) WHERE winner"
)

SPECIES_BY_LABELLED_BOUNDS = f"""
WITH {_SAMPLES_CTE}, {scaled_cte(4, "label IS NOT NULL")}, {nearest(4)}, {VOTES_CTE}
SELECT id AS flower_id, label AS species, votes::INTEGER AS votes FROM votes WHERE winner"""

SPECIES_PROBABILITIES = f"""
WITH {_SCALED_CTES}, {nearest(4)},
weighted AS (
  SELECT *, if(min(distance) OVER (PARTITION BY id) = 0, (distance = 0)::DOUBLE, 1 / distance) AS w
  FROM nearest)
SELECT id AS flower_id, label AS species, sum(w) / sum(sum(w)) OVER (PARTITION BY id) AS probability
FROM weighted WHERE w > 0 GROUP BY id, label"""

RADIUS_VOTES = f"""
WITH {_SCALED_CTES},
votes AS (
  SELECT q.id, p.label, count(*) AS votes, sum(count(*)) OVER (PARTITION BY q.id) AS total
  FROM scaled q JOIN scaled p ON q.label IS NULL AND p.label IS NOT NULL AND {distance(4)} <= 0.05
  GROUP BY q.id, p.label
  QUALIFY row_number() OVER (PARTITION BY q.id ORDER BY votes DESC, p.label DESC) = 1)
SELECT id AS flower_id, v.label AS species, coalesce(v.votes, 0) AS votes,
       coalesce(total, 0)::BIGINT AS neighbour_count
FROM scaled LEFT JOIN votes v USING (id) WHERE scaled.label IS NULL"""

CROSS_VALIDATION = f"""
WITH {_SCALED_CTES}, {nearest(4, f"{_BOTH_LABELLED} AND (q.id % 5 - p.id % 5) % 5 != 0", 25)},
ks AS (FROM range(1, 26, 2) odd(k)),
winners AS (
  SELECT k, own_label, label FROM ks JOIN nearest ON place <= k GROUP BY k, id, own_label, label
  QUALIFY row_number() OVER (PARTITION BY k, id ORDER BY count(*) DESC, label DESC) = 1)
SELECT k::INTEGER AS k, count(label) AS tested, count(*) FILTER (label = own_label) AS correct,
       row_number() OVER (ORDER BY correct DESC, k) = 1 AS best
FROM ks LEFT JOIN winners USING (k) GROUP BY k"""

CONFUSION = f"""
WITH {_SCALED_CTES}, {nearest(4, f"{_BOTH_LABELLED} AND q.id != p.id")}, {VOTES_CTE}
SELECT own_label AS species, label AS predicted, count(*) AS flower_count,
       count(*) / sum(count(*)) OVER (PARTITION BY own_label) AS share
FROM votes WHERE winner GROUP BY own_label, label"""

OUTLIER_SCORES = f"""
WITH {_SCALED_CTES}, {nearest(4, "q.id != p.id")}
SELECT id AS flower_id, avg(distance) AS mean_distance, max(distance) AS max_distance
FROM samples LEFT JOIN nearest USING (id) GROUP BY id"""

_PARTIAL_SQUARED_DISTANCE = " + ".join(
    f"if(isfinite(q.features[{i}]), (q.z[{i}] - p.z[{i}]) * (q.z[{i}] - p.z[{i}]), 0)"
    for i in range(1, 5)
)

FILLED_FEATURES = f"""
WITH samples AS (
  SELECT flower_id AS id, features, {_FINITE_CELL_COUNT} AS good FROM flowers WHERE len(features) = 4),
{scaled_cte(4, "good = 4")},
nearest AS (
  SELECT q.id, q.features AS own, p.features AS donated
  FROM scaled q JOIN scaled p ON q.good BETWEEN 1 AND 3 AND p.good = 4
  QUALIFY row_number() OVER (PARTITION BY q.id ORDER BY sqrt({_PARTIAL_SQUARED_DISTANCE}), p.id) <= 15)
SELECT id AS flower_id, i::INTEGER AS feature_no, avg(donated[i]) AS filled_val
FROM nearest, range(1, 5) places(i) WHERE isfinite(own[i]) IS NOT TRUE GROUP BY id, i"""

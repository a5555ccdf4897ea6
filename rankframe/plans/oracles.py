"""DuckDB SQL stating the results of some queries over the input tables.

Each entry reads the tables as views named after them and returns the same
columns as the query of the same name in :mod:`rankframe.plans.standard`. They
are independent statements of the rules (validation, current judgment,
statistics, orders) and serve as checks of the Spark plans.
"""

# The validation rules and the current judgment per (qid, doc_id).
_CURRENT = r"""
WITH v AS (
  SELECT *, lower(regexp_replace(split, '^\s+|\s+$', '', 'g')) AS nsplit FROM judgments
), r AS (
  SELECT *, CASE
      WHEN label IS NULL OR label < 0 OR label > 4 THEN 'label'
      WHEN features IS NULL THEN 'features_null'
      WHEN len(features) <> 136 THEN 'width'
      WHEN NOT list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))
        THEN 'value'
      WHEN nsplit IS NULL OR nsplit NOT IN ('train', 'vali', 'test') THEN 'split'
    END AS reason
  FROM v
), valid AS (
  SELECT judgment_id, qid, doc_id, label, features, nsplit AS split, judged_at
  FROM r WHERE reason IS NULL
), cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY qid, doc_id
                                 ORDER BY judged_at DESC, judgment_id DESC) AS rn
    FROM valid) WHERE rn = 1
)
"""

JUDGMENTS_QUARANTINE = _CURRENT + """
SELECT DISTINCT judgment_id, reason FROM r WHERE reason IS NOT NULL
"""

FEATURE_MAX_ABS = _CURRENT + """
SELECT CAST(i AS INTEGER) AS feature_idx, max(abs(features[i])) + 0.0 AS max_abs
FROM cur CROSS JOIN range(1, 137) AS t(i)
GROUP BY i
"""

LABEL_DISTRIBUTION = _CURRENT + """
SELECT split, label, count(*) AS n_docs,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM cur GROUP BY split, label
"""

QUERY_PROFILE = _CURRENT + """
SELECT qid, count(*) AS n_docs,
       [count(*) FILTER (WHERE label = 0), count(*) FILTER (WHERE label = 1),
        count(*) FILTER (WHERE label = 2), count(*) FILTER (WHERE label = 3),
        count(*) FILTER (WHERE label = 4)] AS label_counts,
       avg(label) AS mean_label, max(label) AS max_label
FROM cur GROUP BY qid
"""

SPLIT_LEAKAGE = _CURRENT + """
SELECT qid, list_sort(list(DISTINCT split)) AS splits, count(*) AS n_docs
FROM cur GROUP BY qid HAVING count(DISTINCT split) >= 2
"""

LARGEST_QUERIES = _CURRENT + """
SELECT CAST(row_number() OVER (ORDER BY n_docs DESC, qid) AS INTEGER) AS position, qid, n_docs,
       n_docs / (SELECT count(*) FROM cur) AS share
FROM (SELECT qid, count(*) AS n_docs FROM cur GROUP BY qid)
ORDER BY n_docs DESC, qid LIMIT 10
"""

JUDGMENT_CONFLICTS = _CURRENT + """
, d AS (SELECT DISTINCT ON (judgment_id) * FROM valid)
SELECT qid, doc_id, count(DISTINCT judgment_id) AS n_judgments,
       list_sort(list(DISTINCT label)) AS labels,
       arg_max(label, (judged_at, judgment_id)) AS current_label
FROM d GROUP BY qid, doc_id HAVING count(DISTINCT label) >= 2
"""

IDEAL_RANKING = _CURRENT + """
SELECT qid, doc_id, label,
       CAST(row_number() OVER (PARTITION BY qid ORDER BY label DESC, doc_id) AS INTEGER) AS rank
FROM cur WHERE split = 'test'
"""

STREAM_FEATURE_MAX_ABS = _CURRENT + """
, d AS (SELECT DISTINCT ON (judgment_id) * FROM valid)
SELECT CAST(i AS INTEGER) AS feature_idx, max(abs(features[i])) + 0.0 AS max_abs,
       count(*) AS n_rows
FROM d CROSS JOIN range(1, 137) AS t(i)
GROUP BY i
"""

DAILY_JUDGMENT_COUNTS = _CURRENT + """
, d AS (SELECT DISTINCT ON (judgment_id) * FROM valid)
SELECT CAST(timezone('UTC', judged_at) AS DATE) AS day, label, count(*) AS n_judgments
FROM d GROUP BY 1, 2
"""

# Candidate lines: '#' split after trailing '#', ':' split after trailing ':'.
CANDIDATES_QUARANTINE = r"""
WITH s AS (
  SELECT line_id, string_split(rtrim(value, '#'), '#') AS parts FROM candidate_lines
), ok AS (
  SELECT line_id, parts[1] AS qid, string_split(rtrim(parts[2], ':'), ':') AS payload
  FROM s WHERE len(parts) = 2
), bad AS (SELECT DISTINCT qid FROM ok WHERE len(payload) <> 2)
SELECT line_id, 'line' AS reason FROM s WHERE len(parts) <> 2
UNION ALL
SELECT line_id, 'query' AS reason FROM ok WHERE qid IN (SELECT qid FROM bad)
"""

MODEL_LOAD = r"""
WITH l AS (
  SELECT DISTINCT path, line_no, regexp_replace(value, '^\s+|\s+$', '', 'g') AS value
  FROM model_files
)
SELECT regexp_extract(path, '(?:^|/)models/(.+?)/part-', 1) AS model,
       CAST(row_number() OVER (PARTITION BY regexp_extract(path, '(?:^|/)models/(.+?)/part-', 1)
                               ORDER BY path, line_no) - 1 AS INTEGER) AS feature_idx,
       CAST(value AS DOUBLE) + 0.0 AS weight
FROM l WHERE value <> ''
"""

UNPIVOT_FEATURES = _CURRENT + """
SELECT qid, doc_id, CAST(i AS INTEGER) AS feature_idx, features[i] AS value
FROM cur CROSS JOIN range(1, 137) AS t(i)
"""

MAX_ABS_SCALE = _CURRENT + """
, m AS (
  SELECT list(mx ORDER BY i) AS mx FROM (
    SELECT i, max(abs(features[i])) AS mx FROM cur CROSS JOIN range(1, 137) AS t(i) GROUP BY i)
)
SELECT qid, doc_id,
       list_transform(features, lambda x, j: CASE WHEN m.mx[j] = 0 THEN x ELSE x / m.mx[j] END)
         AS features
FROM cur, m
"""

CANDIDATES_READ = r"""
WITH s AS (
  SELECT line_id, string_split(rtrim(value, '#'), '#') AS parts FROM candidate_lines
), ok AS (
  SELECT line_id, parts[1] AS qid, string_split(rtrim(parts[2], ':'), ':') AS payload
  FROM s WHERE len(parts) = 2
), bad AS (SELECT DISTINCT qid FROM ok WHERE len(payload) <> 2)
SELECT line_id, qid, payload[1] AS doc_id,
       CAST(string_split(rtrim(payload[2], ','), ',') AS DOUBLE[]) AS features
FROM ok WHERE qid NOT IN (SELECT qid FROM bad)
"""

RANKINGS_READ = r"""
WITH l AS (
  SELECT line_id, CAST(split_part(value, chr(9), 1) AS BIGINT) AS qid,
         regexp_extract(value, '\{(.*)\}$', 1) AS body
  FROM ranking_lines
), e AS (
  SELECT line_id, qid,
         regexp_extract_all(body, '([^=\[\]{}\t, ][^=\[\]{}\t,]*)=\[([^\]]*)\]', 1) AS names,
         regexp_extract_all(body, '([^=\[\]{}\t, ][^=\[\]{}\t,]*)=\[([^\]]*)\]', 2) AS lists
  FROM l
)
SELECT line_id, qid, names[i] AS model,
       CASE WHEN lists[i] = '' THEN CAST([] AS BIGINT[])
            ELSE CAST(string_split(lists[i], ', ') AS BIGINT[]) END AS doc_ids
FROM e CROSS JOIN LATERAL range(1, len(names) + 1) AS t(i)
"""

ORACLE_SQL: dict[str, str] = {
    "unpivot_features": UNPIVOT_FEATURES,
    "max_abs_scale": MAX_ABS_SCALE,
    "candidates_read": CANDIDATES_READ,
    "rankings_read": RANKINGS_READ,
    "judgments_quarantine": JUDGMENTS_QUARANTINE,
    "feature_max_abs": FEATURE_MAX_ABS,
    "label_distribution": LABEL_DISTRIBUTION,
    "query_profile": QUERY_PROFILE,
    "split_leakage": SPLIT_LEAKAGE,
    "largest_queries": LARGEST_QUERIES,
    "judgment_conflicts": JUDGMENT_CONFLICTS,
    "ideal_ranking": IDEAL_RANKING,
    "stream_feature_max_abs": STREAM_FEATURE_MAX_ABS,
    "daily_judgment_counts": DAILY_JUDGMENT_COUNTS,
    "candidates_quarantine": CANDIDATES_QUARANTINE,
    "model_load": MODEL_LOAD,
}

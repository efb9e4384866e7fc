"""Reference SQL (DuckDB dialect) stating what several jobs return, as independent tests.

Each constant is a complete query over tables registered under their own names
(``review_messages``, ``question_messages``, ``load_phases``, ``feed_commits``, and the message
tables). Review and question documents are standard JSON, which DuckDB's JSON functions read;
the literal-dictionary metadata documents are not covered here.
"""

# Valid review records, each message once: the decoding rules as SQL.
VALID_REVIEWS_CTE = """
WITH msg AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp", value
  FROM review_messages
),
checked AS (
  SELECT *,
    CASE
      WHEN NOT coalesce(json_valid(value), false) OR json_type(value) <> 'OBJECT' THEN 'unparsable'
      WHEN coalesce(json_type(value, '$.overall') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), false)
        OR coalesce(json_type(value, '$.unixReviewTime') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)
        OR coalesce(json_type(value, '$.helpful') NOT IN ('ARRAY', 'NULL'), false)
        OR coalesce(json_type(value, '$.reviewerID') NOT IN ('VARCHAR', 'NULL'), false)
        OR coalesce(json_type(value, '$.asin') NOT IN ('VARCHAR', 'NULL'), false)
        OR coalesce(json_type(value, '$.reviewerName') NOT IN ('VARCHAR', 'NULL'), false)
        OR coalesce(json_type(value, '$.reviewText') NOT IN ('VARCHAR', 'NULL'), false)
        OR coalesce(json_type(value, '$.summary') NOT IN ('VARCHAR', 'NULL'), false)
        OR coalesce(json_type(value, '$.reviewTime') NOT IN ('VARCHAR', 'NULL'), false)
        THEN 'wrong_type'
      WHEN json_extract_string(value, '$.reviewerID') IS NULL
        OR json_extract_string(value, '$.asin') IS NULL THEN 'missing_key'
    END AS reason
  FROM msg
),
reviews AS (
  SELECT "partition", "offset", "timestamp",
    json_extract_string(value, '$.reviewerID') AS reviewerID,
    json_extract_string(value, '$.asin') AS asin,
    json_extract_string(value, '$.reviewerName') AS reviewerName,
    CAST(json_extract(value, '$.helpful') AS BIGINT[]) AS helpful,
    json_extract_string(value, '$.reviewText') AS reviewText,
    CAST(json_extract_string(value, '$.overall') AS DOUBLE) AS overall,
    json_extract_string(value, '$.summary') AS summary,
    CAST(json_extract_string(value, '$.unixReviewTime') AS BIGINT) AS unixReviewTime,
    json_extract_string(value, '$.reviewTime') AS reviewTime
  FROM checked WHERE reason IS NULL
),
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY reviewerID, asin
                                 ORDER BY "offset" DESC, "partition" DESC) AS rn
    FROM reviews) WHERE rn = 1
),
reviewed AS (
  SELECT 'Customer:' || reviewerID AS src, 'Item:' || asin AS dst, 'reviewed' AS label,
    overall AS rating, summary, reviewText,
    make_timestamp(unixReviewTime * 1000000) AS "timestamp", reviewTime AS timestampAsText,
    CASE WHEN len(helpful) >= 2 AND helpful[2] <> 0 THEN helpful[1]::DOUBLE / helpful[2] END AS helpful,
    helpful[2] AS total_votes
  FROM newest
)
"""

EDGES_REVIEWED_SQL = VALID_REVIEWS_CTE + """
SELECT DISTINCT 'Customer:' || reviewerID AS src, 'Item:' || asin AS dst, 'reviewed' AS label FROM reviews
"""

EDGES_REVIEWED_PROPERTIES_SQL = VALID_REVIEWS_CTE + """
SELECT src, dst, label, rating, summary, reviewText, "timestamp", timestampAsText, helpful FROM reviewed
"""

VERTICES_CUSTOMER_SQL = VALID_REVIEWS_CTE + """
SELECT 'Customer:' || reviewerID AS id, reviewerID AS key,
  arg_max(reviewerName, "offset" * 1000000 + "partition") FILTER (WHERE reviewerName IS NOT NULL) AS name
FROM reviews GROUP BY reviewerID
"""

CUSTOMER_REVIEW_ACTIVITY_SQL = VALID_REVIEWS_CTE + """
SELECT reviewerID, count(*) AS reviews, count(DISTINCT asin) AS products, avg(overall) AS avg_rating,
  make_timestamp(min(unixReviewTime) * 1000000) AS first_review,
  make_timestamp(max(unixReviewTime) * 1000000) AS last_review,
  arg_max(reviewerName, "offset" * 1000000 + "partition") FILTER (WHERE reviewerName IS NOT NULL) AS name
FROM reviews GROUP BY reviewerID
"""

REPEAT_REVIEWS_SQL = VALID_REVIEWS_CTE + """
SELECT reviewerID, asin, count(*) AS reviews,
  arg_min_null(overall, "offset" * 1000000 + "partition") AS first_rating,
  arg_max_null(overall, "offset" * 1000000 + "partition") AS last_rating,
  arg_min("offset", "offset" * 1000000 + "partition") AS first_offset,
  arg_max("offset", "offset" * 1000000 + "partition") AS last_offset
FROM reviews GROUP BY reviewerID, asin HAVING count(*) > 1
"""

CUSTOMER_NAME_CHANGES_SQL = VALID_REVIEWS_CTE + """
SELECT reviewerID, "partition", "offset", old_name, new_name FROM (
  SELECT reviewerID, "partition", "offset", reviewerName AS new_name,
    lag(reviewerName) OVER (PARTITION BY reviewerID ORDER BY "offset", "partition") AS old_name
  FROM reviews WHERE reviewerName IS NOT NULL)
WHERE old_name IS NULL OR old_name <> new_name
"""

LATE_REVIEW_MESSAGES_SQL = VALID_REVIEWS_CTE + """
SELECT "partition", "offset", reviewerID, asin,
  make_timestamp(unixReviewTime * 1000000) AS review_time,
  timezone('UTC', "timestamp") AS arrived,
  CAST(floor((epoch(timezone('UTC', "timestamp")) - unixReviewTime) / 86400) AS BIGINT) AS days_late
FROM reviews
WHERE unixReviewTime IS NOT NULL AND epoch(timezone('UTC', "timestamp")) - unixReviewTime > 30 * 86400
"""

HELPFUL_REVIEWS_TOP_K_SQL = VALID_REVIEWS_CTE + """
SELECT dst, rank, src, helpful, total_votes FROM (
  SELECT dst, src, helpful, total_votes,
    CAST(row_number() OVER (PARTITION BY dst ORDER BY helpful DESC, total_votes DESC, src) AS INTEGER) AS rank
  FROM reviewed WHERE helpful IS NOT NULL AND total_votes >= 5)
WHERE rank <= 3
"""

LOOKUP_CUSTOMER_REVIEWS_BY_RATING_SQL = VALID_REVIEWS_CTE + """
SELECT src, dst, rating, rank FROM (
  SELECT src, dst, rating,
    CAST(row_number() OVER (PARTITION BY src ORDER BY rating DESC NULLS LAST, dst) AS INTEGER) AS rank
  FROM reviewed)
WHERE rank <= 3
"""

LOOKUP_ITEM_REVIEWS_BY_RATING_SQL = VALID_REVIEWS_CTE + """
SELECT dst, src, rating, rank FROM (
  SELECT dst, src, rating,
    CAST(row_number() OVER (PARTITION BY dst ORDER BY rating DESC NULLS LAST,
                            "timestamp" DESC NULLS LAST, src) AS INTEGER) AS rank
  FROM reviewed)
WHERE rank <= 3
"""

LOOKUP_ITEM_REVIEWS_BY_TIME_SQL = VALID_REVIEWS_CTE + """
SELECT dst, src, "timestamp", rank FROM (
  SELECT dst, src, "timestamp",
    CAST(row_number() OVER (PARTITION BY dst ORDER BY "timestamp" DESC NULLS LAST, src) AS INTEGER) AS rank
  FROM reviewed)
WHERE rank <= 5
"""

LOOKUP_ITEM_REVIEWS_BY_TEXT_SQL = VALID_REVIEWS_CTE + """
SELECT dst, src, reviewText FROM reviewed WHERE starts_with(reviewText, 'never again')
"""

CO_REVIEWED_ITEM_PAIRS_SQL = VALID_REVIEWS_CTE + """
, pairs AS (SELECT DISTINCT reviewerID, asin FROM reviews)
SELECT a.asin AS item_a, b.asin AS item_b, count(*) AS shared
FROM pairs a JOIN pairs b ON a.reviewerID = b.reviewerID AND a.asin < b.asin
GROUP BY a.asin, b.asin HAVING count(*) >= 2
"""

# Valid question records, each message once.
VALID_QUESTIONS_CTE = """
WITH msg AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset", value FROM question_messages
),
questions AS (
  SELECT "partition", "offset",
    json_extract_string(value, '$.id') AS id, json_extract_string(value, '$.asin') AS asin,
    json_extract_string(value, '$.questionType') AS questionType,
    json_extract_string(value, '$.answerType') AS answerType,
    json_extract_string(value, '$.question') AS question,
    json_extract_string(value, '$.answer') AS answer,
    CAST(json_extract_string(value, '$.unixTime') AS BIGINT) AS unixTime,
    json_extract_string(value, '$.answerTime') AS answerTime
  FROM msg
  WHERE coalesce(json_valid(value), false) AND json_type(value) = 'OBJECT'
    AND coalesce(json_type(value, '$.unixTime') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
    AND json_extract_string(value, '$.id') IS NOT NULL
)
"""

VERTICES_QUESTION_SQL = VALID_QUESTIONS_CTE + """
SELECT 'Question:' || id AS id, id AS key,
  arg_max(question, "offset" * 1000000 + "partition") FILTER (WHERE question IS NOT NULL) AS question,
  arg_max(answer, "offset" * 1000000 + "partition") FILTER (WHERE answer IS NOT NULL) AS answer,
  arg_max(questionType, "offset" * 1000000 + "partition") FILTER (WHERE questionType IS NOT NULL) AS questionType,
  arg_max(answerType, "offset" * 1000000 + "partition") FILTER (WHERE answerType IS NOT NULL) AS answerType,
  make_timestamp(arg_max(unixTime, "offset" * 1000000 + "partition") FILTER (WHERE unixTime IS NOT NULL) * 1000000) AS "timestamp",
  arg_max(answerTime, "offset" * 1000000 + "partition") FILTER (WHERE answerTime IS NOT NULL) AS timestampAsText
FROM questions GROUP BY id
"""

LOOKUP_QUESTIONS_BY_ANSWER_TYPE_SQL = """
SELECT id, question, answer FROM (""" + VERTICES_QUESTION_SQL + """) WHERE answerType = 'Y'
"""

QUESTION_SUMMARY_PER_ITEM_SQL = VALID_QUESTIONS_CTE + """
, current AS (
  SELECT id, arg_max_null(asin, "offset" * 1000000 + "partition") AS asin,
    arg_max_null(questionType, "offset" * 1000000 + "partition") AS questionType,
    arg_max_null(answerType, "offset" * 1000000 + "partition") AS answerType
  FROM questions GROUP BY id)
SELECT asin, count(*) AS questions,
  count(*) FILTER (WHERE lower(questionType) = 'yes/no') AS yes_no,
  count(*) FILTER (WHERE lower(questionType) = 'open-ended') AS open_ended,
  count(*) FILTER (WHERE answerType = 'Y') AS answered_y,
  count(*) FILTER (WHERE answerType = 'N') AS answered_n
FROM current WHERE asin IS NOT NULL GROUP BY asin
"""

# The load log, each line once, with the graph totals of the previous step of the run.
LOAD_LOG_CTE = """
WITH log AS (SELECT DISTINCT ON (log_id) * FROM load_phases),
steps AS (
  SELECT *,
    vertices_total - lag(vertices_total) OVER w AS dv,
    edges_total - lag(edges_total) OVER w AS de,
    CASE WHEN kind = 'vertex' THEN coalesce(seconds, 0) ELSE 0 END AS vs,
    CASE WHEN kind IN ('edge', 'decode') THEN coalesce(seconds, 0) ELSE 0 END AS es
  FROM log WINDOW w AS (PARTITION BY run_id ORDER BY step)
),
cum AS (
  SELECT *, sum(vs) OVER c AS cv, sum(es) OVER c AS ce
  FROM steps WINDOW c AS (PARTITION BY run_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
"""

LOAD_METRICS_REPORT_SQL = LOAD_LOG_CTE + """
SELECT run_id, step, phase, rate_limit,
  CASE WHEN kind = 'snapshot' THEN vertices_total ELSE dv END AS vertices_loaded,
  CASE WHEN kind = 'snapshot' THEN cv ELSE vs END AS vertex_seconds,
  CASE WHEN kind = 'snapshot' THEN edges_total ELSE de END AS edges_loaded,
  CASE WHEN kind = 'snapshot' THEN ce ELSE es END AS edge_seconds,
  CASE WHEN kind = 'snapshot' THEN cv + ce ELSE vs + es END AS total_seconds
FROM cum
"""

METRICS_CUMULATIVE_TIME_SQL = LOAD_LOG_CTE + """
SELECT run_id, step, cv AS cumulative_vertex_seconds, ce AS cumulative_edge_seconds FROM cum
"""

METRICS_PHASE_DELTA_SQL = LOAD_LOG_CTE + """
SELECT run_id, phase, count(*) AS phases, sum(dv) AS vertices_added, sum(de) AS edges_added,
  coalesce(sum(seconds), 0) AS seconds
FROM steps WHERE kind <> 'snapshot' GROUP BY run_id, phase
"""

METRICS_SNAPSHOT_SQL = LOAD_LOG_CTE + """
SELECT run_id,
  max(vertices_total) FILTER (WHERE kind = 'snapshot' AND phase = 'Start') AS start_vertices,
  max(edges_total) FILTER (WHERE kind = 'snapshot' AND phase = 'Start') AS start_edges,
  max(vertices_total) FILTER (WHERE kind = 'snapshot' AND phase = 'Final') AS final_vertices,
  max(edges_total) FILTER (WHERE kind = 'snapshot' AND phase = 'Final') AS final_edges,
  sum(vs) AS vertex_seconds, sum(es) AS edge_seconds,
  bool_or(kind = 'snapshot' AND phase = 'Final') AS completed
FROM steps GROUP BY run_id
"""

RUN_SUMMARY_SQL = LOAD_LOG_CTE + """
SELECT run_id, count(DISTINCT batch_id) AS batches,
  count(DISTINCT batch_id) FILTER (WHERE feed = 'metadata') AS metadata_batches,
  count(DISTINCT batch_id) FILTER (WHERE feed = 'reviews') AS review_batches,
  bool_or(kind = 'snapshot' AND phase = 'Final') AS completed,
  sum(CASE WHEN kind = 'decode' THEN coalesce(seconds, 0) ELSE 0 END) AS decode_seconds,
  sum(vs) AS vertex_seconds,
  sum(CASE WHEN kind = 'edge' THEN coalesce(seconds, 0) ELSE 0 END) AS edge_seconds,
  arg_max(vertices_total, step) - max(vertices_total) FILTER (WHERE kind = 'snapshot' AND phase = 'Start') AS vertices_added,
  arg_max(edges_total, step) - max(edges_total) FILTER (WHERE kind = 'snapshot' AND phase = 'Start') AS edges_added,
  max(rate_limit) AS rate_limit
FROM steps GROUP BY run_id
"""

# Committed positions and the messages at or above them.
_POSITIONS_CTE = """
WITH pos AS (
  SELECT query_id, topic, "partition", arg_max(next_offset, batch_id * 1000000000000 + next_offset) AS committed,
    max(committed_at) AS last_commit
  FROM feed_commits GROUP BY query_id, topic, "partition"
),
msgs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM (
    SELECT topic, "partition", "offset", "timestamp" FROM meta_messages
    UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM review_messages
    UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM question_messages)
),
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM msgs GROUP BY topic, "partition"),
rest AS (
  SELECT p.query_id, p.topic, p."partition", count(DISTINCT m."offset") AS remaining,
    min(m."timestamp") AS oldest
  FROM pos p JOIN msgs m ON m.topic = p.topic AND m."partition" = p."partition" AND m."offset" >= p.committed
  GROUP BY p.query_id, p.topic, p."partition"
)
"""

RESUME_AFTER_STOP_SQL = _POSITIONS_CTE + """
SELECT p.query_id, p.topic, p."partition", p.committed AS resume_offset, coalesce(r.remaining, 0) AS remaining
FROM pos p LEFT JOIN rest r USING (query_id, topic, "partition")
"""

CONSUMER_LAG_REPORT_SQL = _POSITIONS_CTE + """
SELECT p.query_id, p.topic, p."partition", p.committed, e.end_offset,
  coalesce(r.remaining, 0) AS lag_messages, timezone('UTC', p.last_commit) AS last_commit,
  timezone('UTC', r.oldest) AS oldest_unprocessed
FROM pos p LEFT JOIN ends e USING (topic, "partition") LEFT JOIN rest r USING (query_id, topic, "partition")
"""
